"""Validate the dataset contract registry and compute a digest for each valid contract.

Only valid contracts are enforced; every other governance job starts from :func:`valid_contracts`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, explode, lit, when

from ratewake.datasets import DATASETS
from ratewake.functions.arrays import has_items, has_null, has_duplicates, or_empty
from ratewake.functions.documents import canonical_json, json_object, sha256
from ratewake.functions.text import empty_to_null, is_empty, matches
from ratewake.functions.verdicts import Rules, all_matches, any_of, joined_matches
from ratewake.session import built_once, create_small_dataframe
from ratewake.sources.contract_files import FILE_FAULT, UNREADABLE
from ratewake.sources.inputs import INPUT_SCHEMAS, read_input

CONTRACT_SCHEMA = INPUT_SCHEMAS["dataset_contracts"]

# <namespace>.<name>, both in lower snake case.
DATASET_ID = "[a-z][a-z0-9_]*[.][a-z][a-z0-9_]*"

LAYERS = ("bronze", "silver", "gold")
RISK_TIERS = ("not_applicable", "limited_risk", "high_risk")

_REQUIRED_STRING_FIELDS = (
    "owner_team",
    "business_purpose",
    "refresh_sla",
    "quality_class",
    "retention",
    "classification",
    "source_of_truth",
    "access_policy_hint",
    "asset_key",
)
_REQUIRED_ARRAY_FIELDS = ("consumers", "approved_consumer_class")

# The contract's own fields, excluding file metadata added by the registry.
CONTENT_FIELDS = tuple(
    name for name in CONTRACT_SCHEMA.names if name not in ("file_name", "extra_keys")
)


def section_fields(name: str) -> dict[str, Column]:
    """Return the columns of a nested contract section, keyed by field name."""
    return {
        field: col(f"{name}.{field}") for field in CONTRACT_SCHEMA[name].dataType.names
    }


def table_id() -> Column:
    """Return the identifier of a valid contract's table, as used in the version log."""
    return concat_ws(".", *section_fields("physical_location").values())


def _ai_rules() -> tuple[Column, Rules]:
    """Return a predicate for an incomplete AI governance section and the consistency rules for a complete one."""
    ai = section_fields("ai_governance")
    allowed = ai["ai_use_allowed"]
    tier = ai["risk_tier"]
    needs_lineage = ai["model_lineage_required"]
    intended = ai["intended_uses"]
    prohibited = ai["prohibited_uses"]
    null_checks = [
        *(field.isNull() for field in ai.values()),
        has_null(intended),
        has_null(prohibited),
    ]
    return any_of(null_checks), {
        "unknown_tier": ~tier.isin(*RISK_TIERS),
        "no_prohibited_use": ~has_items(prohibited),
        "repeated_use": has_duplicates(intended) | has_duplicates(prohibited),
        "tier_without_ai": ~allowed & (tier != "not_applicable"),
        "uses_without_ai": ~allowed & has_items(intended),
        "lineage_without_ai": ~allowed & needs_lineage,
        "ai_without_tier": allowed & (tier == "not_applicable"),
        "ai_without_uses": allowed & ~has_items(intended),
        "ai_without_lineage": allowed & ~needs_lineage,
    }


def ai_findings(contracts: DataFrame) -> DataFrame:
    """Return one row per contract file and AI governance finding."""
    is_incomplete, consistency_rules = _ai_rules()
    findings = when(is_incomplete, lit(["incomplete"])).otherwise(
        all_matches(consistency_rules)
    )
    return contracts.select("file_name", explode(findings).alias("finding"))


def _has_bad_quality_rules() -> Column:
    rules = section_fields("quality_rules")
    needs_date = rules["max_gap_days"].isNotNull() | rules["forbid_future_dates"]
    return any_of(
        [
            ~has_items(rules["required_columns"]),
            has_null(rules["required_columns"]) | has_null(rules["non_null_columns"]),
            rules["min_row_count"].isNull() | (rules["min_row_count"] < 0),
            rules["max_gap_days"] < 1,
            rules["date_column"].isNull() & needs_date,
        ]
    )


def _violation_rules(is_duplicate: Column) -> Rules:
    layer = col("layer")
    has_upstream = has_items(col("upstream_dataset_ids"))
    array_cols = [
        col(name) for name in (*_REQUIRED_ARRAY_FIELDS, "upstream_dataset_ids")
    ]
    is_incomplete, consistency_rules = _ai_rules()
    return {
        "bad_id": ~matches(col("dataset_id"), DATASET_ID),
        "duplicate_id": is_duplicate,
        "missing_field": any_of(
            [
                *(is_empty(col(name)) for name in _REQUIRED_STRING_FIELDS),
                *(~has_items(col(name)) for name in _REQUIRED_ARRAY_FIELDS),
                *(
                    field.isNull()
                    for field in section_fields("physical_location").values()
                ),
            ]
        ),
        "bad_list": any_of(
            has_null(items) | has_duplicates(items) for items in array_cols
        ),
        "bad_layer": layer.isNull() | ~layer.isin(*LAYERS),
        "bad_lineage": layer.isin(*LAYERS) & ((layer == "bronze") == has_upstream),
        "bad_quality_rules": _has_bad_quality_rules(),
        "bad_ai_governance": any_of([is_incomplete, *consistency_rules.values()]),
        "unknown_field": has_items(col("extra_keys")),
    }


def _find_duplicate_ids(contracts: DataFrame) -> DataFrame:
    return (
        contracts.groupBy("dataset_id")
        .agg(count("*").alias("claims"))
        .filter(col("claims") > 1)
    )


def _file_error(contracts: DataFrame) -> Column:
    """Return the file error column, or null if absent. Only a registry read from files has this column."""
    return (
        col(FILE_FAULT) if FILE_FAULT in contracts.columns else lit(None).cast("string")
    )


def validate_registry(contracts: DataFrame) -> DataFrame:
    """Return ``violations`` and ``is_valid`` for each contract file. Unreadable files report no other violations."""
    file_error = _file_error(contracts)
    failed_rules = joined_matches(_violation_rules(col("claims").isNotNull()))
    violations = when(file_error == UNREADABLE, file_error).otherwise(
        concat_ws(";", file_error, empty_to_null(failed_rules))
    )
    return (
        contracts.join(_find_duplicate_ids(contracts), "dataset_id", "left")
        .withColumn("violations", violations)
        .select(
            "file_name",
            "dataset_id",
            (col("violations") == "").alias("is_valid"),
            "violations",
        )
    )


@built_once
def _is_valid_ignoring_duplicates() -> Column:
    return ~any_of(_violation_rules(is_duplicate=lit(False)).values())


def valid_contracts(contracts: DataFrame) -> DataFrame:
    """Return the contracts with no violations. Their dataset ids are unique."""
    candidates = contracts.filter(
        _is_valid_ignoring_duplicates() & _file_error(contracts).isNull()
    )
    return candidates.join(_find_duplicate_ids(contracts), "dataset_id", "left_anti")


def read_valid_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_contracts(read_input(spark, data_dir, "dataset_contracts"))


def builtin_contracts(spark: SparkSession) -> DataFrame:
    """Return the contracts of the built-in warehouse tables as a registry DataFrame."""
    return create_small_dataframe(
        spark, (dataset.contract() for dataset in DATASETS), CONTRACT_SCHEMA
    )


@built_once
def contract_json() -> Column:
    """Serialize a contract's content to canonical JSON. Omitted and explicit defaults produce the same output."""
    rules = section_fields("quality_rules")
    rules["non_null_columns"] = or_empty(rules["non_null_columns"])
    rules["forbid_future_dates"] = coalesce(rules["forbid_future_dates"], lit(False))
    return canonical_json(
        {
            **{name: col(name) for name in CONTENT_FIELDS},
            "upstream_dataset_ids": or_empty(col("upstream_dataset_ids")),
            "physical_location": json_object(section_fields("physical_location")),
            "quality_rules": json_object(rules),
            "ai_governance": json_object(section_fields("ai_governance")),
        }
    )


def add_contract_digests(contracts: DataFrame) -> DataFrame:
    documents = contracts.select("dataset_id", contract_json().alias("contract_json"))
    return documents.withColumn("contract_sha256", sha256("contract_json"))


def contract_registry_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every contract in the registry and report all rule violations."""
    return validate_registry(read_input(spark, data_dir, "dataset_contracts"))


def contract_ai_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contracts whose AI governance section is incomplete or inconsistent."""
    return ai_findings(read_input(spark, data_dir, "dataset_contracts"))


def contract_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical JSON and digest of each valid contract, so models and policies can be pinned to it."""
    return add_contract_digests(read_valid_contracts(spark, data_dir))
