"""Evaluate health check rounds against availability SLOs and stage promotion gates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    lower,
    posexplode,
    transform,
    trim,
    when,
    zip_with,
)

from ratewake.datasets import INT, LONG, TEXT, columns
from ratewake.functions.arrays import (
    has_items,
    find_last,
    let,
    or_empty,
    join_sorted_names,
)
from ratewake.functions.dates import format_iso_timestamp, utc_day
from ratewake.functions.documents import canonical_json, json_object, sha256
from ratewake.functions.text import concat, is_empty, matches, snake_case
from ratewake.functions.verdicts import first_match
from ratewake.governance.manifests import SCHEMA_VERSION, ManifestStore
from ratewake.operators.frames import repartition_if_small
from ratewake.session import built_once, materialize
from ratewake.sources.inputs import read_input
from ratewake.sources.tables import VersionedTable
from ratewake.sources.warehouse import Warehouse

# Services with an availability SLO, in reporting order.
SERVICES = (
    "Object Store",
    "Metadata DB",
    "Table Catalog",
    "SQL Engine",
    "Experiment Tracker",
    "Orchestrator",
    "Data Catalog",
    "Dashboards",
)
MISSING_DETAIL = "Service check was not executed"

DEPLOYMENT_COLUMNS = ("product_id", "runtime_version", "environment")
COMMIT_SHA_PATTERN = "[0-9a-fA-F]{40}"
NEXT_STAGE = {"dev": "staging", "staging": "production"}

GATE_RESULT_SCHEMA = columns(round_id=LONG, gate_no=INT, gate_id=TEXT, status=TEXT)


def _slo_id(service: Column) -> Column:
    return concat("platform.", snake_case(service), ".availability")


def slo_ids() -> Column:
    """Return the SLO ids in the same order as :func:`slo_results`."""
    return array(*(_slo_id(lit(service)) for service in SERVICES))


@built_once
def slo_results() -> Column:
    """Return a health round's result for each SLO. If a service has multiple checks, the last one is used."""

    def evaluate_slo(service: Column, slo_id: Column) -> Column:
        return let(
            find_last(col("checks"), lambda check: check["service_name"] == service),
            lambda check: json_object(
                {
                    "slo_id": slo_id,
                    "service_name": service,
                    "status": first_match(
                        {"missing": check.isNull(), "pass": check["status"] == "PASS"},
                        "fail",
                    ),
                    "detail": when(check.isNull(), MISSING_DETAIL).otherwise(
                        check["detail"]
                    ),
                }
            ),
        )

    return zip_with(lit(list(SERVICES)), slo_ids(), evaluate_slo)


def deployment_record(
    fields: dict[str, Column], timestamp_col: str = "checked_at"
) -> Column:
    """Serialize ``fields`` to canonical JSON, adding the schema version, timestamp and deployment columns."""
    header = {
        "schema_version": SCHEMA_VERSION,
        "generated_at": format_iso_timestamp(col(timestamp_col)),
    }
    return canonical_json(
        header | {name: col(name) for name in DEPLOYMENT_COLUMNS} | fields
    )


def manifest_path(
    kind: str, key_col: str = "round_id", timestamp_col: str = "checked_at"
) -> Column:
    return concat_ws(
        "/", lit(kind), utc_day(timestamp_col), key_col, lit("manifest.json")
    )


def store_manifests(warehouse: Warehouse, records: DataFrame) -> None:
    """Store a manifest for each row that has a ``record_json``."""
    ManifestStore(warehouse).put(
        records.select("manifest_path", "record_json").dropna()
    )


def apply_availability_gate(
    warehouse: Warehouse, health_rounds: DataFrame, record_failing: bool = False
) -> DataFrame:
    """Mark the health rounds that meet all SLOs as passed and store a manifest for each of them.

    ``record_failing`` also stores manifests for failing rounds, for incident review. Their digests appear
    only in the store, so a digest in the returned DataFrame always means that the SLOs were met.
    """
    failing_slos = F.filter("slo_results", lambda result: result["status"] != "pass")
    should_record = col("passed") | lit(record_failing)
    evaluated = materialize(
        health_rounds.withColumn("slo_results", slo_results())
        .withColumn("failing_slos", array_join(failing_slos["slo_id"], ","))
        .withColumn("passed", col("failing_slos") == "")
        .select(
            "round_id",
            "product_id",
            "passed",
            "failing_slos",
            manifest_path("operational").alias("manifest_path"),
            when(
                should_record, deployment_record({"slo_results": col("slo_results")})
            ).alias("record_json"),
        )
    )
    store_manifests(warehouse, evaluated)
    digest = when(col("passed"), sha256("record_json"))
    return evaluated.withColumn("record_sha256", digest).drop(
        "manifest_path", "record_json"
    )


def runtime_gate_id(check: Column) -> Column:
    """Return the gate id for a service check."""
    return concat("runtime.", snake_case(check["service_name"]))


def _promotion_gates() -> Column:
    """Combine a request's service checks and release gates into one array of ``pass``, ``skip`` or ``fail`` results."""
    runtime_gates = transform(
        or_empty(col("checks")),
        lambda check: json_object(
            {
                "gate_id": runtime_gate_id(check),
                "status": when(check["status"] == "PASS", "pass").otherwise("fail"),
            }
        ),
    )
    release_gates = transform(
        or_empty(col("promotion.gates")),
        lambda gate: json_object(
            {
                "gate_id": gate["gate_id"],
                "status": when(
                    gate["status"].isin("pass", "skip"), gate["status"]
                ).otherwise("fail"),
            }
        ),
    )
    return F.filter(
        F.concat(runtime_gates, release_gates), lambda gate: gate["gate_id"].isNotNull()
    )


def evaluate_promotions(health_rounds: DataFrame) -> DataFrame:
    """Return the health rounds that have a promotion request, adding its stages, gates and ``verdict``."""
    environment = lower(trim("environment"))
    source_stage = first_match(
        {
            "production": environment.isin("production", "prod"),
            "staging": environment == "staging",
        },
        "dev",
    )
    next_stage = first_match(
        {target: col("source_stage") == source for source, target in NEXT_STAGE.items()}
    )
    is_traceable = matches(col("git_commit"), COMMIT_SHA_PATTERN) & ~is_empty(
        col("rollback_tag")
    )
    rejection_rules = {
        "bad_transition": next_stage.isNull() | (col("target_stage") != next_stage),
        "bad_request": ~is_traceable | ~has_items(col("gates")),
        "blocked": has_items(col("failing")),
    }
    return (
        health_rounds.filter(col("promotion").isNotNull())
        .withColumns({"source_stage": source_stage, "gates": _promotion_gates()})
        .withColumns(
            {
                "target_stage": coalesce("promotion.target_stage", next_stage),
                "git_commit": trim("promotion.git_commit"),
                "rollback_tag": trim("promotion.rollback_tag"),
                "failing": F.filter("gates", lambda gate: gate["status"] == "fail")[
                    "gate_id"
                ],
            }
        )
        .withColumns(
            {
                "failing_gates": join_sorted_names(col("failing")),
                "verdict": first_match(rejection_rules, "approved"),
            }
        )
        .drop("checks", "promotion", "failing")
    )


def gate_results_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of gate results for all promotion requests, approved or not."""
    return warehouse.operations("promotion_gates", GATE_RESULT_SCHEMA)


def decide_promotions(warehouse: Warehouse, health_rounds: DataFrame) -> DataFrame:
    """Evaluate all promotion requests, write their gate results, and store manifests for approved requests only."""
    fields = {
        name: col(name)
        for name in ("source_stage", "target_stage", "rollback_tag", "gates")
    }
    record = when(
        col("verdict") == "approved",
        deployment_record(fields | {"git_commit": lower("git_commit")}),
    )
    evidence_cols = {"manifest_path": manifest_path("promotion"), "record_json": record}
    evaluated = materialize(
        evaluate_promotions(health_rounds).withColumns(evidence_cols)
    )
    gates = evaluated.select("round_id", posexplode("gates").alias("gate_no", "gate"))
    gate_results_table(warehouse).append_missing(
        gates.select("round_id", "gate_no", "gate.*"), ["round_id", "gate_no"]
    )
    store_manifests(warehouse, evaluated)
    return evaluated.select(
        "round_id", "source_stage", "target_stage", "failing_gates", "verdict"
    )


def read_health_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the health rounds in ``data_dir``, deduplicated by ``round_id``."""
    return repartition_if_small(
        read_input(spark, data_dir, "health_rounds").dropDuplicates(["round_id"]),
        "round_id",
    )


def slo_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each availability SLO in each health round: ``pass``, ``fail`` or ``missing``."""
    results = read_health_rounds(spark, data_dir).select(
        "round_id", inline(slo_results())
    )
    return results.select("round_id", "slo_id", "service_name", "status", "detail")


def operational_evidence(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    record_failing: bool = False,
) -> DataFrame:
    """Check every health round against its SLOs and record a manifest and digest for each passing round."""
    warehouse = Warehouse.given_or_scratch(spark, warehouse_dir)
    return apply_availability_gate(
        warehouse, read_health_rounds(spark, data_dir), record_failing
    )


def promotion_evidence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Approve or reject every promotion request in the dev, staging and production sequence."""
    warehouse = Warehouse.given_or_scratch(spark, warehouse_dir)
    return decide_promotions(warehouse, read_health_rounds(spark, data_dir))
