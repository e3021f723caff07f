"""The audit store. A manifest wraps one record with the SHA-256 of its canonical JSON.

The store is a table keyed by path and partitioned by the date in that path, so lookups can prune partitions.
:mod:`ratewake.governance.handover` exports it as one file per manifest for auditors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    from_json,
    lit,
    regexp_extract,
    split_part,
    substring_index,
    to_json,
    when,
)

from ratewake.datasets import TEXT, columns
from ratewake.functions.dates import format_iso_timestamp, parse_iso_timestamp, utc_day
from ratewake.functions.documents import (
    canonical_json,
    sha256,
    cast_string_at,
    value_at,
    with_document,
)
from ratewake.functions.text import (
    concat,
    empty_to_null,
    is_path_traversal,
    is_empty,
    is_path_segment,
    matches,
)
from ratewake.functions.verdicts import any_of, first_match
from ratewake.governance.contracts import DATASET_ID
from ratewake.operators.frames import evaluate_once, repartition_if_small
from ratewake.session import built_once
from ratewake.sources.inputs import INPUT_SCHEMAS, read_input
from ratewake.sources.tables import Partitioning, Version, VersionedTable
from ratewake.sources.warehouse import Warehouse

SCHEMA_VERSION = "v1"

LINEAGE, MODEL = "lineage", "model"

LINEAGE_FIELDS = (
    "dataset_id",
    "product_id",
    "runtime_version",
    "environment",
    "run_id",
    "asset_key",
    "table_fqn",
    "sql_catalog",
    "sql_schema",
    "sql_table",
    "object_store_provider",
    "bucket",
    "object_path",
    "snapshot_id",
    "evidence_timestamp",
)
_LINEAGE_STRING_FIELDS = tuple(
    name for name in LINEAGE_FIELDS if name != "evidence_timestamp"
)
_RAW_RECORD_SCHEMA = columns(**dict.fromkeys(sorted(LINEAGE_FIELDS), TEXT))

_MANIFEST_TEMPLATE = (
    '{"generated_at":"%1$s","%2$s":%3$s,"%2$s_sha256":"%4$s","schema_version":"%5$s"}'
)


def evidence_kind_from_path() -> Column:
    """Derive the evidence kind from the first ``manifest_path`` segment, except for models nested under lineage."""
    is_model = split_part("manifest_path", lit("/"), lit(5)) == "model-evidence"
    return when(is_model, MODEL).otherwise(substring_index("manifest_path", "/", 1))


def record_field_name(kind: Column) -> Column:
    """Return the name of the manifest field that holds the record. The digest is stored in ``<name>_sha256``."""
    return when(kind == MODEL, "evidence").otherwise("record")


def _date_from_path() -> Column:
    day = regexp_extract("manifest_path", "/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return coalesce(empty_to_null(day), lit("undated"))


class ManifestStore(VersionedTable):
    """A warehouse's append-only manifest table. An existing path is never overwritten."""

    def __init__(self, warehouse: Warehouse):
        partitioning = Partitioning("manifest_day", TEXT, _date_from_path)
        super().__init__(
            warehouse.root / "audit" / "manifests",
            INPUT_SCHEMAS["audit_manifests"],
            partitioning,
        )

    @staticmethod
    def _wrap(records: DataFrame) -> DataFrame:
        now = current_timestamp()
        field_name = record_field_name(evidence_kind_from_path())
        manifest = format_string(
            _MANIFEST_TEMPLATE,
            format_iso_timestamp(now),
            field_name,
            "record_json",
            sha256("record_json"),
            lit(SCHEMA_VERSION),
        )
        return records.select(
            "manifest_path", now.alias("written_at"), manifest.alias("manifest")
        )

    def put(self, records: DataFrame, free_in: Version | None = None) -> None:
        """Store ``(manifest_path, record_json)`` rows as manifests, skipping paths that already exist.

        If the caller confirmed that none of the paths exist in version ``free_in``, and that is still the latest
        version, the existence check is skipped.
        """
        if free_in is not None and free_in == self.latest():
            self.append(self._wrap(records))
        else:
            self.append_missing(self._wrap(records), ["manifest_path"])


def evidence_folder(timestamp_col: Column | str) -> Column:
    """Return the evidence directory for a row's ``dataset_id`` and ``run_id``."""
    return concat(
        "lineage/",
        col("dataset_id"),
        "/",
        utc_day(timestamp_col).cast("string"),
        "/",
        col("run_id"),
    )


def lineage_path() -> Column:
    return concat(evidence_folder("evidence_timestamp"), "/manifest.json")


def model_evidence_path(timestamp_col: Column | str) -> Column:
    return concat(
        evidence_folder(timestamp_col), "/model-evidence/", col("tracking_id"), ".json"
    )


@built_once
def lineage_json() -> Column:
    """Serialize the :data:`LINEAGE_FIELDS` columns to canonical JSON."""
    string_fields = {name: col(name) for name in _LINEAGE_STRING_FIELDS}
    return canonical_json(
        {
            **string_fields,
            "evidence_timestamp": format_iso_timestamp(col("evidence_timestamp")),
        }
    )


@built_once
def is_bad_lineage() -> Column:
    """Check whether the :data:`LINEAGE_FIELDS` columns are incomplete or unsafe. Only ``snapshot_id`` is optional."""
    return any_of(
        [
            *(
                is_empty(col(name))
                for name in _LINEAGE_STRING_FIELDS
                if name != "snapshot_id"
            ),
            col("evidence_timestamp").isNull(),
            ~matches(col("dataset_id"), DATASET_ID),
            ~is_path_segment(col("run_id")),
            is_path_traversal(col("object_path")),
        ]
    )


def verify_manifests(manifests: DataFrame) -> DataFrame:
    """Verify each stored lineage manifest and return it with a ``verdict`` and its record fields as columns."""
    document = col("document")
    record_text = col("record_text")
    parsed = evaluate_once(
        with_document(repartition_if_small(manifests, "manifest_path"), "manifest"),
        record_text=to_json(value_at(document, "$.record")),
        claimed_sha256=cast_string_at(document, "$.record_sha256"),
    )
    parsed = evaluate_once(parsed, record=from_json(record_text, _RAW_RECORD_SCHEMA))
    parsed = evaluate_once(
        parsed, evidence_timestamp=parse_iso_timestamp(col("record.evidence_timestamp"))
    )
    parsed = parsed.select("*", *(f"record.{name}" for name in _LINEAGE_STRING_FIELDS))
    # Keys are sorted on both sides, so a record round-trips only if it has exactly the expected string fields.
    has_schema_mismatch = (
        to_json("record", {"ignoreNullFields": "false"}) != record_text
    )
    verdict = first_match(
        {
            "unreadable": record_text.isNull() | ~record_text.startswith("{"),
            "bad_record": has_schema_mismatch | is_bad_lineage(),
            "digest_mismatch": ~sha256(lineage_json()).eqNullSafe(
                col("claimed_sha256")
            ),
            "misplaced": col("manifest_path") != lineage_path(),
        },
        "ok",
    )
    return parsed.select(
        "manifest_path", "manifest", verdict.alias("verdict"), *LINEAGE_FIELDS
    )


def evidence_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every stored lineage manifest, flagging tampered, malformed and misplaced ones."""
    return verify_manifests(read_input(spark, data_dir, "audit_manifests")).select(
        "manifest_path", "verdict"
    )
