"""Tamper detection for model, operational, promotion and rollback manifests from any producer.

The records have no fixed schema, so a small Python UDF converts each one to canonical JSON.
"""

import json
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type

from ratewake.datasets import TEXT, columns
from ratewake.functions.dates import format_iso_timestamp, parse_iso_timestamp
from ratewake.functions.documents import sha256
from ratewake.functions.text import concat
from ratewake.functions.verdicts import first_match
from ratewake.governance.manifests import MODEL, model_evidence_path, record_field_name
from ratewake.operators.frames import evaluate_once, repartition_if_small
from ratewake.session import materialize
from ratewake.sources.exports import replace_export
from ratewake.sources.files import Location
from ratewake.sources.inputs import read_input

TAMPER_REPORT = "tamper_report"

_PARSED_MANIFEST_SCHEMA = columns(
    head=TEXT,
    tail=TEXT,
    generated_at=TEXT,
    claim=TEXT,
    dataset_id=TEXT,
    run_id=TEXT,
    tracking_id=TEXT,
)


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _to_canonical_json(record: dict[str, Any]) -> str:
    return json.dumps(record, sort_keys=True, separators=(",", ":"))


def _get_utf8_field(obj: Any, name: str) -> bytes | None:
    value = obj.get(name) if isinstance(obj, dict) else None
    return value.encode(errors="replace") if isinstance(value, str) else None


def _parse_manifest(text: str, member: str) -> tuple | None:
    """Return a record's canonical JSON split around the ``generated_at`` value, plus its identifying fields."""
    try:
        manifest = json.loads(
            text, parse_int=float, parse_constant=_reject_json_constant
        )
        record = manifest[member]
        leading_fields = {
            name: value for name, value in record.items() if name < "generated_at"
        }
    except (AttributeError, LookupError, RecursionError, TypeError, ValueError):
        return None
    head_json, full_json = (
        _to_canonical_json(fields | {"generated_at": ""})
        for fields in (leading_fields, record)
    )
    offset = len(head_json) - len('"}')
    ids = (
        _get_utf8_field(record, "dataset_id"),
        _get_utf8_field(record.get("ml_lineage"), "run_id"),
        _get_utf8_field(record, "tracking_id"),
    )
    return (
        full_json[:offset],
        full_json[offset:],
        _get_utf8_field(record, "generated_at"),
        _get_utf8_field(manifest, f"{member}_sha256"),
        *ids,
    )


def verify_records(manifests: DataFrame) -> DataFrame:
    """Verify each ``(manifest_path, kind, manifest)`` row, returning its record's ``computed_sha256`` and ``verdict``.

    Whitespace, key order, escaping, number formatting and the time zone of ``generated_at`` do not affect the result.
    """

    @arrow_udf(_PARSED_MANIFEST_SCHEMA)
    def parse_manifests(texts: pa.Array, members: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_manifest, texts.to_pylist(), members.to_pylist()),
            to_arrow_type(_PARSED_MANIFEST_SCHEMA),
        )

    fields = parse_manifests(
        make_valid_utf8("manifest"), record_field_name(col("kind"))
    )
    parsed = evaluate_once(
        repartition_if_small(manifests, "manifest_path"), facts=fields
    ).select("*", "facts.*")
    generated_at = parse_iso_timestamp(col("generated_at"))
    failure_conditions = {
        "unreadable": col("head").isNull(),
        "bad_record": col("computed_sha256").isNull(),
        "digest_mismatch": ~col("computed_sha256").eqNullSafe(col("claim")),
        "misplaced": (col("kind") == MODEL)
        & ~col("manifest_path").eqNullSafe(model_evidence_path(generated_at)),
    }
    record_json = concat(col("head"), format_iso_timestamp(generated_at), col("tail"))
    hashed = parsed.withColumn("computed_sha256", sha256(record_json))
    return hashed.select(
        "manifest_path",
        "kind",
        "computed_sha256",
        first_match(failure_conditions, "ok").alias("verdict"),
    )


def evidence_tamper_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify every manifest in ``evidence_manifests`` and write those that are not ``ok`` to a JSON report."""
    results = materialize(
        verify_records(read_input(spark, data_dir, "evidence_manifests"))
    )
    failures = results.where(col("verdict") != "ok")
    replace_export(
        Location.given_or_scratch(spark, output_dir), TAMPER_REPORT, failures.write.json
    )
    return results
