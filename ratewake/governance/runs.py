"""Parse the orchestrator's JSON responses into run and asset materialization tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    get,
    posexplode,
    posexplode_outer,
    timestamp_micros,
    transform,
    try_variant_get,
    when,
    zip_with,
)

from ratewake.functions.arrays import has_items, has_null, find_last, let
from ratewake.functions.dates import MICROS_PER_SECOND
from ratewake.functions.documents import (
    is_number_at,
    array_at,
    cast_string_at,
    string_at,
    with_document,
)
from ratewake.functions.numbers import parse_count
from ratewake.functions.text import empty_to_null, matches
from ratewake.functions.verdicts import first_match
from ratewake.operators.frames import evaluate_once, repartition_if_small
from ratewake.sources.inputs import read_input

_RUN_JSON_PATH = "$.data.runOrError"
_STRING_ARRAY_PATTERN = r'\[(?:"(?:[^"\\]++|\\.)*+",?+)++\]'

# Inclusive bounds of the years 1 to 9999, in microseconds since the Unix epoch.
_VALID_MICROS_RANGE = -62_135_596_800_000_000, 253_402_300_799_999_999


def _timestamp_at(document: Column, path: str) -> Column:
    micros = (
        try_variant_get(document, path, "decimal(19,6)") * MICROS_PER_SECOND
    ).try_cast("long")
    return when(
        is_number_at(document, path) & micros.between(*_VALID_MICROS_RANGE),
        timestamp_micros(micros),
    )


def _asset_key(materialization: Column) -> Column:
    """Join the asset path with slashes, or return null if it is not a non-empty array of strings."""
    path = "$.assetKey.path"
    is_valid = matches(cast_string_at(materialization, path), _STRING_ARRAY_PATTERN)
    return when(
        is_valid,
        array_join(try_variant_get(materialization, path, "array<string>"), "/"),
    )


def parse_runs(payloads: DataFrame) -> DataFrame:
    """Return one row per run with its ``verdict``, job, status and timestamps. Only ``ok`` runs are valid evidence.

    ``assets`` and ``asset_keys`` hold an ``ok`` run's materializations, for :func:`extract_materializations`.
    """
    document = col("document")
    asset_keys = col("asset_keys")
    runs = with_document(
        repartition_if_small(payloads.dropDuplicates(["run_id"]), "run_id"), "payload"
    )
    response_error = first_match(
        {
            "unreadable": document.isNull(),
            "errors": has_items(array_at(document, "$.errors")),
            "no_run": ~cast_string_at(
                document, f"{_RUN_JSON_PATH}.__typename"
            ).eqNullSafe("Run"),
            "wrong_run": ~string_at(document, f"{_RUN_JSON_PATH}.runId").eqNullSafe(
                col("run_id")
            ),
        }
    )
    runs = evaluate_once(runs, bad_answer=response_error)
    runs = runs.withColumn("document", when(col("bad_answer").isNull(), document))
    runs = evaluate_once(
        runs,
        job_name=cast_string_at(document, f"{_RUN_JSON_PATH}.jobName"),
        status=cast_string_at(document, f"{_RUN_JSON_PATH}.status"),
        started_at=_timestamp_at(document, f"{_RUN_JSON_PATH}.startTime"),
        ended_at=_timestamp_at(document, f"{_RUN_JSON_PATH}.endTime"),
        assets=array_at(document, f"{_RUN_JSON_PATH}.assetMaterializations"),
    )
    runs = evaluate_once(runs, asset_keys=transform("assets", _asset_key))
    run_errors = {
        "not_success": ~col("status").eqNullSafe("SUCCESS"),
        "bad_assets": ~has_items(asset_keys) | has_null(asset_keys),
        "no_start": col("started_at").isNull(),
    }
    return (
        runs.withColumn(
            "verdict", coalesce("bad_answer", first_match(run_errors, "ok"))
        )
        .withColumn("assets", when(col("verdict") == "ok", col("assets")))
        .drop("payload", "document", "bad_answer")
    )


def _metadata_value(name: str) -> Column:
    """Return the last non-null text value in a step's ``entries`` whose label in ``labels`` is ``name``."""
    values = zip_with(
        "labels",
        "entries",
        lambda label, entry: when(label == name, string_at(entry, "$.text")),
    )
    return find_last(values, lambda value: value.isNotNull())


def extract_materializations(runs: DataFrame, keep_all_runs: bool = False) -> DataFrame:
    """Return the first materialization of each asset in each ``ok`` run, along with the run-level columns.

    With ``keep_all_runs``, each remaining run is kept as a single row with a null ``step_no``.
    """
    explode = posexplode_outer if keep_all_runs else posexplode
    steps = (
        runs.select("*", explode("assets").alias("index", "asset"))
        .withColumns(
            {"asset_key": get("asset_keys", "index"), "step_no": col("index") + 1}
        )
        .filter(
            array_position("asset_keys", col("asset_key")).eqNullSafe(col("step_no"))
        )
    )
    steps = evaluate_once(steps, entries=array_at(col("asset"), "$.metadataEntries"))
    steps = evaluate_once(
        steps,
        labels=transform("entries", lambda entry: cast_string_at(entry, "$.label")),
    )
    parsers = {
        "snapshot_id": empty_to_null,
        "row_count": parse_count,
        "duration_ms": parse_count,
        "check_passed": lambda text: when(text.isin("true", "false"), text == "true"),
    }
    steps = steps.withColumns(
        {name: let(_metadata_value(name), parse) for name, parse in parsers.items()}
    )
    return steps.drop("assets", "asset_keys", "index", "asset", "entries", "labels")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_runs(read_input(spark, data_dir, "run_payloads"))


def run_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run table with the first reason, if any, that a run is not valid lineage evidence."""
    return read_runs(spark, data_dir).select(
        "run_id", "verdict", "job_name", "status", "started_at", "ended_at"
    )


def run_materializations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful run's assets with their reported snapshot, row count, duration and check result."""
    return extract_materializations(read_runs(spark, data_dir)).select(
        "run_id",
        "asset_key",
        "step_no",
        "snapshot_id",
        "row_count",
        "duration_ms",
        "check_passed",
    )
