"""Detect outages: consecutive health rounds in which a deployment breaches an availability SLO."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    floor,
    inline,
    struct,
    transform,
    when,
)

from ratewake.functions.dates import epoch_hour, seconds_between
from ratewake.governance.health import read_health_rounds, slo_ids, slo_results
from ratewake.operators.ordered import running
from ratewake.session import materialize

_SERVICE_KEYS = ["slo_id", "product_id", "environment"]


def find_incidents(health_rounds: DataFrame) -> DataFrame:
    """Return one row per maximal sequence of consecutive health rounds in which an SLO failed or was not checked.

    Rounds are grouped into incidents by their next passing round, which is found with a running minimum in reverse
    time order. Hourly buckets keep a busy deployment's history from being processed by a single task.
    """
    pass_flags = transform(
        slo_results(), lambda result: result["status"] == "pass"
    ).alias("passes")
    evaluated = materialize(
        health_rounds.select(
            "product_id", "environment", "checked_at", "round_id", pass_flags
        )
    )
    results = evaluated.select(
        "*", inline(arrays_zip(slo_ids(), "passes")).alias("slo_id", "passed")
    ).drop("passes")
    sort_key = struct("checked_at", "round_id")
    with_recovery = running(
        results,
        "recovery",
        F.min,
        when(col("passed"), sort_key),
        keys=_SERVICE_KEYS,
        order=[sort_key.desc()],
        block=-epoch_hour("checked_at"),
    )
    opened_at = col("opening.checked_at")
    resolved_at = col("recovery.checked_at")
    return (
        with_recovery.filter(~col("passed"))
        .groupBy(*_SERVICE_KEYS, "recovery")
        .agg(F.min(sort_key).alias("opening"), count("*").alias("round_count"))
        .select(
            "slo_id",
            col("opening.round_id").alias("first_round_id"),
            "product_id",
            "environment",
            opened_at.alias("opened_at"),
            resolved_at.alias("resolved_at"),
            "round_count",
            floor(seconds_between(opened_at, resolved_at)).alias("duration_s"),
        )
    )


def slo_breach_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents for each deployment and service, with their impact window and time to recovery."""
    return find_incidents(read_health_rounds(spark, data_dir))
