"""Service-level metrics for orchestrator runs: success and check pass rates, latency, freshness and step durations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    percentile_approx,
    substring_index,
    when,
)

from ratewake.datasets import DATE, LONG, TEXT, columns
from ratewake.functions.dates import seconds_between, utc_day
from ratewake.governance.runs import extract_materializations, read_runs
from ratewake.operators.ordered import exact_percentiles
from ratewake.sources.warehouse import Warehouse

FINISHED_STATUSES = ("SUCCESS", "FAILURE", "CANCELED")
LATENCY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}

# Approximate latency percentiles have a relative rank error of at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 1_000

STEP_DURATION_SCHEMA = columns(
    run_id=TEXT, asset_key=TEXT, step_name=TEXT, run_day=DATE, duration_ms=LONG
)


def _latency_s() -> Column:
    start = col("started_at")
    end = col("ended_at")
    return when(end >= start, seconds_between(start, end))


def daily_service_levels(runs: DataFrame) -> DataFrame:
    """Compute success rate, check pass rate, latency and freshness of finished runs per product and day."""
    finished_runs = runs.filter(
        col("started_at").isNotNull() & col("status").isin(*FINISHED_STATUSES)
    )
    # A run has one row per step, so run-level metrics use only its first row.
    is_first_row = coalesce("step_no", lit(1)) == 1
    latency = when(is_first_row, _latency_s())
    daily_metrics = (
        extract_materializations(finished_runs, keep_all_runs=True)
        .groupBy("product_id", utc_day("started_at").alias("run_day"))
        .agg(
            count_if(is_first_row).alias("run_count"),
            avg(when(is_first_row, (col("status") == "SUCCESS").cast("int"))).alias(
                "success_rate"
            ),
            avg(col("check_passed").cast("int")).alias("check_pass_rate"),
            avg(latency).alias("mean_latency_s"),
            F.max(latency).alias("max_latency_s"),
        )
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("run_day")
    last_success_day = F.max(when(col("success_rate") > 0, col("run_day"))).over(
        cumulative_window
    )
    return daily_metrics.withColumn(
        "days_since_success", datediff("run_day", last_success_day)
    )


def record_step_durations(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Idempotently append step durations to the operations table and return the full table."""
    steps = (
        extract_materializations(runs)
        .filter(col("duration_ms").isNotNull())
        .withColumns(
            {
                "step_name": substring_index("asset_key", "/", -1),
                "run_day": utc_day("started_at"),
            }
        )
    )
    table = warehouse.operations("step_durations", STEP_DURATION_SCHEMA)
    table.append_missing(
        steps.select(*STEP_DURATION_SCHEMA.names), ["run_id", "asset_key"]
    )
    return table.read()


def run_slo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily service-level metrics for each product's runs."""
    return daily_service_levels(read_runs(spark, data_dir))


def step_duration_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store all step durations and aggregate them per step and day, with exact percentiles."""
    durations = record_step_durations(
        Warehouse.given_or_scratch(spark, warehouse_dir), read_runs(spark, data_dir)
    )
    stats = exact_percentiles(
        durations, ["step_name", "run_day"], "duration_ms", {"p50_ms": 50, "p95_ms": 95}
    )
    return stats.withColumnsRenamed(
        {"count": "step_count", "mean": "mean_ms", "max": "max_ms"}
    ).select(
        "step_name", "run_day", "step_count", "mean_ms", "p50_ms", "p95_ms", "max_ms"
    )


def approx_run_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles of successful runs per environment and job, for latency budgets."""
    percentiles = percentile_approx(
        _latency_s(), list(LATENCY_QUANTILES.values()), LATENCY_ACCURACY
    )
    return (
        read_runs(spark, data_dir)
        .filter((col("status") == "SUCCESS") & _latency_s().isNotNull())
        .groupBy("environment", "job_name")
        .agg(
            count("*").alias("run_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )
