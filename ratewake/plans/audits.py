"""Data quality checks and profiles for the stored layers. They are report-only and never fail a run."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from ratewake.datasets import (
    DATASETS,
    GOLD_FEATURES,
    SILVER_BARS,
    SILVER_RATES,
    Dataset,
)
from ratewake.defaults import FIRST_OBSERVATION_DAY, TODAY
from ratewake.functions.dates import max_gap_days, utc_day
from ratewake.functions.numbers import total
from ratewake.functions.verdicts import first_match
from ratewake.operators.frames import union_all
from ratewake.operators.ordered import running
from ratewake.operators.quality import nan_to_null, profile_columns, schema_differences
from ratewake.operators.series import DATE_COLUMN, find_gaps
from ratewake.plans.deliveries import BARS, RATES, Source, union_source_reports
from ratewake.plans.gold import event_features, read_events
from ratewake.plans.silver import clean_bars, clean_rates
from ratewake.session import run_concurrently, materialize, sql_with_views
from ratewake.sources.inputs import read_input

log = logging.getLogger(__name__)

# Gold is considered stale for an instrument whose latest event is older than this.
GOLD_MAX_AGE_DAYS = 180

# Rows per block when checking the date order of a batch.
_BATCH_BLOCK_ROWS = 65_536

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14

COVERAGE_SQL = """
    SELECT *, null_dates = 0 AND out_of_range = 0 AS range_passed
    FROM (
        SELECT IDENTIFIER(:key) AS series_id,
               count(*) AS row_count,
               min(observation_date) AS first_date,
               max(observation_date) AS last_date,
               count_if(observation_date IS NULL) AS null_dates,
               count_if(observation_date NOT BETWEEN :first_day AND :today) AS out_of_range
        FROM IDENTIFIER(:table)
        GROUP BY ALL
    )
"""


def bronze_coverage(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report row count and date range per Bronze series. Both tables stay registered as views of the same name."""

    def query_coverage(source: Source) -> DataFrame:
        table, key = source.bronze.name, source.bronze.key
        views = {table: read_input(spark, data_dir, table)}
        return sql_with_views(
            spark,
            COVERAGE_SQL,
            views,
            table=table,
            key=key,
            first_day=FIRST_OBSERVATION_DAY,
            today=today,
        )

    return union_source_reports(spark, query_coverage)


def check_stored_batches(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Report nulls, future dates, largest gap, out-of-order rows and first failed check per series and batch."""
    batch_keys = ["series_id", "batch_id"]
    null_cells = sum(
        col(name).isNull().cast("int") for name in dataset.rules.non_null_columns
    )
    df = nan_to_null(bronze).select(
        col(dataset.key).alias("series_id"),
        "batch_id",
        "row_seq",
        DATE_COLUMN,
        null_cells.alias("null_cells"),
        (col(DATE_COLUMN) > utc_day("ingested_at")).alias("is_future"),
    )
    df = running(
        df.distinct(),
        "previous",
        F.max,
        when(col(DATE_COLUMN).isNotNull(), struct("row_seq", DATE_COLUMN)),
        keys=batch_keys,
        order=["row_seq"],
        block=floor(col("row_seq") / _BATCH_BLOCK_ROWS),
        inclusive=False,
    )
    failure_conditions = {
        "nulls": col("null_count") > 0,
        "future": col("future_count") > 0,
        "gap": col("max_gap_days") > dataset.rules.max_gap_days,
    }
    return (
        df.groupBy(*batch_keys)
        .agg(
            count("*").alias("row_count"),
            F.sum("null_cells").alias("null_count"),
            count_if("is_future").alias("future_count"),
            max_gap_days(DATE_COLUMN).alias("max_gap_days"),
            count_if(col(DATE_COLUMN) <= col("previous")[DATE_COLUMN]).alias(
                "out_of_order"
            ),
        )
        .withColumn("failed_check", first_match(failure_conditions))
    )


def bronze_batch_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every stored Bronze batch with the checks that ingestion applies to new ones."""
    return union_source_reports(
        spark,
        lambda source: check_stored_batches(
            read_input(spark, data_dir, source.bronze.name), source.bronze
        ),
    )


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, nulls per column, duplicates and date ranges of all five tables, before quality gates."""
    bars = read_input(spark, data_dir, "bronze_bars")
    rates = read_input(spark, data_dir, "bronze_rates")
    silver = run_concurrently(
        spark, materialize, [clean_bars(bars), clean_rates(rates)]
    )
    gold = event_features(*silver, read_input(spark, data_dir, "instruments"))
    return union_all(
        profile_columns(df, dataset.rules.date_column).select(
            lit(dataset.name).alias("table_name"), "*"
        )
        for dataset, df in zip(DATASETS, [bars, rates, *silver, gold], strict=True)
    )


def silver_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List backfill candidates: gaps in a cleaned series that are longer than its data contract allows."""
    silver_by_source = {
        BARS.name: (SILVER_BARS, clean_bars),
        RATES.name: (SILVER_RATES, clean_rates),
    }

    def find_source_gaps(source: Source) -> DataFrame:
        dataset, clean = silver_by_source[source.name]
        series = clean(read_input(spark, data_dir, source.bronze.name))
        gaps = find_gaps(series, [dataset.key], dataset.rules.max_gap_days)
        return gaps.withColumnRenamed(dataset.key, "series_id")

    return union_source_reports(spark, find_source_gaps)


def check_gold(gold: DataFrame, instruments: DataFrame, today: date) -> DataFrame:
    """Check Gold's minimum event count and freshness per instrument, and log any schema drift."""
    if differences := schema_differences(GOLD_FEATURES.schema, gold.schema):
        log.warning(
            "Gold does not have its declared schema: %s", "; ".join(differences)
        )
    event_stats = gold.groupBy("instrument_id").agg(
        count("*").alias("events"), F.max("event_date").alias("latest_event_date")
    )
    row_count = coalesce("events", lit(0))
    age_days = datediff(lit(today), "latest_event_date")
    return instruments.join(event_stats, "instrument_id", "left").select(
        "instrument_id",
        row_count.alias("row_count"),
        (row_count >= GOLD_FEATURES.rules.min_row_count).alias("min_rows_passed"),
        "latest_event_date",
        age_days.alias("age_days"),
        age_days.between(0, GOLD_MAX_AGE_DAYS)
        .eqNullSafe(True)
        .alias("freshness_passed"),
    )


def gold_asset_checks(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report which instruments are ready for modelling: at least ten events, the latest within 180 days."""
    gold = read_events(spark, data_dir).select(*GOLD_FEATURES.schema.names)
    return check_gold(gold, read_input(spark, data_dir, "instruments"), today)


def estimate_redundancy(bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct instruments, distinct bars and the duplicate ratio per ingestion month.

    An additional overall row merges the monthly HyperLogLog sketches, so Bronze is scanned only once.
    """
    month = substring(utc_day("ingested_at").cast("string"), 1, len("yyyy-MM"))
    sketches = materialize(
        bronze.filter(col(DATE_COLUMN).isNotNull())
        .groupBy(month.alias("ingestion_month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("instrument_id", _SKETCH_BITS).alias("instruments"),
            hll_sketch_agg(xxhash64("instrument_id", DATE_COLUMN), _SKETCH_BITS).alias(
                "bars"
            ),
        )
    )
    overall = sketches.select(
        lit("all").alias("ingestion_month"),
        total("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in ("instruments", "bars")),
    )

    def estimate_distinct(sketch_column: str) -> Column:
        return least(hll_sketch_estimate(sketch_column), "row_count")

    return sketches.unionByName(overall).select(
        "ingestion_month",
        "row_count",
        estimate_distinct("instruments").alias("instrument_estimate"),
        estimate_distinct("bars").alias("bar_estimate"),
        (1 - try_divide(estimate_distinct("bars"), "row_count")).alias(
            "redundant_share"
        ),
    )


def approx_bronze_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of Bronze bars that are duplicates from re-ingested history."""
    return estimate_redundancy(read_input(spark, data_dir, "bronze_bars"))
