"""Event study summaries for dashboards and analysts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lead,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    year,
)

from ratewake.defaults import TODAY
from ratewake.operators.series import DATE_COLUMN, series_window
from ratewake.plans.gold import WINDOW_BARS, anchor_events, direction, read_events
from ratewake.plans.refresh import Refresh
from ratewake.plans.silver import clean_bars, clean_rates
from ratewake.sources.inputs import read_input
from ratewake.sources.warehouse import Warehouse

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

YEARLY_FUNNEL_SQL = """
    SELECT year(day) AS year, table_name, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
    FROM (
        SELECT 'bronze_bars' AS table_name, observation_date AS day FROM bronze_bars
        UNION ALL SELECT 'bronze_rates', observation_date FROM bronze_rates
        UNION ALL SELECT 'silver_bars', observation_date FROM silver_bars
        UNION ALL SELECT 'silver_rates', observation_date FROM silver_rates
        UNION ALL SELECT 'gold_features', event_date FROM gold_features
    )
    GROUP BY ALL
"""


def _kind_or_unknown() -> Column:
    return coalesce("kind", lit("unknown")).alias("kind")


def event_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price moves after rate hikes and cuts by instrument kind and year."""
    return (
        read_events(spark, data_dir)
        .groupBy(
            _kind_or_unknown(),
            year("event_date").alias("event_year"),
            direction().alias("direction"),
        )
        .agg(
            count("*").alias("event_count"),
            count_distinct("instrument_id").alias("instrument_count"),
            avg("rate_change_bps").alias("mean_change_bps"),
            avg("return_1d").alias("mean_return_1d"),
            avg("return_5d").alias("mean_return_5d"),
            avg("volatility_pre_5d").alias("mean_volatility"),
            stddev_samp("return_1d").alias("stddev_return_1d"),
            avg((col("return_1d") > 0).cast("int")).alias("up_share"),
        )
    )


def compute_return_paths(
    bars: DataFrame, rates: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute the mean daily return at each offset in the event window, per feed and direction.

    Neighbouring returns are added as columns on the anchor bar and exploded into rows only after aggregation.
    """
    offsets = {
        f"return_{index}": index - WINDOW_BARS for index in range(2 * WINDOW_BARS + 1)
    }
    window = series_window(["instrument_id"])
    wide_bars = bars.withColumns(
        {name: lead("daily_return", n).over(window) for name, n in offsets.items()}
    )
    offset_stats = [
        struct(
            lit(offset).alias("day_offset"),
            count("*").alias("event_count"),
            count(name).alias("return_count"),
            avg(name).alias("mean_return"),
        )
        for name, offset in offsets.items()
    ]
    return (
        anchor_events(wide_bars, rates, instruments)
        .groupBy("feed_id", direction().alias("direction"))
        .agg(array(*offset_stats).alias("path"))
        .select("feed_id", "direction", inline("path"))
    )


def event_return_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily returns from five trading days before to five after each feed's hikes and cuts."""
    return compute_return_paths(
        clean_bars(read_input(spark, data_dir, "bronze_bars")),
        clean_rates(read_input(spark, data_dir, "bronze_rates")),
        read_input(spark, data_dir, "instruments"),
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of all daily returns, as a baseline for event-day moves."""
    quantiles = percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        clean_bars(read_input(spark, data_dir, "bronze_bars"))
        .filter(col("daily_return").isNotNull())
        .join(read_input(spark, data_dir, "instruments"), "instrument_id", "left")
        .groupBy(_kind_or_unknown(), year(DATE_COLUMN).alias("bar_year"))
        .agg(
            count("*").alias("return_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ),
        )
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = YEARLY_FUNNEL_SQL,
    today: date = TODAY,
) -> DataFrame:
    """Publish Silver and Gold from Bronze and run a SQL statement against all layers.

    The default statement reports yearly row counts for each layer.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    instruments = read_input(spark, data_dir, "instruments")
    Refresh(warehouse, warehouse.root / "landing", instruments, today).rebuild()
    warehouse.bootstrap()
    return warehouse.sql(statement)
