"""Clean and deduplicate Bronze data to one row per series and date.

Deduplication runs before derived columns are computed, so reloading the same history does not affect returns.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lag, try_divide, weekday

from ratewake.datasets import BAR_VALUE_COLUMNS, SILVER_BARS, SILVER_RATES
from ratewake.defaults import TODAY
from ratewake.functions.numbers import finite_or_null, round_half_even
from ratewake.functions.verdicts import first_match
from ratewake.operators.quality import with_quality_gate
from ratewake.operators.series import (
    DATE_COLUMN,
    series_window,
    forward_fill,
    latest_per_day,
)
from ratewake.sources.inputs import read_input
from ratewake.sources.warehouse import Warehouse

# Sort order for deduplication: the last Bronze row per series and date is kept.
LOAD_ORDER = ("ingested_at", "batch_id", "row_seq")

# Regex patterns for each policy rate, matched anywhere in rate_type and ignoring ASCII case.
RATE_KIND_PATTERNS = {
    "main": "MRO|Main Refinancing Operations",
    "deposit": "DFR|Deposit Facility",
    "lending": "MLF|Marginal Lending Facility",
}

_SATURDAY = 5


class EmptyBronzeError(ValueError):
    """Raised when a Bronze input is empty, to avoid overwriting published data with an empty table."""


def require_non_empty(bronze: DataFrame, table_name: str) -> DataFrame:
    if bronze.isEmpty():
        raise EmptyBronzeError(f"{table_name} has no rows")
    return bronze


def bar_readings(bronze: DataFrame, order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Filter Bronze bars to weekdays and replace non-finite values with null."""
    return bronze.filter(weekday(DATE_COLUMN) < _SATURDAY).select(
        "instrument_id",
        DATE_COLUMN,
        *order,
        *(finite_or_null(col(name)).alias(name) for name in BAR_VALUE_COLUMNS),
    )


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return``, the percentage change in close price from the previous bar."""
    ratio = try_divide(
        "close_price", lag("close_price").over(series_window(["instrument_id"]))
    )
    return bars.withColumn("daily_return", round_half_even((ratio - 1) * 100, 4))


def clean_bars(bronze: DataFrame, order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Deduplicate to one bar per instrument and weekday date, and add the daily return."""
    latest = latest_per_day(bar_readings(bronze, order), ["instrument_id"], order)
    return with_daily_return(latest).select(*SILVER_BARS.schema.names)


def rate_kind() -> Column:
    return first_match(
        {
            kind: col("rate_type").rlike(f"(?i){pattern}")
            for kind, pattern in RATE_KIND_PATTERNS.items()
        }
    )


def filter_main_rates(bronze: DataFrame) -> DataFrame:
    return bronze.filter(col("rate_type").rlike(f"(?i){RATE_KIND_PATTERNS['main']}"))


def rate_readings(
    bronze: DataFrame, keys: Sequence[str], order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Select Bronze rates with a non-null date.

    ``has_rate`` takes precedence over the load order, so a later null never overwrites a valid rate.
    """
    rate = finite_or_null(col("rate_pct"))
    return bronze.filter(col(DATE_COLUMN).isNotNull()).select(
        *keys,
        DATE_COLUMN,
        rate.isNotNull().alias("has_rate"),
        *order,
        rate.alias("observed_pct"),
    )


def with_rate_change(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``rate_pct``, the forward-filled observed rate, and its change in basis points."""
    rate_diff = col("rate_pct") - lag("rate_pct").over(series_window(keys))
    filled = rates.withColumn("rate_pct", forward_fill("observed_pct", keys))
    return filled.withColumn("rate_change_bps", round_half_even(rate_diff * 100, 1))


def _clean_rate_series(
    bronze: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    latest = latest_per_day(
        rate_readings(bronze, keys, order), keys, ["has_rate", *order]
    )
    return with_rate_change(latest, keys).select(
        *keys, DATE_COLUMN, "rate_pct", "rate_change_bps"
    )


def clean_rates(bronze: DataFrame, order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Deduplicate to one main rate per feed and date, and add the rate change."""
    return _clean_rate_series(filter_main_rates(bronze), ["feed_id"], order)


def clean_rates_by_kind(bronze: DataFrame) -> DataFrame:
    """Deduplicate to one rate per feed, ``rate_kind`` and date. Forward fills and changes are computed per kind."""
    classified = bronze.withColumn("rate_kind", rate_kind()).filter(
        col("rate_kind").isNotNull()
    )
    return _clean_rate_series(classified, ["feed_id", "rate_kind"], LOAD_ORDER)


def gated_bars(
    bronze: DataFrame, today: date = TODAY, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    return with_quality_gate(
        clean_bars(bronze, order), [SILVER_BARS.key], SILVER_BARS.rules, today
    )


def gated_rates(
    bronze: DataFrame, today: date = TODAY, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    return with_quality_gate(
        clean_rates(bronze, order), [SILVER_RATES.key], SILVER_RATES.rules, today
    )


def build_silver_bars(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Clean, validate and publish the bars. Return the published and quarantined rows as stored."""
    bronze = require_non_empty(
        read_input(spark, data_dir, "bronze_bars"), "bronze_bars"
    )
    table = Warehouse.given_or_scratch(spark, warehouse_dir).silver_bars
    table.publish(gated_bars(bronze, today))
    return table.read_written()


def build_silver_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Clean, validate and publish the main rates. Return the published and quarantined rows as stored."""
    bronze = require_non_empty(
        read_input(spark, data_dir, "bronze_rates"), "bronze_rates"
    )
    table = Warehouse.given_or_scratch(spark, warehouse_dir).silver_rates
    table.publish(gated_rates(bronze, today))
    return table.read_written()
