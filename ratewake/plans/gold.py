"""Build Gold event study features: price behaviour around each change in an instrument's policy rate.

Features are computed once per bar, reusing the partitioning by instrument from the cleaning step. To avoid
shuffling the bars again, each instrument is joined to its feed's event calendar, and each bar looks up the
dates for which it is the next trading day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    product,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from ratewake.datasets import GOLD_FEATURES
from ratewake.defaults import TODAY
from ratewake.functions.verdicts import first_match
from ratewake.operators.frames import salted_join
from ratewake.operators.quality import GATE_COLUMN, with_quality_gate
from ratewake.operators.series import DATE_COLUMN, series_window, expand_for_asof_join
from ratewake.plans.silver import (
    clean_bars,
    clean_rates,
    clean_rates_by_kind,
    gated_bars,
    gated_rates,
)
from ratewake.session import sql_with_views
from ratewake.sources.inputs import read_input
from ratewake.sources.warehouse import Warehouse

# An event is anchored on the first bar at most this many calendar days after it.
ANCHOR_TOLERANCE_DAYS = 3

# Number of bars on each side of the anchor in the event window.
WINDOW_BARS = 5

_INSTRUMENT = ["instrument_id"]


def direction() -> Column:
    return when(col("rate_change_bps") > 0, "hike").otherwise("cut")


def rate_events(rates: DataFrame) -> DataFrame:
    """Return Silver rates with a non-null, non-zero change, renaming the date column to ``event_date``."""
    return rates.filter(col("rate_change_bps") != 0).withColumnRenamed(
        DATE_COLUMN, "event_date"
    )


def with_window_features(bars: DataFrame) -> DataFrame:
    """Add the previous close, trailing volatility and compounded forward return to each bar."""
    window = series_window(_INSTRUMENT)
    has_before = lag(DATE_COLUMN, WINDOW_BARS).over(window).isNotNull()
    has_after = lead(DATE_COLUMN, WINDOW_BARS).over(window).isNotNull()
    volatility = stddev_samp("daily_return").over(window.rowsBetween(-WINDOW_BARS, -1))
    daily_factor = 1 + coalesce("daily_return", lit(0.0)) / 100
    compound_factor = product(daily_factor).over(window.rowsBetween(1, WINDOW_BARS))
    return bars.withColumns(
        {
            "has_before": has_before,
            "has_after": has_after,
            "pre_close": lag("close_price").over(window),
            "volatility_pre_5d": when(has_before, volatility),
            "return_5d": when(has_after, (compound_factor - 1) * 100),
        }
    )


def _build_anchor_lookup(bars: DataFrame) -> DataFrame:
    return expand_for_asof_join(
        with_window_features(bars), _INSTRUMENT, ANCHOR_TOLERANCE_DAYS, "event_date"
    )


def _event_calendars(rates: DataFrame) -> DataFrame:
    """Build a date-to-events map for each feed, with at most one entry per calendar day."""
    events = rate_events(rates)
    event_struct = struct(*events.drop("feed_id", "event_date").columns)
    return (
        events.groupBy("feed_id", "event_date")
        .agg(collect_list(event_struct).alias("events"))
        .groupBy("feed_id")
        .agg(
            map_from_entries(collect_list(struct("event_date", "events"))).alias(
                "calendar"
            )
        )
    )


def anchor_events(
    bars: DataFrame, rates: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return one row per instrument and event with a full window, including features and all input columns."""
    return (
        _build_anchor_lookup(bars)
        .filter(col("has_before") & col("has_after"))
        .join(
            salted_join(
                instruments, _event_calendars(rates), "feed_id", "instrument_id"
            ),
            "instrument_id",
        )
        .select("*", inline(try_element_at("calendar", col("event_date"))))
        .drop("calendar")
        .withColumns(
            {
                "rate_level_pct": col("rate_pct"),
                "is_rate_hike": col("rate_change_bps") > 0,
                "is_rate_cut": col("rate_change_bps") < 0,
                "return_1d": col("daily_return"),
            }
        )
    )


def event_features(
    bars: DataFrame, rates: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute Gold features from cleaned Silver rows."""
    return anchor_events(bars, rates, instruments).select(*GOLD_FEATURES.schema.names)


def gated_features(
    bars: DataFrame, rates: DataFrame, instruments: DataFrame, today: date
) -> DataFrame:
    """Compute Gold features and apply the quality gate. An instrument also fails if its Silver bars or feed failed."""
    events = anchor_events(
        bars.withColumnRenamed(GATE_COLUMN, "bars_passed"),
        rates.withColumnRenamed(GATE_COLUMN, "feed_passed"),
        instruments,
    )
    upstream_failed = ~(col("bars_passed") & col("feed_passed"))
    gated = with_quality_gate(
        events, _INSTRUMENT, GOLD_FEATURES.rules, today, upstream_failed
    )
    return gated.select(*GOLD_FEATURES.schema.names, GATE_COLUMN)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the Bronze tables in ``data_dir`` and run :func:`anchor_events`, without quality gates."""
    return anchor_events(
        clean_bars(read_input(spark, data_dir, "bronze_bars")),
        clean_rates(read_input(spark, data_dir, "bronze_rates")),
        read_input(spark, data_dir, "instruments"),
    )


def read_gated_features(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Clean and validate the Bronze tables in ``data_dir`` and run :func:`gated_features`."""
    return gated_features(
        gated_bars(read_input(spark, data_dir, "bronze_bars"), today),
        gated_rates(read_input(spark, data_dir, "bronze_rates"), today),
        read_input(spark, data_dir, "instruments"),
        today,
    )


def build_gold_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Build, validate and publish Gold. Return the published and quarantined rows as stored."""
    table = Warehouse.given_or_scratch(spark, warehouse_dir).gold_features
    table.publish(read_gated_features(spark, data_dir, today))
    return table.read_written()


def gold_features_by_rate_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold features for each feed's main, deposit and lending rates in one pass over the bars."""
    return anchor_events(
        clean_bars(read_input(spark, data_dir, "bronze_bars")),
        clean_rates_by_kind(read_input(spark, data_dir, "bronze_rates")),
        read_input(spark, data_dir, "instruments"),
    ).select("rate_kind", *GOLD_FEATURES.schema.names)


def bar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window features for every trading day, as a baseline for comparison with event days."""
    bars = with_window_features(clean_bars(read_input(spark, data_dir, "bronze_bars")))
    return bars.select(
        "instrument_id", DATE_COLUMN, "pre_close", "volatility_pre_5d", "return_5d"
    )


def rate_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's main rate changes. The cleaned rates stay registered as the ``silver_rates`` view."""
    views = {"silver_rates": clean_rates(read_input(spark, data_dir, "bronze_rates"))}
    return rate_events(
        sql_with_views(spark, "SELECT * FROM silver_rates", views)
    ).withColumn("direction", direction())


def match_trading_days(
    bars: DataFrame, rates: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return each instrument-event pair with its anchor date and the reason Gold includes or excludes it."""
    events = rate_events(rates).select("feed_id", "event_date")
    instrument_events = salted_join(
        instruments.select("instrument_id", "feed_id"),
        events,
        "feed_id",
        "instrument_id",
    )
    outcome = first_match(
        {
            "no_trading_day": col(DATE_COLUMN).isNull(),
            "short_before": ~col("has_before"),
            "short_after": ~col("has_after"),
        },
        "kept",
    )
    return instrument_events.join(
        _build_anchor_lookup(bars), ["instrument_id", "event_date"], "left"
    ).select(
        "instrument_id",
        "event_date",
        col(DATE_COLUMN).alias("trading_date"),
        "lag_days",
        outcome.alias("outcome"),
    )


def event_trading_day_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rate changes reach Gold for each instrument and why the others are excluded."""
    return match_trading_days(
        clean_bars(read_input(spark, data_dir, "bronze_bars")),
        clean_rates(read_input(spark, data_dir, "bronze_rates")),
        read_input(spark, data_dir, "instruments"),
    )
