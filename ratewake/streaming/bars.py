"""Streaming price jobs: deduplicated bars, Silver bars, and daily bars aggregated from ticks.

None of them sets a watermark, because a restatement may arrive years late and must still be processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter

from ratewake.datasets import (
    BAR_VALUE_COLUMNS,
    DATE,
    DOUBLE,
    LONG,
    SILVER_BARS,
    TEXT,
    columns,
)
from ratewake.functions.dates import utc_day
from ratewake.functions.numbers import finite_or_null, normalize_negative_zero
from ratewake.operators.series import DATE_COLUMN
from ratewake.plans.incremental import BAR_RULES, BY_QUARTER, MergedSilver
from ratewake.sources.files import Location
from ratewake.sources.inputs import read_input
from ratewake.sources.tables import VersionedTable
from ratewake.streaming.replay import replay
from ratewake.streaming.sinks import (
    foreach_batch_writer,
    foreach_update_writer,
    deduplicate_stream,
)

DISTINCT_BAR_SCHEMA = columns(
    instrument_id=LONG,
    observation_date=DATE,
    **dict.fromkeys(BAR_VALUE_COLUMNS, DOUBLE)
)

DAILY_BAR_KEY = ["event_type", DATE_COLUMN]
DAILY_BAR_SCHEMA = columns(
    event_type=TEXT,
    observation_date=DATE,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    volume=LONG,
)


def distinct_bar_stream(
    table: VersionedTable, bronze: DataFrame, checkpoint: Location
) -> DataStreamWriter:
    """Append bars deduplicated across all loads. Bars that differ in any value column are distinct."""
    value_columns = (
        normalize_negative_zero(finite_or_null(col(name))).alias(name)
        for name in BAR_VALUE_COLUMNS
    )
    return foreach_update_writer(
        deduplicate_stream(bronze.select("instrument_id", DATE_COLUMN, *value_columns)),
        checkpoint,
        table,
        table.append,
    )


def silver_stream(
    silver: MergedSilver, bronze: DataFrame, checkpoint: Location
) -> DataStreamWriter:
    """Merge every micro-batch of Bronze rows into a Silver table."""
    return foreach_batch_writer(bronze, checkpoint, silver.merge)


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Compute OHLC prices and tick count per series and UTC day, independent of arrival order."""
    sort_key = struct("ts", "event_id", "value")
    return (
        ticks.withColumn("value", finite_or_null(col("value")))
        .dropna(subset=["event_type", "ts", "value"])
        .groupBy("event_type", utc_day("ts").alias(DATE_COLUMN))
        .agg(
            F.min(sort_key)["value"].alias("open_price"),
            F.max("value").alias("high_price"),
            F.min("value").alias("low_price"),
            F.max(sort_key)["value"].alias("close_price"),
            count("*").alias("volume"),
        )
    )


def daily_bar_table(location: Location) -> VersionedTable:
    return VersionedTable(location, DAILY_BAR_SCHEMA, BY_QUARTER)


def daily_bar_stream(
    table: VersionedTable, ticks: DataFrame, checkpoint: Location
) -> DataStreamWriter:
    """Upsert the daily bars updated by each micro-batch of ticks."""
    return foreach_update_writer(
        daily_bars(ticks),
        checkpoint,
        table,
        lambda bars_df, progress: table.upsert(bars_df, DAILY_BAR_KEY, progress),
    )


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Bronze bars, dropping redelivered duplicates while keeping corrections."""
    table = VersionedTable(
        Location.scratch(spark) / "distinct_bars", DISTINCT_BAR_SCHEMA
    )
    replay(
        read_input(spark, data_dir, "bronze_bars"),
        "ingested_at",
        partial(distinct_bar_stream, table),
    )
    return table.read()


def stream_silver_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain Silver bars and their returns from the stream of Bronze appends, and return the final table."""
    silver = MergedSilver(Location.scratch(spark) / SILVER_BARS.name, BAR_RULES)
    replay(
        read_input(spark, data_dir, "bronze_bars"),
        "ingested_at",
        partial(silver_stream, silver),
    )
    return silver.read().select(*SILVER_BARS.schema.names)


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ``events`` table as a stream of ticks and return the final table of daily bars."""
    table = daily_bar_table(Location.scratch(spark) / "daily_bars")
    replay(
        read_input(spark, data_dir, "events"), "ts", partial(daily_bar_stream, table)
    )
    return table.read().select(*DAILY_BAR_SCHEMA.names)
