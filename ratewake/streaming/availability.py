"""Track hourly availability per service from the stream of health check rounds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, map_from_arrays, trunc
from pyspark.sql.streaming import DataStreamWriter

from ratewake.datasets import DATE, DOUBLE, INSTANT, LONG, TEXT, columns
from ratewake.functions.dates import utc_day, truncate_to_utc_hour
from ratewake.governance.health import slo_ids, slo_results
from ratewake.sources.files import Location
from ratewake.sources.inputs import read_input
from ratewake.sources.tables import Partitioning, WriterProgress, VersionedTable
from ratewake.streaming.replay import replay
from ratewake.streaming.sinks import foreach_update_writer, deduplicate_stream

AVAILABILITY_KEY = ["hour_start", "slo_id"]
STATUS_COUNT_COLUMNS = {
    "pass": "pass_count",
    "fail": "fail_count",
    "missing": "missing_count",
}
SCHEMA = columns(
    hour_start=INSTANT,
    slo_id=TEXT,
    **dict.fromkeys(STATUS_COUNT_COLUMNS.values(), LONG),
    availability=DOUBLE
)
BY_MONTH = Partitioning("month", DATE, lambda: trunc(utc_day("hour_start"), "month"))


def _aggregate_hourly_counts(counts: DataFrame) -> DataFrame:
    totals = {name: F.sum(name) for name in STATUS_COUNT_COLUMNS.values()}
    availability = totals["pass_count"] / sum(totals.values())
    return counts.groupBy(*AVAILABILITY_KEY).agg(
        *(total.alias(name) for name, total in totals.items()),
        availability.alias("availability")
    )


def _count_statuses(statuses_df: DataFrame) -> DataFrame:
    results_df = statuses_df.select(
        "hour_start",
        explode(map_from_arrays(slo_ids(), "statuses")).alias("slo_id", "status"),
    )
    return _aggregate_hourly_counts(
        results_df.withColumns(
            {
                STATUS_COUNT_COLUMNS[status]: (col("status") == status).cast("int")
                for status in STATUS_COUNT_COLUMNS
            }
        )
    )


def availability_table(location: Location) -> VersionedTable:
    return VersionedTable(location, SCHEMA, BY_MONTH)


def availability_stream(
    table: VersionedTable, health_rounds: DataFrame, checkpoint: Location
) -> DataStreamWriter:
    """Aggregate health check rounds by UTC hour, counting each once even if it is late or duplicated."""
    statuses_df = health_rounds.select(
        "round_id",
        truncate_to_utc_hour("checked_at").alias("hour_start"),
        slo_results()["status"].alias("statuses"),
    )

    def upsert_counts(batch_df: DataFrame, progress: WriterProgress) -> None:
        table.upsert(
            _count_statuses(batch_df),
            AVAILABILITY_KEY,
            progress,
            combine=_aggregate_hourly_counts,
        )

    return foreach_update_writer(
        deduplicate_stream(statuses_df), checkpoint, table, upsert_counts
    )


def stream_service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the health check rounds and return the final hourly availability table."""
    table = availability_table(Location.scratch(spark) / "service_availability")
    replay(
        read_input(spark, data_dir, "health_rounds"),
        "checked_at",
        partial(availability_stream, table),
    )
    return table.read().select(*SCHEMA.names)
