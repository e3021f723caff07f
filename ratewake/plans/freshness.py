"""Detect missing or stale Bronze series and request reloads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, datediff, lit

from ratewake.datasets import DATE, LONG, TEXT, columns
from ratewake.defaults import FRESHNESS_CHECK_DAY
from ratewake.functions.dates import utc_day
from ratewake.functions.verdicts import first_match
from ratewake.plans.deliveries import Source, union_source_reports
from ratewake.session import materialize
from ratewake.sources.inputs import read_input
from ratewake.sources.tables import VersionedTable
from ratewake.sources.warehouse import Warehouse

STALE_AFTER_HOURS = 48

REQUEST_SCHEMA = columns(
    request_key=TEXT, source=TEXT, series_id=LONG, decision=TEXT, requested_on=DATE
)


def classify_freshness(
    bronze: DataFrame, instruments: DataFrame, key: str, today: date
) -> DataFrame:
    """Classify every series in Bronze or referenced by ``instruments`` as ``init``, ``stale`` or ``fresh``."""
    expected_series = instruments.select(key).filter(col(key).isNotNull())
    lag_hours = datediff(lit(today), "latest_day").cast("long") * 24
    decision = first_match(
        {"init": lag_hours.isNull(), "stale": lag_hours >= STALE_AFTER_HOURS}, "fresh"
    )
    return (
        bronze.select(key, "ingested_at")
        .unionByName(expected_series, allowMissingColumns=True)
        .groupBy(col(key).alias("series_id"))
        .agg(utc_day(F.max("ingested_at")).alias("latest_day"))
        .withColumns({"lag_hours": lag_hours, "decision": decision})
    )


def reload_requests(warehouse: Warehouse) -> VersionedTable:
    return warehouse.operations("reload_requests", REQUEST_SCHEMA)


def run_freshness_check(
    warehouse: Warehouse, instruments: DataFrame, today: date
) -> DataFrame:
    """Classify every series and store a reload request for those that are not fresh.

    Requests are deduplicated: one per latest ingestion date for a stale series, one per check date for a missing one.
    """

    def classify_source(source: Source) -> DataFrame:
        table = warehouse.tables[source.bronze.name]
        table.create()
        return classify_freshness(table.read(), instruments, source.bronze.key, today)

    decisions = materialize(union_source_reports(warehouse.spark, classify_source))
    request_key = concat_ws(
        "/", "source", "series_id", "decision", coalesce("latest_day", lit(today))
    )
    requests = decisions.filter(col("decision") != "fresh").withColumns(
        {"request_key": request_key, "requested_on": lit(today)}
    )
    reload_requests(warehouse).append_missing(requests, ["request_key"])
    return decisions


def freshness_sensor(
    spark: SparkSession, data_dir: str, today: date = FRESHNESS_CHECK_DAY
) -> DataFrame:
    """Classify every Bronze series as missing, stale or fresh, and request reloads where needed."""
    return run_freshness_check(
        Warehouse.scratch(spark, data_dir),
        read_input(spark, data_dir, "instruments"),
        today,
    )
