"""Ingest files continuously as they land, using the same code path as the daily batch load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ratewake.plans.deliveries import BARS, RATES, Source
from ratewake.plans.ingest import ingest, loaded_rows
from ratewake.sources.files import Location
from ratewake.sources.landing import LandingFolder
from ratewake.sources.warehouse import Warehouse
from ratewake.streaming.replay import catch_up, split_into_periods
from ratewake.streaming.sinks import foreach_batch_writer


def ingest_stream(
    warehouse: Warehouse, source: Source, landing: LandingFolder, checkpoint: Location
) -> DataStreamWriter:
    """Validate, quarantine and append every landed file. The delivery log ensures exactly-once processing.

    The once-a-day guard is disabled, because its outcome would depend on file arrival order.
    """
    return foreach_batch_writer(
        landing.watch(),
        checkpoint,
        lambda receipts_df, _: ingest(
            warehouse, source, landing, receipts=receipts_df, once_a_day=False
        ),
    )


def _stream_archive(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    landing = source.landing(warehouse.root / "landing")
    for deliveries_df in split_into_periods(
        source.archived(spark, data_dir), "received_at"
    ):
        landing.land(deliveries_df)
        catch_up(
            ingest_stream(warehouse, source, landing, warehouse.root / "checkpoint")
        )
    return loaded_rows(warehouse, source).drop("ingestion_day", "source_name")


def stream_bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived price files into an empty Bronze table and return its rows."""
    return _stream_archive(spark, data_dir, BARS)


def stream_rate_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived rate documents into an empty Bronze table and return its rows."""
    return _stream_archive(spark, data_dir, RATES)
