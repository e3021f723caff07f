"""Run a stream over all available data, and replay a stored table through it in batches, as in a backfill."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from ratewake.operators.frames import split_by_range
from ratewake.sources.files import Location

NUM_REPLAY_BATCHES = 3


def catch_up(stream_writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    stream_writer.trigger(availableNow=True).start().awaitTermination()


def split_into_periods(df: DataFrame, time_column: str) -> list[DataFrame]:
    """Split all rows into consecutive time ranges for replay."""
    return split_by_range(df, unix_seconds(time_column), NUM_REPLAY_BATCHES)


def replay(
    df: DataFrame,
    time_column: str,
    build_stream: Callable[[DataFrame, Location], DataStreamWriter],
) -> None:
    """Replay ``df`` through ``build_stream(input, checkpoint)``, restarting the query for each time range."""
    spark = df.sparkSession
    temp_dir = Location.scratch(spark)
    input_uri = (temp_dir / "inbox").uri
    for batch_df in split_into_periods(df, time_column):
        batch_df.write.mode("append").parquet(input_uri)
        catch_up(
            build_stream(
                spark.readStream.schema(df.schema).parquet(input_uri),
                temp_dir / "checkpoint",
            )
        )
