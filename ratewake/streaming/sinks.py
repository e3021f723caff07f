"""Write micro-batches to versioned tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from ratewake.session import STREAM_STATE_SETTINGS
from ratewake.sources.files import Location
from ratewake.sources.tables import WriterProgress, VersionedTable

type BatchWriter = Callable[[DataFrame, WriterProgress], object]


def foreach_batch_writer(
    df: DataFrame, checkpoint: Location, write_batch: BatchWriter
) -> DataStreamWriter:
    """Pass each micro-batch to ``write_batch``, with the writer progress used to skip committed batches.

    Batch IDs are only unique within a checkpoint, so the checkpoint path identifies the writer.
    """
    writer_id = f"stream:{checkpoint.qualified()}"
    return df.writeStream.option("checkpointLocation", checkpoint.uri).foreachBatch(
        lambda batch_df, batch_id: write_batch(
            batch_df, WriterProgress(writer_id, batch_id)
        )
    )


def foreach_update_writer(
    aggregated_df: DataFrame,
    checkpoint: Location,
    table: VersionedTable,
    write_batch: BatchWriter,
) -> DataStreamWriter:
    """Pass each micro-batch's updated aggregates to ``write_batch``, unless already committed to ``table``.

    State is stored in RocksDB unless the session already configures a state store.
    """
    conf = aggregated_df.sparkSession.conf
    for name, value in STREAM_STATE_SETTINGS.items():
        conf.set(name, conf.get(name, value))

    def write_if_uncommitted(updates_df: DataFrame, progress: WriterProgress) -> None:
        if table.has_reached(progress):
            # The batch is already committed, but it must still be evaluated to update the streaming state.
            updates_df.write.format("noop").mode("append").save()
        else:
            write_batch(updates_df, progress)

    return foreach_batch_writer(
        aggregated_df, checkpoint, write_if_uncommitted
    ).outputMode("update")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first micro-batch containing it. Use with :func:`foreach_update_writer`.

    A streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task, whereas an aggregation
    combines them map-side. A row is new as long as all its occurrences share one batch timestamp.
    """
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
