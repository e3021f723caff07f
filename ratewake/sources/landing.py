"""Landing zone for fetched files awaiting ingestion::

    <landing>/drops/<drop>/<delivery id>.<extension>    raw files, exactly as received
    <landing>/receipts/*.parquet                        one row per file: series, arrival time, drop, size

Receipts act as a manifest and are committed after their files. Readers start from the receipts, so they
can skip partially written files, detect empty ones, and open only the files they need.
"""

import json
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    regexp_extract,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from ratewake.datasets import LONG, TEXT, columns
from ratewake.functions.numbers import total
from ratewake.functions.text import concat
from ratewake.operators.lookup import Lookup
from ratewake.session import create_small_dataframe
from ratewake.sources.files import (
    Location,
    supports_direct_file_access,
    read_named_files,
    read_whole_files,
    estimate_task_count,
    write_named_files,
)

# Captures the drop name and delivery ID from the end of a file path.
_FILE_PATH_PATTERN = r"([^/]+)/(?:delivery_id=)?(-?[0-9]+)(?:\.\w+|/part-[^/]+)$"


class LandingFolder:
    """Landing zone for one source. ``delivery_schema`` defines the per-file metadata, excluding the content."""

    def __init__(self, location: Location, extension: str, delivery_schema: StructType):
        self.spark = location.spark
        self._drops = location / "drops"
        self._receipts = location / "receipts"
        self._extension = extension
        self._receipt_schema = StructType(
            [*delivery_schema, *columns(drop_name=TEXT, size_bytes=LONG)]
        )

    def _file_name(self) -> Column:
        return concat(col("delivery_id").cast("string"), f".{self._extension}")

    def land(self, deliveries_df: DataFrame) -> None:
        """Write each row's ``content`` to a file in a new drop directory. Null content produces an empty file."""
        drop_name = uuid4().hex
        drop_dir = self._drops / drop_name
        self._drops.make_folder()
        if supports_direct_file_access(self._drops):
            write_named_files(
                deliveries_df.withColumn("path", self._file_name()), drop_dir
            )
        else:
            # Fall back to Spark's writer, which supports any file system but creates a directory per file.
            deliveries_df.select("delivery_id", "content").write.partitionBy(
                "delivery_id"
            ).text(drop_dir.uri)
        size_bytes = coalesce(octet_length("content"), lit(0))
        receipts_df = deliveries_df.withColumns(
            {"drop_name": lit(drop_name), "size_bytes": size_bytes}
        )
        receipts_df.to(self._receipt_schema).write.mode("append").parquet(
            self._receipts.uri
        )

    def receipts(self) -> DataFrame:
        if not self._receipts.exists():
            return create_small_dataframe(self.spark, [], self._receipt_schema)
        return self.spark.read.schema(self._receipt_schema).parquet(self._receipts.uri)

    def watch(self) -> DataFrame:
        """Return the receipts as a streaming DataFrame. The stream can start before any receipts exist."""
        self._receipts.make_folder()
        return self.spark.readStream.schema(self._receipt_schema).parquet(
            self._receipts.uri
        )

    def _scan(self, receipts_df: DataFrame, num_tasks: int) -> DataFrame:
        """Scan the referenced drop directories in full and join to the receipts. Used when only Spark has access."""
        lookup = Lookup.of(receipts_df, drops=to_json(collect_set("drop_name")))
        # File scans skip empty files, so build those rows from the receipts.
        empty_files_df = lookup.rows.filter(col("size_bytes") == 0).withColumn(
            "content", lit("")
        )
        if not lookup.count:
            return empty_files_df
        drop_dirs = [
            self._drops / name for name in json.loads(lookup.measured["drops"])
        ]
        files_df = read_whole_files(
            self.spark, drop_dirs, recursiveFileLookup="true"
        ).select(
            regexp_extract("path", _FILE_PATH_PATTERN, 1).alias("drop_name"),
            regexp_extract("path", _FILE_PATH_PATTERN, 2)
            .try_cast("long")
            .alias("delivery_id"),
            "content",
        )
        joined_df = lookup.join(
            files_df.coalesce(num_tasks),
            ["delivery_id", "drop_name"],
            "inner",
            spread_by="delivery_id",
        )
        return empty_files_df.unionByName(joined_df)

    def open(self, receipts_df: DataFrame) -> DataFrame:
        """Deduplicate receipts to the earliest per delivery and read each file into ``content``.

        Receipts are repartitioned across tasks, and each task opens only its own files. A receipt whose
        file is missing yields no row, so it stays pending until the file is restored.
        """
        metadata_cols = [
            name
            for name in self._receipt_schema.names
            if name not in ("delivery_id", "received_at")
        ]
        num_tasks = estimate_task_count(
            self.spark, *receipts_df.agg(count("*"), total("size_bytes")).first()
        )
        earliest_df = (
            receipts_df.repartition(num_tasks, "delivery_id")
            .groupBy("delivery_id")
            .agg(F.min(struct("received_at", *metadata_cols)).alias("receipt"))
            .select("delivery_id", "receipt.*")
        )
        if supports_direct_file_access(self._drops):
            paths_df = earliest_df.withColumn(
                "path", concat(col("drop_name"), "/", self._file_name())
            )
            deliveries_df = read_named_files(paths_df, self._drops).filter(
                col("content").isNotNull()
            )
        else:
            deliveries_df = self._scan(earliest_df, num_tasks)
        return deliveries_df.drop("drop_name", "size_bytes", "path")
