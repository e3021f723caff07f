"""Warehouse setup and maintenance: import, compaction, backup and restore, and exports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from ratewake.datasets import GOLD_FEATURES, SILVER_BARS, SILVER_RATES, Dataset
from ratewake.defaults import TODAY
from ratewake.operators.compare import reconcile
from ratewake.operators.frames import (
    broadcast_if_small,
    split_by_range,
    input_file_count,
    size_in_bytes,
    union_all,
)
from ratewake.operators.quality import GATE_COLUMN, require_schema
from ratewake.plans.gold import gated_features
from ratewake.plans.silver import gated_bars, gated_rates
from ratewake.session import run_concurrently, materialize_and_measure
from ratewake.sources.exports import asset_path, export_asset
from ratewake.sources.files import Location
from ratewake.sources.inputs import read_input
from ratewake.sources.tables import WriterProgress, VersionedTable
from ratewake.sources.warehouse import BY_INGESTION_DAY, Warehouse

# Target file size for compaction: about 60 MB of bars.
ROWS_PER_FILE = 2_000_000

_INGESTION_DAY_COLUMN = BY_INGESTION_DAY.column


def import_history(table: VersionedTable, history: DataFrame) -> None:
    """Backfill a table's daily partitions with existing Bronze rows. Subsequent imports are no-ops."""
    table.append(history, WriterProgress("history_import", 0))


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return each table's layer, row count and partition column as found in storage."""
    layer_by_table = {
        table: layer for layer, tables in warehouse.layers.items() for table in tables
    }

    def describe_table(table: VersionedTable) -> DataFrame:
        rows = table.read()
        partition_column = table.version().partition_column
        return rows.select(
            lit(layer_by_table[table]).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            lit(partition_column if partition_column in rows.columns else None)
            .cast("string")
            .alias("partition_column"),
        )

    return union_all(run_concurrently(warehouse.spark, describe_table, layer_by_table))


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import Bronze, create missing tables and describe the result. Bootstrap runs twice to exercise idempotency."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda table: import_history(table, read_input(spark, data_dir, table.name)),
        [warehouse.bronze_bars, warehouse.bronze_rates],
    )
    warehouse.bootstrap()
    Warehouse(warehouse.root).bootstrap()
    return describe_tables(warehouse)


def _source_file_column(rows: DataFrame) -> Column:
    """Return each row's source file path, or an empty string if there are no files and thus no ``_metadata``."""
    return col("_metadata.file_path") if input_file_count(rows) else lit("")


def compact(table: VersionedTable) -> DataFrame:
    """Compact the Bronze partitions where ``files`` exceeds ``files_needed``. Return both counts per day.

    The new files replace the old ones in one commit, and earlier versions stay readable. A large day is
    repartitioned into one task per target file, by row position, so that duplicate rows do not cause skew.
    """
    base_version = table.version()
    stored = table.read_written(base_version.snapshot_id)
    file_counts = stored.groupBy(_INGESTION_DAY_COLUMN).agg(
        count_distinct(_source_file_column(stored)).alias("files"),
        ceil(count("*") / ROWS_PER_FILE).alias("files_needed"),
    )
    file_counts, stats = materialize_and_measure(
        file_counts, size=size_in_bytes(file_counts, *file_counts.columns)
    )
    fragmented_days = file_counts.filter(col("files") > col("files_needed"))
    if partitions := {
        day
        for (day,) in fragmented_days.select(
            col(_INGESTION_DAY_COLUMN).cast("string")
        ).collect()
    }:
        # The join is on the partition column, so the days that need no rewrite are pruned from the scan.
        rows = (
            stored.withColumn(
                "position", xxhash64("_metadata.file_path", "_metadata.row_index")
            )
            .join(
                broadcast_if_small(fragmented_days, stats["size"]),
                _INGESTION_DAY_COLUMN,
            )
            .repartition(_INGESTION_DAY_COLUMN, pmod("position", "files_needed"))
            .select(*stored.columns)
        )
        table.commit(
            "compact",
            table.stage(rows, rebalance=False),
            replaces=base_version.folders_of(partitions),
        )
    return file_counts


def consolidate_partitions(table: VersionedTable) -> None:
    """Consolidate each partition into one folder, so that version metadata stays small despite frequent appends."""
    table.rewrite(
        [
            folder
            for folders in table.version().layers().values()
            if len(folders) > 1
            for folder in folders
        ]
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, appends: int = 3
) -> DataFrame:
    """Append all Bronze batches with concurrent writers, compact, and report row and file counts per day."""
    table = Warehouse.scratch(spark).bronze_bars
    splits = split_by_range(
        read_input(spark, data_dir, table.name), F.hash("batch_id"), appends
    )
    run_concurrently(spark, table.append, splits)
    stats_before = compact(table).select(
        _INGESTION_DAY_COLUMN, col("files").alias("files_before")
    )
    rows = table.read()
    stats_after = (
        rows.groupBy(
            _INGESTION_DAY_COLUMN,
            "batch_id",
            "instrument_id",
            _source_file_column(rows).alias("file"),
        )
        .count()
        .groupBy(_INGESTION_DAY_COLUMN)
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("batch_id").alias("batch_count"),
            count_distinct("instrument_id").alias("instrument_count"),
            count_distinct("file").alias("files_after"),
        )
    )
    return stats_after.join(stats_before, _INGESTION_DAY_COLUMN).select(
        *stats_after.columns[:-1], "files_before", "files_after"
    )


def back_up(
    table: VersionedTable, backup: Location, snapshot_id: str | None = None
) -> None:
    """Write a table snapshot as standalone Parquet. An existing backup is never overwritten."""
    table.read(snapshot_id).write.parquet((backup / table.name).uri)


def restore(table: VersionedTable, backup: Location) -> None:
    """Copy a backup into a new table. The restored table does not depend on the backup files.

    The data is copied without repartitioning to avoid a shuffle.
    """
    if table.latest():
        raise FileExistsError(
            f"{table.location.uri} exists; restore into a new warehouse"
        )
    rows = table.spark.read.parquet((backup / table.name).uri).drop(
        _INGESTION_DAY_COLUMN
    )
    require_schema(table.schema(), rows.schema, f"the backup of {table.name}")
    restore_location = table.location / "restored"
    rows.write.parquet(restore_location.uri)
    table.adopt(restore_location.uri)


def run_restore_drill(
    warehouse: Warehouse, backup: Location, target: Warehouse
) -> DataFrame:
    """Back up both Bronze tables, restore them into ``target`` and reconcile all rows by ingestion day."""

    def verify_restore(table: VersionedTable) -> DataFrame:
        snapshot_id = table.version().snapshot_id
        target_table = target.tables[table.name]
        back_up(table, backup, snapshot_id)
        restore(target_table, backup)
        return reconcile(
            table.read(snapshot_id), target_table.read(), _INGESTION_DAY_COLUMN
        ).select(
            lit(table.name).alias("table_name"),
            _INGESTION_DAY_COLUMN,
            "source_rows",
            col("copy_rows").alias("restored_rows"),
            "missing_rows",
            "extra_rows",
            (col("missing_rows") + col("extra_rows") == 0).alias("passed"),
        )

    return union_all(
        run_concurrently(
            warehouse.spark,
            verify_restore,
            [warehouse.bronze_bars, warehouse.bronze_rates],
        )
    )


def restore_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that Bronze can be restored into a new warehouse from its backup alone, without data loss."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return run_restore_drill(
        warehouse, Location.scratch(spark), Warehouse.scratch(spark)
    )


def summarize_export(dataset: Dataset, loaded: DataFrame) -> DataFrame:
    return loaded.select(
        lit(dataset.asset_key).alias("asset_key"),
        lit(asset_path(dataset.asset_key)).alias("export_path"),
        count("*").alias("row_count"),
        count_if(GATE_COLUMN).alias("passed_count"),
        count_distinct(dataset.key).alias("series_count"),
        F.min(dataset.rules.date_column).alias("first_date"),
        F.max(dataset.rules.date_column).alias("last_date"),
    )


def asset_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Export Silver and Gold under their asset keys, then read back and summarise each export."""
    output = Location.given_or_scratch(spark, output_dir)
    silver_assets = {
        SILVER_BARS.asset_key: gated_bars(
            read_input(spark, data_dir, "bronze_bars"), today
        ),
        SILVER_RATES.asset_key: gated_rates(
            read_input(spark, data_dir, "bronze_rates"), today
        ),
    }
    bars, rates = run_concurrently(
        spark, lambda key: export_asset(silver_assets[key], output, key), silver_assets
    )
    features = gated_features(
        bars, rates, read_input(spark, data_dir, "instruments"), today
    )
    gold = export_asset(features, output, GOLD_FEATURES.asset_key)
    return union_all(
        map(
            summarize_export,
            [SILVER_BARS, SILVER_RATES, GOLD_FEATURES],
            [bars, rates, gold],
        )
    )
