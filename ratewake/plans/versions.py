"""Time travel reads and diffs between published table versions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratewake.defaults import HALF_YEAR_CLOSE, TODAY
from ratewake.operators.compare import diff_by_key
from ratewake.operators.frames import union_all
from ratewake.operators.series import DATE_COLUMN
from ratewake.plans.silver import gated_bars
from ratewake.session import run_concurrently
from ratewake.sources.inputs import read_input
from ratewake.sources.warehouse import GatedTable, Warehouse

_BAR_KEY = ["instrument_id", DATE_COLUMN]


def _publish_cutoff_and_current(
    spark: SparkSession, data_dir: str, cutoff: datetime, today: date
) -> tuple[GatedTable, str]:
    """Publish Silver bars as of ``cutoff``, then overwrite them using all Bronze rows.

    Return the table and the snapshot ID of the cutoff version.
    """
    bronze = read_input(spark, data_dir, "bronze_bars")
    table = Warehouse.scratch(spark).silver_bars
    snapshots = [
        gated_bars(rows, today)
        for rows in (bronze.filter(col("ingested_at") < cutoff), bronze)
    ]
    cutoff_version, _ = [
        table.commit("overwrite", staged, notes={"report": report})
        for staged, report in run_concurrently(
            spark, table.stage_with_report, snapshots
        )
    ]
    return table, cutoff_version.snapshot_id


def snapshot_pinned_read(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HALF_YEAR_CLOSE,
    today: date = TODAY,
) -> DataFrame:
    """Overwrite Silver bars, then read the previous snapshot by ID and union it with the current one."""
    table, cutoff_snapshot_id = _publish_cutoff_and_current(
        spark, data_dir, cutoff, today
    )
    return union_all(
        rows.select(
            lit(read_as).alias("read_as"), *_BAR_KEY, "close_price", "daily_return"
        )
        for read_as, rows in {
            "pinned": table.read(cutoff_snapshot_id),
            "current": table.read(),
        }.items()
    )


def diff_bars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and restated bars, with the changed columns and the old and new close prices."""
    return diff_by_key(old, new, _BAR_KEY).select(
        *_BAR_KEY,
        "change_kind",
        "changed_columns",
        col("old.close_price").alias("old_close"),
        col("new.close_price").alias("new_close"),
    )


def silver_version_diff(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HALF_YEAR_CLOSE,
    today: date = TODAY,
) -> DataFrame:
    """Diff the published Silver bars as of ``cutoff`` against the current version."""
    table, cutoff_snapshot_id = _publish_cutoff_and_current(
        spark, data_dir, cutoff, today
    )
    return diff_bars(table.read(cutoff_snapshot_id), table.read())
