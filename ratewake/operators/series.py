"""Operators on daily time series.

An input log may contain any number of duplicates. :func:`latest_per_day` deduplicates before its shuffle and
partitions by date as well as key to mitigate skew. The result has one row per series and day, so the number
of calendar days bounds every window partition used by the other operators.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    last,
    least,
    lit,
    row_number,
    sequence,
)

DATE_COLUMN = "observation_date"


def series_window(keys: Sequence[str], date_column: str = DATE_COLUMN) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(date_column)


def latest_per_day(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per series and day, ordered by the ``order_by`` columns.

    Spark plans a rank filter as a partial and a final group limit: each task shuffles one row per series
    and day, however many duplicates it read. Unlike ``max(struct(...))``, this allows column pruning.
    """
    newest_first = Window.partitionBy(*keys, DATE_COLUMN).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_rank", row_number().over(newest_first))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def forward_fill(column: str, keys: Sequence[str]) -> Column:
    """Return the latest non-null value as of each day. Leading nulls are preserved."""
    window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return last(column, ignorenulls=True).over(window)


def days_since_previous(keys: Sequence[str], date_column: str = DATE_COLUMN) -> Column:
    return datediff(
        date_column, lag(date_column).over(series_window(keys, date_column))
    )


def find_gaps(series: DataFrame, keys: Sequence[str], max_gap_days: int) -> DataFrame:
    """Return pairs of consecutive observation dates that are more than ``max_gap_days`` days apart."""
    return (
        series.select(
            *keys,
            lag(DATE_COLUMN).over(series_window(keys)).alias("gap_start"),
            col(DATE_COLUMN).alias("gap_end")
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start"))
        .filter(col("gap_days") > max_gap_days)
    )


def expand_for_asof_join(
    series: DataFrame, keys: Sequence[str], tolerance_days: int, join_column: str
) -> DataFrame:
    """Explode each row into the ``join_column`` dates it matches in a forward as-of join within ``tolerance_days``.

    Each date appears at most once per series, so the as-of join becomes an equi-join on ``join_column``
    with no range condition or ranking. ``lag_days`` is the number of days from that date to the observation.
    """
    max_lag_days = least(days_since_previous(keys) - 1, lit(tolerance_days))
    return (
        series.withColumn("_furthest", max_lag_days)
        .withColumn("lag_days", explode(sequence(lit(0), col("_furthest"))))
        .withColumn(join_column, date_sub(DATE_COLUMN, "lag_days"))
        .drop("_furthest")
    )
