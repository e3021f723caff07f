"""Compare two tables, with or without a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct, when

from ratewake.functions.verdicts import first_match, joined_matches


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return added, removed and changed keys, with ``change_kind``, ``changed_columns``, ``old`` and ``new``."""
    value_cols = [column for column in new_df.columns if column not in keys]
    before, after = col("old"), col("new")
    change_kind = first_match(
        {
            "added": before.isNull(),
            "removed": after.isNull(),
            "changed": ~before.eqNullSafe(after),
        }
    )
    changed_columns = joined_matches(
        {name: ~before[name].eqNullSafe(after[name]) for name in value_cols}, ","
    )
    return (
        old_df.select(*keys, struct(*value_cols).alias("old"))
        .join(
            new_df.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
        )
        .withColumn("change_kind", change_kind)
        .filter(col("change_kind").isNotNull())
        .withColumn(
            "changed_columns", when(col("change_kind") == "changed", changed_columns)
        )
    )


def reconcile(source_df: DataFrame, copy_df: DataFrame, group_col: str) -> DataFrame:
    """Count source rows, copy rows, and the copy's missing and extra rows for each value of ``group_col``.

    Rows are compared on all columns, counting duplicates. Both directions share one shuffle.
    """
    tagged_df = source_df.withColumn("_is_copy", lit(False)).unionByName(
        copy_df.withColumn("_is_copy", lit(True))
    )
    count_diff = col("in_source") - col("in_copy")
    return (
        tagged_df.groupBy(*source_df.columns)
        .agg(
            count_if(~col("_is_copy")).alias("in_source"),
            count_if("_is_copy").alias("in_copy"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("in_source").alias("source_rows"),
            F.sum("in_copy").alias("copy_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("extra_rows"),
        )
    )
