"""Running aggregates, row numbering, as-of joins and percentiles for groups of any size.

A plain window sorts each group in one task. These operators split a group into blocks by sort order,
process the blocks in parallel, and exchange only one aggregate value per block.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    floor,
    get,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from ratewake.functions.dates import epoch_hour
from ratewake.session import materialize

# monotonically_increasing_id() stores the position within a partition in its lowest 33 bits.
_POSITION_BITS = 33

# Percentile blocks grow geometrically; each has a relative width of about 1.6%.
_BLOCKS_PER_LOG_UNIT = 64


def running(
    df: DataFrame,
    output_column: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``output_column``, a running aggregate of ``value`` per group, including the current row if ``inclusive``.

    ``agg_func`` must be able to merge its own partial results, like ``F.sum`` or ``F.max``.
    ``block`` must be non-decreasing when rows are sorted by ``order``.
    """
    with_blocks = df.withColumns({"_block": block, "_value": value})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        with_blocks.groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(preceding_window),
                "_is_carry": lit(True),
            }
        )
        .filter(col("_value").isNotNull())
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc_nulls_last("_is_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        with_blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_column, agg_func("_value").over(block_window))
        .filter(col("_is_carry").isNull())
        .drop("_block", "_value", "_is_carry")
    )


def as_of(
    probes: DataFrame,
    history: DataFrame,
    *,
    key: str,
    asked_at: str,
    valid_from: str,
    state: Sequence[str],
) -> DataFrame:
    """As-of join each probe to the ``state`` columns of its key's latest history row at or before ``asked_at``.

    Timestamp ties in the history are broken by the state columns. Both sides are unioned into one timeline
    instead of being joined, so the cost scales with the sum of their sizes rather than the product.
    """
    history_entries = history.select(
        key, col(valid_from).alias("_at"), struct(valid_from, *state).alias("_entry")
    )
    is_probe = col("_entry").isNull()
    timeline = running(
        probes.withColumn("_at", col(asked_at)).unionByName(
            history_entries, allowMissingColumns=True
        ),
        "_latest",
        F.max,
        col("_entry"),
        keys=[key],
        order=["_at", is_probe],
        block=epoch_hour("_at"),
    )
    return timeline.filter(is_probe).select(
        *probes.columns, *(f"_latest.{column}" for column in state)
    )


def number_rows(
    df: DataFrame, order: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Assign zero-based row numbers by a unique ``order``. Return the materialized result and its row count."""
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)
        ),
    ]
    position = col(output_column).bitwiseAND(2**_POSITION_BITS - 1)
    return (
        sorted_df.withColumn(output_column, get(lit(offsets), partition_id) + position),
        offsets[-1],
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``count``, ``mean``, ``max`` and nearest-rank percentiles of a non-negative column per group."""
    value = col(column)
    frequencies = (
        df.filter(value.isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("_times"))
    )
    totals = frequencies.groupBy(*keys).agg(F.sum("_times").alias("count"))
    cumulative = running(
        frequencies,
        "_at_most",
        F.sum,
        col("_times"),
        keys=keys,
        order=[column],
        block=floor(log1p(value) * _BLOCKS_PER_LOG_UNIT),
    )
    group_key = struct(*keys).alias("_group")
    return (
        cumulative.select("*", group_key)
        .join(totals.select(group_key, "count"), "_group")
        .groupBy(*keys, "count")
        .agg(
            (F.sum(value.cast("double") * col("_times")) / col("count")).alias("mean"),
            F.max(value).alias("max"),
            *(
                F.min(
                    when(col("_at_most") * 100 >= col("count") * percentile, value)
                ).alias(name)
                for name, percentile in percentiles.items()
            ),
        )
    )
