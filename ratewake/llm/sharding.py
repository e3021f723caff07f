"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark expressions.

A row's shard depends only on its key and the number of shards. Adding a shard moves the minimum number of rows
needed for an even distribution, and all of them move to the new shard.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_first,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    lit,
    octet_length,
    raise_error,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from ratewake.llm.corpus import read_corpus
from ratewake.llm.rows import (
    range_bucket,
    with_duplicate_index,
    row_hash,
    shuffle_key,
    partition_count,
)
from ratewake.operators.frames import size_in_bytes, unique_column_name
from ratewake.session import materialize

DEFAULT_NUM_SHARDS = 40

# Storage overhead per record, in addition to its text.
RECORD_OVERHEAD_BYTES = 16

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757

# A key jumps about ln(num_shards) times. The probability that any 64-bit key exceeds this limit is below 1e-30.
_MAX_JUMPS = 128


def _next_state(state: Column) -> Column:
    """Compute ``state * _LCG_MULTIPLIER + 1`` modulo 2 ** 64, using 32-bit halves to avoid overflow."""

    def low_32_bits(value: Column) -> Column:
        return value.bitwiseAND(2**32 - 1)

    multiplier_high = _LCG_MULTIPLIER // 2**32 + 1
    multiplier_low = _LCG_MULTIPLIER % 2**32 - 2**32
    high = shiftrightunsigned(state, 32)
    low = low_32_bits(state)
    product = low * multiplier_low + 1
    upper = (
        shiftright(product, 32)
        + low_32_bits(low * multiplier_high)
        + low_32_bits(high * multiplier_low)
    )
    return shiftleft(upper, 32).bitwiseOR(low_32_bits(product))


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``num_shards - 1``, matching the published algorithm exactly."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        stride = lit(float(2**31)) / (shiftrightunsigned(acc["state"], 33) + 1)
        next_acc = make_accumulator(
            _next_state(acc["state"]),
            acc["target"],
            floor((acc["target"] + 1) * stride),
        )
        return when(acc["target"] < num_shards, next_acc).otherwise(acc)

    def finish(acc: Column) -> Column:
        return when(
            acc["target"] < num_shards, raise_error(lit("a key jumped too often"))
        ).otherwise(acc["shard"])

    initial = make_accumulator(_next_state(key.cast("long")), lit(0), lit(0))
    return aggregate(
        array_repeat(lit(0), min(num_shards, _MAX_JUMPS)), initial, jump, finish
    ).cast("int")


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key column of any type. Keys are hashed as strings, so type widening moves no rows."""
    return jump_hash(row_hash([key]), num_shards)


def _shard_block_offsets(df: DataFrame, key: str, num_shards: int) -> list[int]:
    """Return each shard's first block index, then the total block count. Blocks are allocated by size in bytes."""
    shard_bytes = dict(
        df.groupBy(shard_for_key(key, num_shards))
        .agg(size_in_bytes(df, *df.columns))
        .collect()
    )
    total_bytes = max(sum(shard_bytes.values()), 1)
    num_tasks = partition_count(df.sparkSession, total_bytes)
    block_counts = (
        max(math.ceil(shard_bytes.get(shard, 0) * num_tasks / total_bytes), 1)
        for shard in range(num_shards)
    )
    return list(accumulate(block_counts, initial=0))


def assign_shards(
    df: DataFrame,
    num_shards: int = DEFAULT_NUM_SHARDS,
    *,
    key: str = "doc_id",
    identity: Sequence[str] | None = None,
    seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based position within the shard, to each row.

    Slots follow a deterministic shuffle seeded by the ``identity`` columns (default: all) and each row's index
    among its duplicates. Each shard is split by size into blocks along that order, with one task per block, and
    only the per-block row counts are summed sequentially. Neither a shard nor a hot key has to fit in one task,
    provided that ``identity`` distinguishes non-identical rows.

    No rows are dropped. Rows with the same key, including a null key, share a shard and get distinct slots.
    """
    identity = identity or df.columns
    base_names = "repeat", "order", "shard", "block", "offset"
    dup_index_col, order_col, shard_col, block_col, offset_col = (
        unique_column_name(name, df) for name in base_names
    )
    block_offsets = _shard_block_offsets(df, key, num_shards)
    start_block, end_block = (
        lit(block_offsets)[col(shard_col) + step] for step in (0, 1)
    )
    bucketed_df = (
        with_duplicate_index(df, dup_index_col, [key])
        .withColumn(order_col, shuffle_key(identity, col(dup_index_col), seed))
        .withColumn(shard_col, explode(array(shard_for_key(key, num_shards))))
        .withColumn(
            block_col,
            start_block + range_bucket(col(order_col), end_block - start_block),
        )
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(block_col)
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy(shard_col, block_col)
        .count()
        .select(block_col, preceding_rows.alias(offset_col))
    )
    # Union each block's offset in as an extra row that sorts first, which avoids a join.
    block_window = Window.partitionBy(block_col).orderBy(
        asc_nulls_first(order_col), row_hash(df.columns)
    )
    running_count = F.sum(coalesce(offset_col, lit(1))).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(block_offsets[-1], block_col)
        .withColumns({"shard": col(shard_col), "slot": running_count - 1})
        .filter(col(offset_col).isNull())
        .drop(dup_index_col, order_col, shard_col, block_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned as ``shard=<n>/`` with one file per block."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard if one more shard were added."""
    content = coalesce(col("text"), lit("")).cast("binary")
    records_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(materialize(records_df), DEFAULT_NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", DEFAULT_NUM_SHARDS + 1)
    )
