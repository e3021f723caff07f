"""Helpers for adding computed columns, replicating rows and shuffling rows deterministically."""

import math
import pickle
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    shiftright,
    xxhash64,
)

from ratewake.operators.frames import named, unique_column_name
from ratewake.session import materialize

TASK_BYTES = 128 * 2**20

# Maximum number of copies of a row that a task generates in one chunk.
REPLICATION_CHUNK_SIZE = 4096


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add an expensive struct's fields as columns. Using a generator stops downstream filters from recomputing it."""
    struct_col = unique_column_name("record", rows)
    computed_df = rows.withColumn(struct_col, explode(array(record)))
    fields = computed_df.schema[struct_col].dataType.names
    return computed_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def materialize_with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add unique row IDs and materialize. The IDs are then stable, so they can be used to salt even identical rows."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()))


def text_or_empty(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with an empty string."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit(""))


def broadcast_with_code[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size together with its code, and return a function that tasks call to load it."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def partition_count(spark: SparkSession, size: float = 0) -> int:
    """Return the session's shuffle partition count, or more if ``size`` would exceed ``TASK_BYTES`` per partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(size / TASK_BYTES),
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of columns of any type."""
    return xxhash64(*(named(name).cast("string") for name in columns))


def shuffle_key(identity: Sequence[str], copy: Column, seed: int) -> Column:
    """Return a uniform 64-bit key for one copy of a row. Sorting by it gives a reproducible random order."""
    return xxhash64(lit(f"order {seed}"), row_hash(identity), copy.cast("long"))


def range_bucket(key: Column, num_buckets: Column | int) -> Column:
    """Map a uniform 64-bit key to one of ``num_buckets`` equal-width, ascending ranges."""
    return shiftright((shiftright(key, 32) + 2**31) * num_buckets, 32).cast("int")


def replicate(rows: DataFrame, name: str, most: float) -> DataFrame:
    """Replicate each row by the count in column ``name``, replacing the count with a zero-based copy index.

    ``most`` is an upper bound on the counts. If it is large, chunks of copies are repartitioned before being exploded.
    """
    last_index = col(name).cast("long") - 1
    zero = lit(0).cast("long")
    filtered_df = rows.filter(last_index >= 0)
    if most <= REPLICATION_CHUNK_SIZE:
        return filtered_df.withColumn(name, explode(sequence(zero, last_index)))
    start_col = unique_column_name("first", rows)
    return (
        filtered_df.withColumn(
            start_col,
            explode(sequence(zero, last_index, zero + REPLICATION_CHUNK_SIZE)),
        )
        .repartition(
            partition_count(rows.sparkSession), row_hash([*rows.columns, start_col])
        )
        .withColumn(
            name,
            explode(
                sequence(
                    col(start_col),
                    least(col(start_col) + REPLICATION_CHUNK_SIZE - 1, last_index),
                )
            ),
        )
        .drop(start_col)
    )


def max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the largest number of rows with the same ``keys``. Nulls are grouped like any other value."""
    count_col = unique_column_name("count", rows)
    return (
        rows.groupBy(*map(named, keys))
        .agg(count("*").alias(count_col))
        .agg(F.max(count_col))
        .first()[0]
        or 0
    )


def with_duplicate_index(rows: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Add column ``name`` with a zero-based index among identical rows, so that duplicates hash differently.

    Identical rows are aggregated before the shuffle. If ``keys`` are unique, only the key columns are shuffled.
    """
    if (max_count := max_group_size(rows, keys)) <= 1:
        return rows.withColumn(name, lit(0).cast("long"))
    return replicate(
        rows.groupBy(*map(named, rows.columns)).agg(count("*").alias(name)),
        name,
        max_count,
    )
