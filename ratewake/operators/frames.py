"""General-purpose DataFrame utilities."""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ratewake.functions.numbers import total

MIN_SALTS = 256

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4

# Maximum size of any data broadcast to the executors.
MAX_BROADCAST_BYTES = 16 * 2**20

_ROW_GROUP_BYTES = 128 * 2**20
_WORD_BYTES = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed document, so that each is evaluated once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every filter that references it.
    It does not inline generator output.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


def input_file_count(rows: DataFrame) -> int:
    """Count input files in the JVM, since ``DataFrame.inputFiles`` makes one Py4J call per file name."""
    return len(rows._jdf.inputFiles())


def repartition_if_small(documents: DataFrame, id_col: str) -> DataFrame:
    """Repartition across all cores before expensive parsing if the input is a few small files.

    Such input would leave most cores idle. A large table already has enough row groups and is returned unchanged.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    if not 0 < input_file_count(documents) < cores:
        return documents
    stored_bytes = int(
        str(documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        documents.repartition(cores, xxhash64(id_col))
        if stored_bytes < cores * _ROW_GROUP_BYTES
        else documents
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Return an upper bound on a value's size in bytes in Spark's row format."""
    if isinstance(kind, StringType | BinaryType):
        data_bytes = octet_length(value).cast("long")
    elif isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        data_bytes = aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
    elif isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
        data_bytes = key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(kind.valueType)
        )
    elif isinstance(kind, StructType):
        data_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(0),
        )
    else:
        return lit(_WORD_BYTES)
    return coalesce(data_bytes, lit(0)) + 2 * _WORD_BYTES


def size_in_bytes(rows: DataFrame, *cols: str, where: Column | bool = True) -> Column:
    """Return an aggregate expression for an upper bound on the total size of the given columns."""
    row_bytes = sum(
        (
            _estimate_value_bytes(named(name), rows.schema[name].dataType)
            for name in cols
        ),
        lit(_WORD_BYTES),
    )
    return total(when(lit(where), row_bytes))


def broadcast_if_small(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Broadcast a join side if its measured size is within the limit; otherwise it is shuffled as usual.

    Spark cannot estimate a checkpoint's size up front, and only learns it after shuffling the other side.
    """
    return broadcast(rows) if measured_bytes <= MAX_BROADCAST_BYTES else rows


def broadcast_or_merge(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, but force a sort-merge join above the limit so neither side is broadcast.

    Spark estimates a checkpoint's size from its compressed source files. Without a hint, it would send data many
    times larger than its broadcast threshold through the driver to every task.
    """
    return rows.hint("broadcast" if measured_bytes <= MAX_BROADCAST_BYTES else "merge")


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, measured_bytes: int
) -> DataFrame:
    """Prefilter a join input with a broadcast semi join on ``keys``. Does nothing if ``keys`` is too large."""
    if measured_bytes > MAX_BROADCAST_BYTES:
        return table
    return table.join(broadcast(keys), keys.columns, "left_semi")


def split_by_range(rows: DataFrame, range_key: Column, count: int) -> list[DataFrame]:
    """Split all rows into ``count`` contiguous, similarly sized ranges of a numeric key. Nulls go in the first."""
    quantiles = [i / count for i in range(1, count)]
    bounds = (
        rows.agg(percentile_approx(range_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [rows]
    inner_ranges = [
        (range_key >= start) & (range_key < end) for start, end in pairwise(bounds)
    ]
    return [
        rows.filter(cond)
        for cond in (
            range_key.isNull() | (range_key < bounds[0]),
            *inner_ranges,
            range_key >= bounds[-1],
        )
    ]


def salt_column(rows: DataFrame, spread_by: Column | str) -> Column:
    """Return a salt with enough distinct values to spread one key across all of the session's shuffle partitions."""
    get_conf = rows.sparkSession.conf.get
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_salts = _SALTS_PER_TASK * int(
        initial_partitions or get_conf("spark.sql.shuffle.partitions")
    )
    return pmod(xxhash64(spread_by), lit(max(MIN_SALTS, num_salts)))


def salted_join(
    members: DataFrame, shared_df: DataFrame, key: str, member_id_col: str
) -> DataFrame:
    """Inner join ``members`` to ``shared_df`` on ``key``, using salting to spread skewed keys across tasks.

    Members are salted by ID. Each shared row is replicated only to the salts that its key actually
    uses, so the number of replicas never exceeds the number of output rows.
    """
    salted_df = members.withColumn("_salt", salt_column(members, member_id_col))
    replicated_df = salted_df.select(key, "_salt").distinct().join(shared_df, key)
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")
