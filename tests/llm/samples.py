"""Synthetic text, small DataFrames and shared assertions for tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import DataType

from ratewake.session import create_small_dataframe

# Names that the operators use for intermediate columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"count key value size hash row first label draw name address order weight component mask".split(),
    *"_record _salt _key0 _repeat _order _block _offset _poisson _content _digest _capture _entry _others".split(),
    *"_serial _shard serial".split(),
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = DataType.fromDDL(schema)
    return create_small_dataframe(
        spark, (dict(zip(struct_type.names, row)) for row in rows), struct_type
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names conflict with intermediate columns and the given output columns."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)
        )
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    arrow_table = df.toArrow()
    assert len(set(arrow_table.column_names)) == arrow_table.num_columns
    assert all(
        set(arrow_table[name].to_pylist()) == {"extra"}
        for name in CONFLICTING_COLUMN_NAMES
    )


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of task skew."""
    partition_ids = (
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_efficient_native_plan(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
