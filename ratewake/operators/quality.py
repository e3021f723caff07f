"""Data quality gates, column profiling and schema validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructType

from ratewake.functions.numbers import total
from ratewake.functions.verdicts import any_of
from ratewake.operators.series import DATE_COLUMN, days_since_previous

GATE_COLUMN = "gate_passed"


@dataclass(frozen=True)
class QualityRules:
    """Data quality rules that every series in a table must satisfy."""

    non_null_columns: tuple[str, ...]
    min_row_count: int = 1
    date_column: str = DATE_COLUMN
    max_gap_days: int | None = None
    forbid_future_dates: bool = True


def _float_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]


def with_quality_gate(
    series: DataFrame,
    keys: Sequence[str],
    rules: QualityRules,
    today: date,
    fail_condition: Column | None = None,
) -> DataFrame:
    """Add a per-series ``gate_passed`` flag. Any row matching ``fail_condition`` fails its entire daily series.

    The windows reuse the partitioning in which a series was just computed, so gating adds no shuffle.
    """
    violations = [col(column).isNull() for column in rules.non_null_columns]
    violations += [
        isnan(column)
        for column in _float_columns(series)
        if column in rules.non_null_columns
    ]
    if rules.forbid_future_dates:
        violations.append(col(rules.date_column) > lit(today))
    if rules.max_gap_days is not None:
        violations.append(
            days_since_previous(keys, rules.date_column) > rules.max_gap_days
        )
    if fail_condition is not None:
        violations.append(fail_condition)
    window = Window.partitionBy(*keys)
    passed = ~bool_or("_is_faulty").over(window) & (
        count("*").over(window) >= rules.min_row_count
    )
    return (
        series.withColumn("_is_faulty", any_of(violations))
        .withColumn(GATE_COLUMN, passed)
        .drop("_is_faulty")
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: when(~isnan(name), col(name)) for name in _float_columns(df)}
    )


def profile_columns(df: DataFrame, date_column: str) -> DataFrame:
    """Return each column's null count with the table's row count, duplicate count and date range, in one scan."""
    distinct_rows = (
        nan_to_null(df).groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            total(when(col(name).isNull(), col("_copies"))).alias("null_count"),
        )
        for name in df.columns
    ]
    return distinct_rows.agg(
        array(*column_stats).alias("columns"),
        total("_copies").alias("row_count"),
        total(col("_copies") - 1).alias("duplicate_count"),
        F.min(date_column).alias("min_date"),
        F.max(date_column).alias("max_date"),
    ).select(inline("columns"), "row_count", "duplicate_count", "min_date", "max_date")


def schema_differences(expected: StructType, actual: StructType) -> list[str]:
    """Describe missing columns, unexpected columns and type mismatches, ignoring order and nullability."""
    expected_types, actual_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (expected, actual)
    )
    return [
        f"{name}: expected {expected_types.get(name, 'no such column')}, found {actual_types.get(name, 'no such column')}"
        for name in expected_types | actual_types
        if expected_types.get(name) != actual_types.get(name)
    ]


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the declared schema."""


def require_schema(expected: StructType, actual: StructType, subject: str) -> None:
    if differences := schema_differences(expected, actual):
        raise SchemaMismatchError(
            f"{subject} does not have its declared schema: {'; '.join(differences)}"
        )
