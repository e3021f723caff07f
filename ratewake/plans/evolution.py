"""Additive schema evolution: add columns to a table without rewriting existing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructField

from ratewake.operators.quality import require_schema
from ratewake.operators.series import DATE_COLUMN
from ratewake.sources.files import Location
from ratewake.sources.tables import Version, VersionedTable


def append_with_schema_evolution(table: VersionedTable, df: DataFrame) -> Version:
    """Append ``df``, adding any new columns to the table. Column drops, renames and type changes are rejected."""
    schema = table.schema()
    new_fields = [field for field in df.schema if field.name not in schema.names]
    require_schema(
        schema,
        df.drop(*(field.name for field in new_fields)).schema,
        f"a write to {table.name}",
    )
    for field in new_fields:
        table.add_column(StructField(field.name, field.dataType))
    return table.append(df)


def coverage_across_schemas(
    location: Location, old_schema_df: DataFrame, new_schema_df: DataFrame
) -> DataFrame:
    """Write rates that predate the ``rate_type`` column, append rates that have it, and report coverage of both.

    The old rows are not rewritten and are read with a null ``rate_type``.
    """
    table = VersionedTable(location, old_schema_df.schema)
    table.append(old_schema_df)
    append_with_schema_evolution(table, new_schema_df)
    return (
        table.read()
        .groupBy("feed_id", "rate_type")
        .agg(
            count("*").alias("row_count"),
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
        )
    )
