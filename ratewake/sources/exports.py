"""Export plain Parquet and JSON to fixed paths for tools that do not support versioned tables."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

from ratewake.operators.quality import require_schema
from ratewake.sources.files import Location


def replace_export[T](output_dir: Location, path: str, write: Callable[[str], T]) -> T:
    """Run ``write`` on a staging directory, move that to ``output_dir / path`` and return the writer's result.

    A failed write leaves the previous export in place. On success, the previous export is archived
    under ``superseded/``; nothing is deleted.
    """
    export_id = uuid4().hex
    staging_dir = output_dir / "_drafts" / export_id
    target_dir = output_dir / path
    result = write(staging_dir.uri)
    if target_dir.exists():
        target_dir.move_to(output_dir / "superseded" / export_id / path)
    staging_dir.move_to(target_dir)
    return result


def asset_path(asset_key: str) -> str:
    if any(segment in ("", ".", "..") for segment in asset_key.split("/")):
        raise ValueError(f"asset key {asset_key!r} is not a relative path")
    return f"assets/{asset_key}.parquet"


def load_asset(output_dir: Location, asset_key: str) -> DataFrame:
    return output_dir.spark.read.parquet((output_dir / asset_path(asset_key)).uri)


def export_asset(df: DataFrame, output_dir: Location, asset_key: str) -> DataFrame:
    """Export ``df`` as Snappy Parquet under its asset key, then reload it, validate its schema and return it."""
    replace_export(
        output_dir,
        asset_path(asset_key),
        lambda uri: df.write.parquet(uri, compression="snappy"),
    )
    exported_df = load_asset(output_dir, asset_key)
    require_schema(df.schema, exported_df.schema, f"the export of {asset_key}")
    return exported_df
