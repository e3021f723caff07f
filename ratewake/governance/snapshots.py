"""Reports on the table snapshot log. The log may be skewed toward one table, so no window spans a whole table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    count,
    exists,
    floor,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
    try_subtract,
    when,
)

from ratewake.defaults import NOW
from ratewake.functions.arrays import has_items, let, or_empty, join_sorted_names
from ratewake.functions.dates import SECONDS_PER_DAY, epoch_hour, seconds_between
from ratewake.functions.text import parse_s3_uri
from ratewake.governance.contracts import read_valid_contracts, table_id
from ratewake.operators.frames import evaluate_once
from ratewake.operators.graph import compute_chain_distances
from ratewake.operators.ordered import running
from ratewake.session import materialize
from ratewake.sources.inputs import read_input

MAX_SNAPSHOT_AGE = timedelta(days=7)

COMMIT_ORDER = ("committed_at", "snapshot_id")

_BLOCK_VERSIONS = 65_536
_VERSION_KEYS = ["table_id", "version_no"]


def current_snapshots(
    snapshots: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each table's ``snapshot_count`` and latest snapshot, including ``extra_columns``."""
    return (
        snapshots.groupBy("table_id")
        .agg(
            count("*").alias("snapshot_count"),
            F.max(struct(*COMMIT_ORDER, *extra_columns)).alias("last"),
        )
        .select("table_id", "snapshot_count", "last.*")
    )


def build_inventory(snapshots: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each table's current snapshot, size and location, and whether a valid contract covers it."""
    governed_tables = contracts.select(
        table_id().alias("table_id"), lit(True).alias("is_governed")
    ).distinct()
    return (
        current_snapshots(snapshots, ["total_records", "metadata_location"])
        .withColumns(parse_s3_uri(col("metadata_location")))
        .select(
            "table_id",
            "snapshot_count",
            "snapshot_id",
            "committed_at",
            "total_records",
            "bucket",
            "object_path",
        )
        .join(governed_tables, "table_id", "left")
        .fillna(False, "is_governed")
    )


def _with_parent_columns(snapshots: DataFrame, **parent_columns: str) -> DataFrame:
    """Add columns from each snapshot's parent, specified as ``alias="parent_column"``."""
    parents = snapshots.select(
        "table_id",
        col("snapshot_id").alias("parent_id"),
        *(col(column).alias(name) for name, column in parent_columns.items()),
    )
    return snapshots.join(parents, ["table_id", "parent_id"], "left")


def _block(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy(
        "table_id", floor(col("version_no") / _BLOCK_VERSIONS), *extra_keys
    )


def _assign_linear_segments(snapshots: DataFrame) -> DataFrame:
    """Number the versions and split them into linear segments, where each version's parent is the previous version.

    ``stretch.first`` is the segment's oldest version number and ``stretch.exit`` is that version's parent.
    Segments also end at block boundaries, which limits the size of window partitions.
    """
    numbered = running(
        snapshots.select(
            "table_id", "snapshot_id", "parent_id", "committed_at", "total_records"
        ),
        "version_no",
        F.sum,
        lit(1),
        keys=["table_id"],
        order=COMMIT_ORDER,
        block=epoch_hour("committed_at"),
    )
    versions = _with_parent_columns(
        materialize(numbered), parent_no="version_no", parent_records="total_records"
    )
    version_no = col("version_no")
    is_segment_start = ~col("parent_no").eqNullSafe(version_no - 1) | (
        version_no % _BLOCK_VERSIONS == 0
    )
    segment_start = when(
        is_segment_start,
        struct(version_no.alias("first"), col("parent_no").alias("exit")),
    )
    return versions.withColumn(
        "stretch", F.max(segment_start).over(_block().orderBy(version_no))
    )


def _find_segment_entry_points(versions: DataFrame) -> DataFrame:
    """Return the versions where each current version's parent chain enters a segment, with their ``distance``."""
    exit_no = col("stretch.exit")
    current = versions.groupBy("table_id").agg(
        F.max("version_no").alias("version_no"), lit(0).alias("distance")
    )
    exits = versions.select("table_id", exit_no.alias("version_no")).dropna()
    candidates = (
        current.unionByName(exits, allowMissingColumns=True)
        .groupBy(*_VERSION_KEYS)
        .agg(F.min("distance").alias("distance"))
    )
    pointers = candidates.join(versions, _VERSION_KEYS).select(
        struct(*_VERSION_KEYS).alias("node"),
        when(
            exit_no.isNotNull(), struct("table_id", exit_no.alias("version_no"))
        ).alias("target"),
        (col("version_no") - col("stretch.first") + 1).alias("length"),
        "distance",
    )
    return compute_chain_distances(pointers).select("node.*", "distance")


def version_history(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's version number, record delta from its parent, and distance from the current version.

    A table's history is linear except for rollbacks, so the parent chain is traversed one segment at a
    time. Within a segment, distance is the difference between version numbers.
    """
    versions = materialize(_assign_linear_segments(snapshots))
    version_no = col("version_no")
    steps_back = (
        F.min(col("distance") + version_no).over(
            _block("stretch").orderBy(version_no.desc())
        )
        - version_no
    )
    return versions.join(
        _find_segment_entry_points(versions), _VERSION_KEYS, "left"
    ).select(
        "table_id",
        "snapshot_id",
        version_no.cast("int").alias("version_no"),
        try_subtract("total_records", "parent_records").alias("record_delta"),
        steps_back.cast("int").alias("steps_back"),
    )


def expiry_candidates(
    snapshots: DataFrame, tracked_runs: DataFrame, now: datetime
) -> DataFrame:
    """Return superseded snapshots past the retention period, flagging those used to train a tracked model."""
    training_snapshots = tracked_runs.select(
        "snapshot_id", lit(True).alias("used_by_model")
    ).distinct()
    age_days = floor(seconds_between(col("committed_at"), lit(now)) / SECONDS_PER_DAY)
    return (
        snapshots.filter(col("committed_at") < now - MAX_SNAPSHOT_AGE)
        .join(current_snapshots(snapshots), ["table_id", "snapshot_id"], "left_anti")
        .join(training_snapshots, "snapshot_id", "left")
        .select(
            "table_id",
            "snapshot_id",
            age_days.cast("int").alias("age_days"),
            "used_by_model",
        )
        .fillna(False, "used_by_model")
    )


def _column_definitions(table_columns: Column) -> Column:
    """Map each column name to its type and required flag, keeping the first occurrence of a duplicate name."""

    def deduplicate_by_name(fields: Column) -> Column:
        return F.filter(
            fields,
            lambda entry, index: array_position(fields["name"], entry["name"])
            == index + 1,
        )

    entries = transform(
        F.filter(
            or_empty(table_columns), lambda column: column["column_name"].isNotNull()
        ),
        lambda column: struct(
            column["column_name"].alias("name"),
            struct(
                column["data_type"].alias("type"),
                column["is_required"].eqNullSafe(True).alias("is_required"),
            ),
        ),
    )
    return map_from_entries(let(entries, deduplicate_by_name))


def schema_changes(snapshots: DataFrame) -> DataFrame:
    """Return snapshots whose schema differs from their parent's. Only adding optional columns is compatible."""
    normalized = snapshots.withColumn("table_columns", or_empty(col("table_columns")))
    child_columns = col("table_columns")
    parent_columns = col("parent_columns")
    pairs = _with_parent_columns(normalized, parent_columns="table_columns").filter(
        child_columns != parent_columns
    )
    pairs = evaluate_once(
        pairs,
        new=_column_definitions(child_columns),
        old=_column_definitions(parent_columns),
    )
    new, old = col("new"), col("old")
    differences = {
        "added": array_except(map_keys(new), map_keys(old)),
        "removed": array_except(map_keys(old), map_keys(new)),
        "altered": F.filter(
            map_keys(new), lambda name: new[name] != try_element_at(old, name)
        ),
    }
    added, removed, altered = (col(name) for name in differences)
    is_breaking = (
        has_items(removed)
        | has_items(altered)
        | exists(added, lambda name: new[name]["is_required"])
    )
    return (
        evaluate_once(pairs, **differences)
        .filter(has_items(concat(added, removed, altered)))
        .select(
            "table_id",
            "snapshot_id",
            *(join_sorted_names(col(name)).alias(name) for name in differences),
            when(is_breaking, "breaking").otherwise("compatible").alias("verdict"),
        )
    )


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table with its current version, size and storage location, and whether it is governed."""
    return build_inventory(
        read_input(spark, data_dir, "table_snapshots"),
        read_valid_contracts(spark, data_dir),
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's versions and record deltas, and which remain ancestors of the current one after rollbacks."""
    return version_history(read_input(spark, data_dir, "table_snapshots"))


def snapshot_expiry_candidates(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """List superseded snapshots past the seven-day retention period. Nothing is deleted."""
    snapshots = read_input(spark, data_dir, "table_snapshots")
    return expiry_candidates(
        snapshots, read_input(spark, data_dir, "experiment_runs"), now
    )


def schema_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every schema change in the snapshot log as compatible or breaking."""
    return schema_changes(read_input(spark, data_dir, "table_snapshots"))
