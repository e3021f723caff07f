from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, lit

from ratewake.datasets import INT, TEXT, columns
from ratewake.operators.quality import SchemaMismatchError
from ratewake.plans.evolution import append_with_schema_evolution
from ratewake.session import create_small_dataframe
from ratewake.sources.exports import asset_path, export_asset, load_asset
from ratewake.sources.tables import (
    ConcurrentModificationError,
    Partitioning,
    WriterProgress,
    VersionNotFoundError,
    VersionedTable,
)
from tests.support import collect_sorted_tuples

SCHEMA = columns(k=INT, v=TEXT)
BY_TENS = Partitioning("tens", INT, lambda: floor(col("k") / 10))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(
        spark, [{"k": k, "v": v} for k, v in pairs], SCHEMA
    )


@pytest.fixture
def table(folder):
    return VersionedTable(folder / "a table", SCHEMA, BY_TENS)


def test_time_travel_reads_earlier_versions(table, rows):
    first_version = table.overwrite(rows((1, "a"), (11, "b")))
    empty_version = table.overwrite(rows())
    table.append(rows((2, "c")))
    assert collect_sorted_tuples(table.read(first_version.snapshot_id)) == [
        (1, "a", 0),
        (11, "b", 1),
    ]
    assert collect_sorted_tuples(table.read(empty_version.snapshot_id)) == []
    assert collect_sorted_tuples(
        VersionedTable(table.location, SCHEMA, BY_TENS).read()
    ) == [(2, "c", 0)]
    assert [
        (version.operation, version.rows_written) for version in table.history()
    ] == [
        ("overwrite", 2),
        ("overwrite", 0),
        ("append", 1),
    ]


def test_reading_unknown_version_raises(table):
    with pytest.raises(VersionNotFoundError):
        table.read()
    table.create()
    for snapshot_id in ("1-wrong", "9-none", "../1", ""):
        with pytest.raises(VersionNotFoundError):
            table.read(snapshot_id)


def test_staged_and_failed_writes_are_not_visible_to_readers(table, rows, spark):
    table.append(rows((1, "a")))
    table.stage(rows((2, "b")))
    failing_df = spark.range(100).selectExpr(
        "int(id) AS k", "string(assert_true(id < 99)) AS v"
    )
    with pytest.raises(Exception, match="is not true"):
        table.overwrite(failing_df)
    assert collect_sorted_tuples(table.read(), "v") == [("a",)]


def test_replayed_and_empty_appends_create_no_version(table, rows):
    first_version = table.append(rows((1, "a")), WriterProgress("feed", 0))
    assert (
        table.append(rows((1, "a")), WriterProgress("feed", 0))
        == table.append(rows())
        == first_version
    )
    table.append(rows((2, "b")), WriterProgress("other", 0))
    table.append_missing(rows((2, "changed"), (3, "c")), ["k"])
    assert collect_sorted_tuples(table.read(), "v") == [("a",), ("b",), ("c",)]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    old_version = table.overwrite(rows((1, "a"), (2, "b"), (11, "c")))
    new_version = table.upsert(rows((2, None), (21, "d")), ["k"])
    assert collect_sorted_tuples(table.read(), "k", "v") == [
        (1, "a"),
        (2, None),
        (11, "c"),
        (21, "d"),
    ]
    assert [
        Path(folder).name
        for folder in set(old_version.folders) & set(new_version.folders)
    ] == ["tens=1"]


def test_conflicting_rewrite_raises_concurrent_modification(table, rows):
    base_version = table.overwrite(rows((1, "a")))
    staged_write = table.stage(rows((1, "slow")))
    table.upsert(rows((1, "fast")), ["k"])
    with pytest.raises(ConcurrentModificationError):
        table.commit("merge", staged_write, replaces=base_version.folders)
    assert collect_sorted_tuples(table.read(), "v") == [("fast",)]


def test_adopt_registers_data_in_place_and_is_idempotent(table, rows, folder):
    rows((15, "old")).write.parquet((folder / "history").uri)
    for _ in range(2):
        table.adopt((folder / "history").uri)
    table.append(rows((1, "new")))
    assert collect_sorted_tuples(table.read()) == [(1, "new", 0), (15, "old", 1)]
    assert collect_sorted_tuples(table.read_written()) == [(1, "new", 0)]


def test_adding_column_does_not_rewrite_existing_files(table, rows):
    first_version = table.append(rows((1, "a")))
    evolved_version = append_with_schema_evolution(
        table, rows((2, "b")).withColumn("note", lit("x"))
    )
    assert collect_sorted_tuples(table.read(), "k", "note") == [(1, None), (2, "x")]
    assert set(first_version.folders) < set(evolved_version.folders)
    assert "note" not in table.read(first_version.snapshot_id).columns


def test_schema_evolution_rejects_dropped_renamed_or_retyped_columns(table, rows):
    version = table.append(rows((1, "a")))
    new_df = rows((2, "b"))
    for incompatible_df in (
        new_df.drop("v"),
        new_df.withColumnRenamed("v", "w"),
        new_df.withColumn("v", lit(1)),
    ):
        with pytest.raises(SchemaMismatchError):
            append_with_schema_evolution(table, incompatible_df)
    assert table.version() == version


def test_create_text_does_not_overwrite_existing_file(folder):
    (folder / "note.json").create_text("first")
    with pytest.raises(FileExistsError):
        (folder / "note.json").create_text("second")
    assert (folder / "note.json").read_text() == "first"
    assert folder.children() == ["note.json"]


def test_reexport_replaces_and_archives_previous_export(folder, rows):
    export_asset(rows((1, "old")), folder, "silver/bars")
    export_asset(rows((2, "new")), folder, "silver/bars")
    assert collect_sorted_tuples(load_asset(folder, "silver/bars")) == [(2, "new")]
    assert len((folder / "superseded").children()) == 1
    assert export_asset(rows(), folder, "gold/features").columns == ["k", "v"]
    with pytest.raises(ValueError):
        asset_path("../elsewhere")
