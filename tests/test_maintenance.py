import pytest
from pyspark.sql.functions import lit

from ratewake.operators.quality import SchemaMismatchError
from ratewake.plans import maintenance
from ratewake.plans.freshness import reload_requests, run_freshness_check
from ratewake.sources.warehouse import Warehouse
from tests.rows import timestamp_at, bar, day, table
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_tuples


def test_bootstrap_creates_readable_tables_and_skips_existing_ones(spark, warehouse):
    version = warehouse.bronze_bars.append(
        table(spark, "bronze_bars", [bar(day(0), 1.0)])
    )
    for _ in range(2):
        warehouse.bootstrap()
    assert warehouse.bronze_bars.version() == version
    assert all(len(tbl.history()) == 1 for tbl in warehouse.tables.values())
    query = "SELECT count(payload) FROM bronze_rejected_records UNION ALL SELECT count(*) FROM bronze_bars"
    assert collect_sorted_tuples(warehouse.sql(query)) == [(0,), (1,)]


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    bronze = warehouse.bronze_bars
    bronze.create()
    assert maintenance.compact(bronze).isEmpty()
    for loads in ([0, 24], [1], [1]):
        bronze.append(
            table(spark, "bronze_bars", [bar(day(0), 1.0, load) for load in loads])
        )
    before = bronze.version()
    assert collect_sorted_tuples(maintenance.compact(bronze), "files") == [(1,), (3,)]
    after = bronze.version()
    assert (
        len(bronze.read().inputFiles()) == 2
        and len(set(before.folders) & set(after.folders)) == 1
    )
    assert_same_rows(bronze.read(), bronze.read(before.snapshot_id))
    maintenance.compact(bronze)
    assert bronze.version() == after


def test_compaction_splits_large_partition_and_preserves_concurrent_appends(
    spark, warehouse, monkeypatch
):
    bronze = warehouse.bronze_bars
    batch_df = table(spark, "bronze_bars", [bar(day(0), 1.0)] * 50)
    for _ in range(4):
        bronze.append(batch_df)
    original_stage = bronze.stage

    def stage_with_concurrent_append(df, **options):
        Warehouse(warehouse.root).bronze_bars.append(batch_df)
        return original_stage(df, **options)

    monkeypatch.setattr(maintenance, "ROWS_PER_FILE", 100)
    monkeypatch.setattr(bronze, "stage", stage_with_concurrent_append)
    assert collect_sorted_tuples(
        maintenance.compact(bronze), "files", "files_needed"
    ) == [(4, 2)]
    assert bronze.read().count() == 250 and len(bronze.read().inputFiles()) <= 3


def test_compacted_bronze_counts_match_source(spark, tiny_dir):
    daily_stats = maintenance.bronze_compaction(spark, tiny_dir).toArrow()
    query = """
        SELECT ingested_at::DATE AS ingestion_day, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
               count(DISTINCT instrument_id) AS instrument_count, 1 AS files_after
        FROM bronze_bars GROUP BY 1
    """
    assert_same_rows(
        daily_stats.drop_columns("files_before"), run_duckdb_query(tiny_dir, query)
    )
    assert max(daily_stats["files_before"].to_pylist()) > 1


def test_restore_drill_detects_corrupted_backup(spark, folder, warehouse, monkeypatch):
    def write_corrupted_backup(source, backup, snapshot_id):
        source.read(snapshot_id).replace(2.0, 2.5).write.parquet(
            (backup / source.name).uri
        )

    warehouse.bronze_bars.append(
        table(spark, "bronze_bars", [bar(day(0), 1.0), bar(day(1), 2.0, load=24)])
    )
    warehouse.bootstrap()
    monkeypatch.setattr(maintenance, "back_up", write_corrupted_backup)
    report_df = maintenance.run_restore_drill(
        warehouse, folder / "backup", Warehouse(folder / "restored")
    )
    assert [row[2:] for row in collect_sorted_tuples(report_df)] == [
        (1, 1, 0, 0, True),
        (1, 1, 1, 1, False),
    ]


def test_restore_rejects_schema_mismatch_and_existing_table(spark, folder, warehouse):
    table(spark, "bronze_bars", []).withColumn("volume", lit("many")).write.parquet(
        (folder / "bronze_bars").uri
    )
    with pytest.raises(SchemaMismatchError):
        maintenance.restore(warehouse.bronze_bars, folder)
    warehouse.bootstrap()
    with pytest.raises(FileExistsError):
        maintenance.restore(warehouse.bronze_bars, folder)


def test_stale_series_triggers_one_reload_request_per_latest_ingestion_day(
    spark, warehouse
):
    warehouse.bronze_bars.append(
        table(spark, "bronze_bars", [bar(None, None, 23), bar(day(0), 1.0, 72, 2)])
    )
    instruments_df = table(spark, "instruments", [{"instrument_id": 1, "feed_id": 7}])
    decisions = collect_sorted_tuples(
        run_freshness_check(warehouse, instruments_df, timestamp_at(48).date()),
        "series_id",
        "lag_hours",
        "decision",
    )
    assert decisions == [(1, 48, "stale"), (2, -24, "fresh"), (7, None, "init")]
    run_freshness_check(warehouse, instruments_df, timestamp_at(72).date())
    assert collect_sorted_tuples(reload_requests(warehouse).read(), "series_id") == [
        (1,),
        (7,),
        (7,),
    ]
