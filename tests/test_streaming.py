"""Test streaming queries with late data, duplicate rows and failures during a micro-batch."""

import math
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from ratewake.sources.inputs import INPUT_SCHEMAS
from ratewake.sources.tables import VersionedTable
from ratewake.streaming import availability, bars
from ratewake.streaming.rate_events import RateChangePublisher
from ratewake.streaming.replay import catch_up, split_into_periods
from tests.rows import (
    asset,
    timestamp_at,
    bar,
    contract,
    day,
    rate,
    run,
    make_snapshot,
    table,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def feed(spark, folder):
    """Return a function that appends records to the source directory and runs a stream from its checkpoint."""

    def append_and_run(build_stream, input_name, *records):
        source_uri = (folder / "inbox").uri
        if records:
            table(spark, input_name, list(records)).write.mode("append").parquet(
                source_uri
            )
        catch_up(
            build_stream(
                spark.readStream.schema(INPUT_SCHEMAS[input_name]).parquet(source_uri),
                folder / "checkpoint",
            )
        )

    return append_and_run


@pytest.fixture
def stop_after_next_write(monkeypatch):
    """Return a function that injects a failure after the next non-empty commit, before the batch is marked complete."""
    original_commit = VersionedTable.commit

    def commit_then_fail(self, *args, **kwargs):
        version = original_commit(self, *args, **kwargs)
        if version.rows_written:
            monkeypatch.undo()
            raise ConnectionError
        return version

    return lambda: monkeypatch.setattr(VersionedTable, "commit", commit_then_fail)


def test_split_into_periods_includes_each_row_once(spark):
    ticks_df = table(
        spark,
        "events",
        [{"event_id": n, "ts": timestamp_at(n // 4) if n else None} for n in range(30)],
    )
    batches = [
        collect_sorted_tuples(batch_df, "event_id")
        for batch_df in split_into_periods(ticks_df, "ts")
    ]
    assert all(batches) and sum(batches, []) == [(n,) for n in range(30)]


def test_deduplication_drops_late_duplicates_and_keeps_corrections(
    folder, feed, stop_after_next_write
):
    distinct_table = VersionedTable(folder / "bars", bars.DISTINCT_BAR_SCHEMA)
    build_stream = partial(bars.distinct_bar_stream, distinct_table)
    stop_after_next_write()
    with pytest.raises(StreamingQueryException):
        feed(
            build_stream,
            "bronze_bars",
            bar(day(0), 0.0),
            bar(day(0), 0.0),
            bar(None, math.nan),
        )
    feed(
        build_stream,
        "bronze_bars",
        bar(day(0), -0.0, load=9000),
        bar(None, None),
        bar(day(0), 2.0),
    )
    actual = collect_sorted_tuples(
        distinct_table.read(), "observation_date", "close_price"
    )
    assert actual == [(None, None), (day(0), 0.0), (day(0), 2.0)]


def test_state_store_defaults_to_rocksdb(spark, folder):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(conf_key)
    bronze_df = session.readStream.schema(INPUT_SCHEMAS["bronze_bars"]).parquet(
        folder.uri
    )
    bars.distinct_bar_stream(
        VersionedTable(folder / "bars", bars.DISTINCT_BAR_SCHEMA),
        bronze_df,
        folder / "checkpoint",
    )
    assert "RocksDB" in session.conf.get(conf_key)


def test_revisions_move_correct_and_withdraw_events_exactly_once(
    folder, feed, stop_after_next_write
):
    publisher = RateChangePublisher(folder)
    feed(
        publisher.stream,
        "bronze_rates",
        rate(day(0), 1.0),
        rate(day(2), 2.0),
        rate(day(4), 3.0),
    )
    stop_after_next_write()
    with pytest.raises(StreamingQueryException):
        feed(
            publisher.stream,
            "bronze_rates",
            rate(day(1), 2.0, load=1),
            rate(day(4), 1.5, load=1),
        )
    feed(RateChangePublisher(folder).stream, "bronze_rates")
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            publisher.announcements.read(), "sequence_no", "event_date", "action"
        )
    ] == [
        (day(2), "new"),
        (day(4), "new"),
        (day(1), "new"),
        (day(2), "withdrawn"),
        (day(4), "corrected"),
    ]
    assert collect_sorted_tuples(publisher.standing_events()) == [
        (7, day(1), 2.0, 100.0, "hike"),
        (7, day(4), 1.5, -50.0, "cut"),
    ]


def test_late_ticks_update_daily_bar_and_batch_replay_is_idempotent(
    folder, feed, stop_after_next_write
):
    def make_tick(hours, value, event_id=1):
        return {
            "event_id": event_id,
            "ts": timestamp_at(hours),
            "event_type": "x",
            "value": value,
        }

    daily_table = bars.daily_bar_table(folder / "daily")
    build_stream = partial(bars.daily_bar_stream, daily_table)
    feed(
        build_stream,
        "events",
        make_tick(5, 3.0),
        make_tick(5, 3.0),
        make_tick(900, 7.0),
        make_tick(6, math.inf),
    )
    stop_after_next_write()
    with pytest.raises(StreamingQueryException):
        feed(build_stream, "events", make_tick(1, 4.0), make_tick(5, 2.0, event_id=2))
    feed(build_stream, "events")
    assert [row[2:7] for row in collect_sorted_tuples(daily_table.read())] == [
        (4.0, 4.0, 2.0, 2.0, 4),
        (7.0, 7.0, 7.0, 7.0, 1),
    ]


def test_duplicate_health_round_is_counted_once(folder, feed):
    hourly_table = availability.availability_table(folder / "hourly")
    build_stream = partial(availability.availability_stream, hourly_table)
    passing_round = {
        "round_id": 1,
        "checked_at": timestamp_at(0.9),
        "checks": [{"service_name": "Dashboards", "status": "PASS"}],
    }
    feed(
        build_stream,
        "health_rounds",
        passing_round,
        {"round_id": 2, "checked_at": timestamp_at(2000)},
    )
    feed(
        build_stream,
        "health_rounds",
        passing_round,
        {"round_id": 3, "checked_at": timestamp_at(0)},
    )
    actual = collect_sorted_tuples(
        hourly_table.read().filter("slo_id LIKE '%dashboards%'"),
        "hour_start",
        "missing_count",
        "availability",
    )
    assert actual == [(timestamp_at(0), 1, 0.5), (timestamp_at(2000), 1, 0.0)]
