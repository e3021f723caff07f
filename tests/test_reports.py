"""Test reports on small hand-written tables against manually calculated values."""

import math
from datetime import date

import pytest

from ratewake.governance import snapshots
from ratewake.plans import audits, gold, study
from tests.rows import (
    asset,
    timestamp_at,
    bar,
    contract,
    day,
    manifest,
    rate,
    run,
    make_snapshot,
    weekday,
)
from tests.support import collect_sorted_tuples

# Daily returns (%): null, 0, 0, 0, 10, 0, -50, 100, 0, 0, 0, 0, 10.
CLOSES = [
    100.0,
    100.0,
    100.0,
    100.0,
    110.0,
    110.0,
    55.0,
    110.0,
    110.0,
    110.0,
    110.0,
    110.0,
    121.0,
]


@pytest.fixture
def market(data_folder):
    """Write a volatile and a flat price series. The main rate rises at bars 5 and 7; the deposit rate falls at bar 6."""
    bars = [bar(weekday(n), close) for n, close in enumerate(CLOSES)]
    bars += [bar(weekday(n), 10.0, instrument_id=2) for n in range(len(CLOSES))]
    rates = [
        rate(weekday(0), 1.0),
        rate(weekday(5), 1.25, rate_type="mro or DFR"),
        rate(weekday(7), 2.0),
    ]
    rates += [
        rate(weekday(1), 5.0, rate_type="dfr"),
        rate(weekday(6), 4.5, rate_type="Deposit Facility rate"),
    ]
    rates += [
        rate(weekday(6), 9.0, 1, rate_type="MLF"),
        rate(weekday(6), 7.0, 2, rate_type=None),
    ]
    instruments = [{"instrument_id": key, "feed_id": 7} for key in (1, 2)]
    return data_folder(bronze_bars=bars, bronze_rates=rates, instruments=instruments)


def test_event_impact_summary(spark, market):
    [row] = collect_sorted_tuples(study.event_impact_summary(spark, market))
    assert row[:5] == ("unknown", 2024, "hike", 4, 2)
    # Event-day returns: 0, 100, 0, 0. Five-day returns: 0, 10, 0, 0. Pre-event variances: 25, 570, 0, 0.
    assert row[5:] == pytest.approx((50, 25, 2.5, (5 + math.sqrt(570)) / 4, 50, 0.25))


def test_event_return_path(spark, market):
    actual = collect_sorted_tuples(study.event_return_path(spark, market))
    # Offset -5 from the first hike is each instrument's first bar, so its return is null.
    assert [row[:5] for row in actual] == [
        (7, "hike", offset, 4, 2 if offset == -5 else 4) for offset in range(-5, 6)
    ]
    assert [row[5] for row in actual] == pytest.approx(
        [0, 0, 2.5, 0, -10, 25, -12.5, 25, 0, 0, 2.5]
    )


def test_features_are_computed_independently_per_rate_kind(spark, market):
    features_df = gold.gold_features_by_rate_kind(spark, market).filter(
        "instrument_id = 1"
    )
    assert [row[:9] for row in collect_sorted_tuples(features_df)] == [
        ("deposit", 1, weekday(6), -50.0, 4.5, False, True, 110.0, -50.0),
        ("main", 1, weekday(5), 25.0, 1.25, True, False, 110.0, 0.0),
        ("main", 1, weekday(7), 75.0, 2.0, True, False, 55.0, 100.0),
    ]


def test_gap_report_excludes_intervals_equal_to_threshold(spark, data_folder):
    bars = [bar(day(offset), 1.0) for offset in (2, 7, 8, 12, 14)]
    rates = [rate(day(offset), 1.0) for offset in (0, 180, 361)] + [
        rate(day(200), 1.0, rate_type="DFR")
    ]
    gaps_df = audits.silver_gap_report(
        spark, data_folder(bronze_bars=bars, bronze_rates=rates)
    )
    assert collect_sorted_tuples(gaps_df) == [
        ("bars", 1, day(8), day(14), 6),
        ("rates", 7, day(180), day(361), 181),
    ]


def test_coverage_counts_duplicates_and_uses_inclusive_date_bounds(spark, data_folder):
    min_date = date(1999, 1, 1)
    max_date = date(2024, 12, 31)
    before_min = date(1998, 12, 31)
    after_max = date(2025, 1, 1)
    bars = [
        bar(min_date, 1.0),
        bar(max_date, 1.0),
        bar(max_date, 1.0),
        bar(None, 1.0, instrument_id=2),
    ]
    rates = [rate(before_min, 1.0), rate(after_max, 1.0, rate_type="DFR")]
    assert collect_sorted_tuples(
        audits.bronze_coverage(spark, data_folder(bronze_bars=bars, bronze_rates=rates))
    ) == [
        ("bars", 1, 3, min_date, max_date, 0, 0, True),
        ("bars", 2, 1, None, None, 1, 0, False),
        ("rates", 7, 2, before_min, after_max, 0, 2, False),
    ]


def test_table_inventory_uses_latest_snapshot_and_only_valid_contracts(
    spark, data_folder
):
    snapshot_log = [
        make_snapshot("z", None, 0),
        make_snapshot("a", "z", 1, total_records=5),
        make_snapshot("B", "z", 1),
    ]
    snapshot_log += [
        make_snapshot("s", None, 0, "b", metadata_location="s3://lake/"),
        make_snapshot("s", None, 0, "A"),
    ]
    folder = data_folder(
        table_snapshots=snapshot_log,
        dataset_contracts=[contract("shop.a"), contract("shop.b", layer=None)],
    )
    assert collect_sorted_tuples(snapshots.table_inventory(spark, folder)) == [
        ("main.shop.A", 1, "s", timestamp_at(0), None, "lake", "A/s.json", False),
        ("main.shop.a", 3, "a", timestamp_at(1), 5, "lake", "a/a.json", True),
        ("main.shop.b", 1, "s", timestamp_at(0), None, None, None, False),
    ]
