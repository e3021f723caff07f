"""Tests for the Silver and Gold layers using hand-written time series."""

import math
import statistics

import pytest
from pyspark.sql.functions import lit

from ratewake.datasets import BRONZE_BARS, GOLD_FEATURES
from ratewake.defaults import TODAY
from ratewake.plans import gold, silver
from ratewake.plans.audits import check_gold, check_stored_batches
from tests.rows import bar, day, rate, table, weekday
from tests.support import collect_sorted_tuples


def test_deduplicates_to_latest_load_before_computing_returns(spark):
    history = [
        bar(day(4), 100.0),
        bar(day(5), 50.0),
        bar(day(7), 999.0),
        bar(None, 1.0),
    ]
    updates = [
        bar(day(7), 103.0, load=1),
        bar(day(8), math.nan),
        bar(day(9), 0.0),
        bar(day(10), 5.0),
    ]
    cleaned_df = silver.clean_bars(table(spark, "bronze_bars", updates + history * 3))
    assert collect_sorted_tuples(
        cleaned_df, "observation_date", "close_price", "daily_return"
    ) == [
        (day(4), 100.0, None),
        (day(7), 103.0, 3.0),
        (day(8), None, None),
        (day(9), 0.0, None),
        (day(10), 5.0, None),
    ]


def test_quality_gate_quarantines_only_failing_instruments(spark, warehouse):
    series = {
        1: [(day(2), 1.0), (day(7), 1.0)],
        2: [(day(0), 1.0)],
        3: [(day(1), 1.0), (day(7), 1.0)],
        4: [(day(0), 1.0), (day(1), math.inf)],
        5: [(day(7), 1.0), (day(8), 1.0)],
    }
    bars = [
        bar(bar_date, close, instrument_id=key)
        for key in series
        for bar_date, close in series[key]
    ]
    version = warehouse.silver_bars.publish(
        silver.gated_bars(table(spark, "bronze_bars", bars), today=day(7))
    )
    assert set(
        collect_sorted_tuples(warehouse.silver_bars.read(), "instrument_id")
    ) == {(1,)}
    assert set(
        collect_sorted_tuples(warehouse.silver_bars.read_held(), "instrument_id")
    ) == {(2,), (3,), (4,), (5,)}
    expected = {
        "row_count": 9,
        "duplicate_count": 0,
        "null_close_price": 1,
        "last_date": "2024-01-09",
    }
    assert (
        version.rows_written == 2
        and expected.items() <= version.notes["report"].items()
    )


def test_empty_bronze_raises_error(spark, tmp_path):
    table(spark, "bronze_bars", []).write.parquet(str(tmp_path / "bronze_bars.parquet"))
    with pytest.raises(silver.EmptyBronzeError):
        silver.build_silver_bars(spark, str(tmp_path))


def test_rates_are_forward_filled_and_not_overwritten_by_newer_nulls(spark):
    rates = [
        rate(day(0), None),
        rate(day(1), 4.0, rate_type="the main refinancing operations rate"),
        rate(day(2), 4.25),
        rate(day(2), math.nan, load=1),
        rate(day(3), None),
        rate(day(3), 9.0, load=1, rate_type="DFR"),
        rate(day(3), 9.0, load=2, rate_type=None),
    ]
    cleaned_df = silver.clean_rates(table(spark, "bronze_rates", rates))
    assert [row[2:] for row in collect_sorted_tuples(cleaned_df)] == [
        (None, None),
        (4.0, None),
        (4.25, 25.0),
        (4.25, 0.0),
    ]


@pytest.fixture
def study(spark):
    """Return event study inputs: 21 bars (missing the week of 22 January), changing rates, and instruments."""
    closes = {weekday(n): 100.0 + n * n % 7 for n in range(26) if not 15 <= n < 20}
    rates = [
        rate(day(offset), float(n))
        for n, offset in enumerate([0, 4, 12, 13, 24, 25, 29])
    ]
    return (
        silver.clean_bars(
            table(
                spark,
                "bronze_bars",
                [bar(bar_date, close) for bar_date, close in closes.items()],
            )
        ),
        silver.clean_rates(
            table(spark, "bronze_rates", [*rates, rate(day(14), 3.0004)])
        ),
        table(
            spark,
            "instruments",
            [{"instrument_id": 1, "feed_id": 7}, {"instrument_id": 2}],
        ),
    )


def test_events_match_next_trading_day_within_three_days(study):
    assert [
        row[1:] for row in collect_sorted_tuples(gold.match_trading_days(*study))
    ] == [
        (day(4), day(4), 0, "short_before"),
        (day(12), day(14), 2, "kept"),
        (day(13), day(14), 1, "kept"),
        (day(24), None, None, "no_trading_day"),
        (day(25), day(28), 3, "kept"),
        (day(29), day(29), 0, "short_after"),
    ]


def test_pre_and_post_event_windows_exclude_anchor_bar(study):
    _, closes, returns = zip(
        *collect_sorted_tuples(
            study[0], "observation_date", "close_price", "daily_return"
        )
    )
    features = collect_sorted_tuples(gold.event_features(*study))
    compound_return = (math.prod(1 + value / 100 for value in returns[11:16]) - 1) * 100
    assert [row[1] for row in features] == [day(12), day(13), day(25)]
    assert features[0][2:6] == (100.0, 2.0, True, False)
    assert features[0][6:] == pytest.approx(
        (closes[9], returns[10], compound_return, statistics.stdev(returns[5:10]))
    )


def test_gold_without_events_preserves_schema(study, warehouse):
    bars_df, rates_df = (df.withColumn("gate_passed", lit(True)) for df in study[:2])
    warehouse.gold_features.publish(
        gold.gated_features(bars_df, rates_df.filter("rate_pct < 0"), study[2], TODAY)
    )
    published_df = warehouse.gold_features.read()
    assert published_df.schema == GOLD_FEATURES.schema and published_df.isEmpty()


def test_gold_checks_report_failures_without_raising(study, caplog):
    checks_df = check_gold(
        gold.event_features(*study).drop("return_5d"), study[2], today=day(205)
    )
    assert collect_sorted_tuples(checks_df) == [
        (1, 3, False, day(25), 180, True),
        (2, 0, False, None, None, False),
    ]
    assert "return_5d" in caplog.text


def test_date_order_check_spans_blocks_and_skips_null_dates(spark):
    dates = {
        1: day(9),
        70_000: None,
        200_000: day(1),
        200_001: day(1),
        900_000: day(400),
    }
    bars = [bar(bar_date, 1.0, row_seq=row_seq) for row_seq, bar_date in dates.items()]
    checks_df = check_stored_batches(table(spark, "bronze_bars", bars * 2), BRONZE_BARS)
    assert [row[2:] for row in collect_sorted_tuples(checks_df)] == [
        (5, 1, 1, 391, 2, "nulls")
    ]
