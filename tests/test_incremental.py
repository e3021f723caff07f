import math
import random

import pytest

from ratewake.datasets import GOLD_FEATURES
from ratewake.defaults import TODAY
from ratewake.plans import incremental, silver
from ratewake.plans.gold import read_gated_features
from ratewake.plans.incremental import (
    BAR_RULES,
    RATE_RULES,
    MergedSilver,
    merge_gold,
    merged_gold_table,
)
from ratewake.plans.maintenance import compact
from ratewake.session import create_small_dataframe
from ratewake.sources.inputs import read_input
from tests.rows import timestamp_at, bar, day, rate, table
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    ("rules", "row", "clean"),
    [(BAR_RULES, bar, silver.clean_bars), (RATE_RULES, rate, silver.clean_rates)],
    ids=["bars", "rates"],
)
def test_out_of_order_merges_match_full_rebuild(spark, folder, rules, row, clean):
    choice = random.Random(6).choice
    values = [None, math.nan, 0.0, 1.0, 2.5, 4.0]
    records = [
        row(day(choice(range(0, 600, 23))), choice(values), load, choice([1, 1, 2, 3]))
        for load in range(120)
    ]
    recent = [record for record in records if record["observation_date"] > day(450)]
    older = [record for record in records if record not in recent]
    merged = MergedSilver(folder, rules)
    for batch in (older[1::2], older[::2] + older[:9], recent):
        merged.merge(table(spark, rules.bronze.name, batch))
    rebuilt_df = clean(table(spark, rules.bronze.name, records))
    assert_same_rows(merged.read().select(*rebuilt_df.columns), rebuilt_df)
    assert merged.changes(table(spark, rules.bronze.name, records)).isEmpty()


def test_merge_forward_fills_rate_from_old_partition_without_rewriting_it(
    spark, folder
):
    merged = MergedSilver(folder, RATE_RULES)
    merged.merge(
        table(
            spark,
            "bronze_rates",
            [rate(day(0), 1.0), rate(day(1), 2.0), rate(day(399), None)],
        )
    )
    old_partition = merged.table.version().folders[0]
    merged.merge(
        table(
            spark,
            "bronze_rates",
            [rate(day(400), None, load=1), rate(day(401), 2.5, load=1)],
        )
    )
    latest = collect_sorted_tuples(
        merged.read(), "observation_date", "rate_pct", "rate_change_bps"
    )[-2:]
    assert latest == [(day(400), 2.0, 0.0), (day(401), 2.5, 50.0)]
    assert old_partition in merged.table.version().folders


def test_restating_one_instrument_writes_only_its_rows_and_matches_full_rebuild(
    spark, folder, monkeypatch
):
    def make_history(instrument_id, load):
        return [
            bar(day(week * 7), 10.0 + week + load, load, instrument_id)
            for week in range(30)
        ]

    monkeypatch.setattr(incremental, "MOST_LAYERS", 1)
    merged = MergedSilver(folder, BAR_RULES)
    records = [record for key in range(10) for record in make_history(key, 0)]
    merged.merge(table(spark, "bronze_bars", records))
    initial_folders = set(merged.table.version().folders)
    for load in (1, 2):
        merged.merge(table(spark, "bronze_bars", make_history(4, load)))
    commits = [
        (version.operation, version.rows_written)
        for version in merged.table.history()[2:]
    ]
    assert commits == [("merge", 30), ("merge", 30), ("compact", 30)]
    assert initial_folders < set(merged.table.version().folders)
    rebuilt_df = silver.clean_bars(
        table(spark, "bronze_bars", records + make_history(4, 2))
    )
    assert_same_rows(merged.read().select(*rebuilt_df.columns), rebuilt_df)
    merged.compact()
    assert_same_rows(merged.table.read().select(*rebuilt_df.columns), rebuilt_df)


def test_incremental_gold_refresh_matches_full_rebuild(spark, warehouse, tiny_dir):
    warehouse.adopt_history(tiny_dir)
    incremental.refresh_incrementally(
        warehouse, read_input(spark, tiny_dir, "instruments"), TODAY
    )
    assert_same_rows(
        warehouse.gold_features.read_written(), read_gated_features(spark, tiny_dir)
    )


def test_catch_up_resumes_from_stored_watermark(spark, folder):
    bronze_df = table(
        spark,
        "bronze_bars",
        [bar(day(0), 100.0), bar(day(2), 110.0), bar(day(1), 55.0, load=5)],
    )
    MergedSilver(folder, BAR_RULES).catch_up(bronze_df, until=timestamp_at(5))
    restarted = MergedSilver(folder, BAR_RULES)
    assert collect_sorted_tuples(restarted.read(), "daily_return") == [(None,), (10.0,)]
    restarted.catch_up(bronze_df)
    version = restarted.table.version()
    restarted.catch_up(bronze_df)
    assert restarted.table.version() == version
    assert collect_sorted_tuples(restarted.read(), "daily_return") == [
        (None,),
        (-45.0,),
        (100.0,),
    ]


def test_follow_processes_each_append_once_even_if_backdated(spark, folder, warehouse):
    bronze = warehouse.bronze_bars
    merged = MergedSilver(folder / "silver", BAR_RULES)
    first_version = bronze.append(
        table(spark, "bronze_bars", [bar(day(1), 110.0, load=9)])
    )
    merged.follow(bronze)
    bronze.append(table(spark, "bronze_bars", [bar(day(0), 100.0, load=1)]))
    compact(bronze)
    assert collect_sorted_tuples(
        bronze.read_appended(first_version.number, bronze.version().number),
        "close_price",
    ) == [(100.0,)]
    merged.follow(bronze)
    version = merged.table.version()
    merged.follow(bronze)
    assert merged.table.version() == version
    assert collect_sorted_tuples(merged.read(), "daily_return") == [(None,), (10.0,)]


def test_gold_upsert_overwrites_with_nulls_and_retains_unmatched_rows(spark, folder):
    def make_events_df(closes, schema, **extra):
        records = [
            {"instrument_id": 1, "event_date": day(n), "pre_close": v, **extra}
            for n, v in closes.items()
        ]
        return create_small_dataframe(spark, records, schema)

    gold = merged_gold_table(folder)
    first_version = gold.overwrite(
        make_events_df({-5: 1.0, 1: 2.0}, gold.schema(), merge_action="retained")
    )
    merge_gold(gold, make_events_df({1: None, 2: 3.0}, GOLD_FEATURES.schema))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            gold.read(), "event_date", "pre_close", "event_year", "merge_action"
        )
    ] == [
        (1.0, 2023, "retained"),
        (None, 2024, "matched"),
        (3.0, 2024, "inserted"),
    ]
    assert (
        gold.read(first_version.snapshot_id).count() == 2
        and gold.version().operation == "merge"
    )
