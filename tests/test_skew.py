"""Test join correctness and task balance with broadcasts disabled and 70% of the rows on one join key."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from ratewake.datasets import INT, TEXT, columns
from ratewake.governance.audit_pack import audit_packs
from ratewake.governance.dependencies import impact
from ratewake.governance.runs import parse_runs
from ratewake.operators import frames
from ratewake.operators.lookup import Lookup
from ratewake.session import create_small_dataframe
from tests.rows import (
    asset,
    contract,
    manifest,
    run,
    make_snapshot,
    table,
    make_experiment_run,
)
from tests.support import assert_same_rows, collect_sorted_tuples

SKEWED_NAMES = ["a"] * 7 + ["b", "c", "d"]


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Yield a function that disables broadcasts and returns a list recording each task's row fraction per lookup."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_join, row_fractions = Lookup.join, []

    def instrumented_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        rows_per_task = Counter(
            collect_sorted_tuples(
                joined_df.select("*", spark_partition_id().alias("task")).checkpoint(),
                "task",
            )
        )
        row_fractions.extend(
            row_count / rows_per_task.total() for row_count in rows_per_task.values()
        )
        return joined_df

    def disable_broadcasts():
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(Lookup, "join", instrumented_join)
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        return row_fractions

    yield disable_broadcasts
    for name in conf_overrides:
        spark.conf.unset(name)


def registry(spark, *extra_contracts):
    return table(
        spark,
        "dataset_contracts",
        [*(contract(f"shop.{name}") for name in "abc"), *extra_contracts],
    )


def make_experiment_runs_df(spark):
    records = [
        make_experiment_run(str(n), 0.5, dataset_id=f"shop.{SKEWED_NAMES[n % 10]}")
        for n in range(300)
    ]
    return table(spark, "experiment_runs", records)


def make_runs_df(spark):
    return parse_runs(
        table(
            spark,
            "run_payloads",
            [run(f"r{n}", asset(SKEWED_NAMES[n % 10])) for n in range(300)],
        )
    )


def packs_around_one_hub(spark):
    product_contracts = (
        contract(f"shop.gold{n}", f"shop.{SKEWED_NAMES[n % 10]}") for n in range(300)
    )
    return audit_packs(
        registry(spark, *product_contracts),
        table(spark, "audit_manifests", [manifest("r1")]),
    )


@pytest.mark.parametrize("job", [packs_around_one_hub])
def test_skewed_key_is_distributed_across_tasks(spark, without_broadcasts, job):
    expected = job(spark).toArrow()
    row_fractions = without_broadcasts()
    assert_same_rows(job(spark), expected)
    assert row_fractions and max(row_fractions) < 0.5


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_join(
    spark, without_broadcasts, how, match_nulls
):
    records = [
        {"key": key, "_salt": n} for n, key in enumerate(["a"] * 20 + ["b", None, None])
    ]
    facts_df = create_small_dataframe(spark, records, columns(key=TEXT, _salt=INT))
    lookup_df = create_small_dataframe(
        spark,
        [{"key": key, "n": 1} for key in ("a", "a", "c", None)],
        columns(key=TEXT, n=INT),
    )
    join_condition = (
        facts_df.key.eqNullSafe(lookup_df.key)
        if match_nulls
        else facts_df.key == lookup_df.key
    )
    without_broadcasts()
    joined_df = Lookup.of(lookup_df).join(
        facts_df, "key", how, spread_by="_salt", match_nulls=match_nulls
    )
    assert_same_rows(
        joined_df, facts_df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )


def test_salted_lookup_avoids_broadcast_despite_small_size_estimate(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 100)
    facts_df = spark.range(200).withColumn("key", col("id") % 50)
    joined_df = Lookup.of(spark.range(50).toDF("key")).join(
        facts_df, "key", "inner", spread_by="id"
    )
    assert len(joined_df.collect()) == 200
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_salt_count_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    salts_df = spark.range(50_000).select(frames.salt_column(session.range(1), "id"))
    assert salts_df.distinct().count() > 3 * 2000


def test_impact_counts_match_breadth_first_search(spark):
    rng = random.Random(2)
    edges = {
        *pairwise(range(40)),
        *((rng.randrange(40, 150), rng.randrange(150)) for _ in range(150)),
    }
    upstreams = {
        node: [dst for src, dst in edges if src == node] for node in range(150)
    }
    depths = {node: {} for node in upstreams}
    for start in upstreams:
        visited, frontier, depth = {start}, {start}, 0
        while (
            frontier := {dst for node in frontier for dst in upstreams[node]} - visited
        ):
            visited, depth = visited | frontier, depth + 1
            for node in frontier:
                depths[node][start] = depth
    records = [
        contract(
            f"s.n{n}",
            *(f"s.n{dst}" for dst in upstream_nodes),
            layer=["gold", "silver"][n % 2],
            owner_team=str(n % 9),
        )
        for n, upstream_nodes in upstreams.items()
    ]
    assert collect_sorted_tuples(
        impact(table(spark, "dataset_contracts", records))
    ) == sorted(
        (
            f"s.n{node}",
            len(downstream_depths),
            list(downstream_depths.values()).count(1),
            sum(start % 2 == 0 for start in downstream_depths),
            len({start % 9 for start in downstream_depths}),
            max(downstream_depths.values(), default=0),
        )
        for node, downstream_depths in depths.items()
    )
