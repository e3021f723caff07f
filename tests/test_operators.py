"""Test the generic operators against brute-force implementations, using random rows with a skewed key."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, repeat, xxhash64

from ratewake.datasets import BOOLEAN, DATE, DOUBLE, INSTANT, INT, columns
from ratewake.operators import frames, graph, ordered
from ratewake.operators.compare import diff_by_key, reconcile
from ratewake.operators.quality import profile_columns
from ratewake.session import create_small_dataframe
from tests.rows import timestamp_at, day
from tests.support import collect_as_dict, collect_sorted_tuples

KEYS = [1, 1, 1, 2, 3, None]


def make_df(spark, rows, **types):
    return create_small_dataframe(
        spark, [dict(zip(types, row)) for row in rows], columns(**types)
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_sum_accumulates_across_blocks(spark, inclusive):
    choice = random.Random(1).choice
    rows = [(n, choice(KEYS), choice([None, None, 1, 5])) for n in range(200)]
    result_df = ordered.running(
        make_df(spark, rows, n=INT, k=INT, v=INT),
        "total",
        F.sum,
        col("v"),
        keys=["k"],
        order=["n"],
        block=floor(col("n") / 7),
        inclusive=inclusive,
    )
    expected = {
        n: sum(v for m, j, v in rows if j == k and v and m < n + inclusive) or None
        for n, k, _ in rows
    }
    assert collect_as_dict(result_df, "n", "total") == expected


def test_as_of_join_returns_latest_state_at_or_before_timestamp(spark):
    choice = random.Random(2).choice
    history = [
        (choice([1, 1, 2]), timestamp_at(choice(range(5, 40)) / 2), state)
        for state in range(60)
    ]
    lookups = [
        (n, choice([1, 2, 3]), timestamp_at(choice(range(60)) / 2)) for n in range(100)
    ]
    result_df = ordered.as_of(
        make_df(spark, lookups, n=INT, k=INT, asked=INSTANT),
        make_df(spark, history, k=INT, since=INSTANT, state=INT),
        key="k",
        asked_at="asked",
        valid_from="since",
        state=["state"],
    )
    assert collect_as_dict(result_df, "n", "state") == {
        n: max(
            (
                (valid_from, state)
                for j, valid_from, state in history
                if j == k and valid_from <= lookup_ts
            ),
            default=(0, None),
        )[1]
        for n, k, lookup_ts in lookups
    }


@pytest.mark.parametrize("count", [0, 1, 500_000])
def test_rows_are_numbered_in_order_across_partitions(spark, count):
    df = spark.range(count).select(
        (count - 1 - col("id")).alias("rank"), xxhash64("id").alias("ballast")
    )
    numbered_df, total = ordered.number_rows(df, ["rank"], "number")
    assert total == numbered_df.filter(col("number") == col("rank")).count() == count
    assert count < 2 or numbered_df.rdd.getNumPartitions() > 1


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    rows = [(rng.choice(KEYS), int(rng.expovariate(0.01))) for _ in range(400)] + [
        (1, None),
        (9, 10**9),
    ]
    result_df = ordered.exact_percentiles(
        make_df(spark, rows, k=INT, v=INT), ["k"], "v", {"p50": 50, "p95": 95}
    )
    assert result_df.count() == 5
    for key, count, p50, p95 in collect_sorted_tuples(
        result_df, "k", "count", "p50", "p95"
    ):
        values = sorted(v for k, v in rows if k == key and v is not None)
        assert (count, p50, p95) == (
            len(values),
            *(values[math.ceil(count * p / 100) - 1] for p in (50, 95)),
        )


def test_salted_join_matches_unsalted_join(spark):
    left_df = make_df(
        spark, [(n, KEYS[n % len(KEYS)]) for n in range(900)], n=INT, k=INT
    )
    right_df = make_df(
        spark, [(1, 10), (1, 10), (1, 11), (2, 20), (4, 40), (None, 0)], k=INT, v=INT
    )
    assert collect_sorted_tuples(
        frames.salted_join(left_df, right_df, "k", "n"), "n", "v"
    ) == collect_sorted_tuples(left_df.join(right_df, "k"), "n", "v")


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, capsys):
    keys_df = spark.range(3).select(repeat(lit("é"), 500).alias("k"))
    size_bytes = keys_df.agg(frames.size_in_bytes(keys_df, "k")).first()[0]
    assert 3000 < size_bytes < 3200
    frames.broadcast_if_small(keys_df, size_bytes).explain(extended=True)
    assert "broadcast" in capsys.readouterr().out
    oversized_bytes = frames.MAX_BROADCAST_BYTES + 1
    assert (
        frames.broadcast_if_small(keys_df, oversized_bytes)
        is frames.prefilter_by_keys(keys_df, keys_df, oversized_bytes)
        is keys_df
    )


def test_repartitions_only_small_file_inputs(spark, folder, monkeypatch):
    spark.range(100).coalesce(1).write.parquet((folder / "one").uri)
    df = spark.read.parquet((folder / "one").uri)
    assert (
        frames.repartition_if_small(df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(frames, "_ROW_GROUP_BYTES", 1)
    assert frames.repartition_if_small(df, "id") is df


def make_cyclic_graph():
    """Build an edge list containing a long chain with a shortcut, a cycle, a self-loop, and random edges into them."""
    rng = random.Random(4)
    chain = [(n + 1, n) for n in range(35)] + [(30, 3), (30, 3)]
    cycles = [(40, 41), (41, 42), (42, 40), (43, 43)]
    return (
        chain
        + cycles
        + [
            (n, rng.randrange(n))
            for n in range(44, 70)
            for _ in range(rng.randrange(3))
        ]
    )


def walk_endpoints(edges, start, max_depth=80):
    """Return the sets of nodes reachable from `start` in exactly 1, 2, ... hops, up to `max_depth`."""
    frontier, levels = {start}, []
    while len(levels) < max_depth and (
        frontier := {dst for src, dst in edges if src in frontier}
    ):
        levels.append(frontier)
    return levels


def test_shortest_paths(spark):
    edges, expected = make_cyclic_graph(), {}
    for start in range(70):
        for depth, endpoints in enumerate(walk_endpoints(edges, start), 1):
            expected |= {
                (start, end): expected.get((start, end), depth) for end in endpoints
            }
    result_df = graph.shortest_paths(make_df(spark, edges, src=INT, dst=INT))
    assert collect_sorted_tuples(result_df) == sorted(
        (*pair, depth) for pair, depth in expected.items()
    )


@pytest.mark.parametrize("hub_links", [graph.HUB_LINKS, 1])
def test_longest_walks(spark, monkeypatch, hub_links):
    monkeypatch.setattr(graph, "HUB_LINKS", hub_links)
    edges, flagged = make_cyclic_graph(), {20, 37}
    nodes_df = make_df(
        spark, [(n, n in flagged) for n in range(70)], node=INT, flag=BOOLEAN
    )
    actual = collect_sorted_tuples(
        graph.longest_walks(nodes_df, make_df(spark, edges, src=INT, dst=INT))
    )
    assert [node for node, _, _ in actual] == list(range(70))
    for node, flag, height in actual:
        levels = walk_endpoints(edges, node)
        assert height == (len(levels) if len(levels) < 80 else None)
        assert height is None or flag == bool(flagged & {node}.union(*levels))


def test_longest_walks_avoids_join_explosion_on_hub_node(spark):
    # Joining the hub's incoming and outgoing edges would produce 2.5 billion rows.
    nodes_df = spark.range(-50_000, 50_001).select(
        col("id").alias("node"), lit(False).alias("flag")
    )
    edges_df = nodes_df.filter("node != 0").selectExpr(
        "greatest(node, 0) AS src", "least(node, 0) AS dst"
    )
    assert collect_sorted_tuples(
        graph.longest_walks(nodes_df, edges_df).groupBy("height").count()
    ) == [(0, 50_000), (1, 1), (2, 50_000)]


def test_chain_distances_use_first_visit_and_exclude_unreachable_nodes(spark):
    cyclic_chain = [
        (n, n + 1 if n < 10 else 4, 2, 0 if n == 0 else None) for n in range(11)
    ]
    unreachable = [(20, 5, 1, None)]
    df = make_df(
        spark,
        cyclic_chain + unreachable,
        node=INT,
        target=INT,
        length=INT,
        distance=INT,
    )
    assert collect_sorted_tuples(graph.compute_chain_distances(df)) == [
        (n, 2 * n) for n in range(11)
    ]


def test_reconcile_counts_occurrences_in_both_directions(spark):
    source_df = make_df(
        spark, [(1, 1.0), (1, 1.0), (1, None), (1, math.nan), (2, 5.0)], g=INT, v=DOUBLE
    )
    target_df = make_df(
        spark, [(1, 1.0), (1, None), (1, math.nan), (2, 6.0), (3, 1.0)], g=INT, v=DOUBLE
    )
    assert collect_sorted_tuples(reconcile(source_df, target_df, "g")) == [
        (1, 4, 3, 1, 0),
        (2, 1, 1, 1, 1),
        (3, 0, 1, 0, 1),
    ]


def test_diff_by_key_uses_null_safe_comparison(spark):
    old_df = make_df(
        spark, [(1, None, 1), (2, None, 1), (3, None, None)], k=INT, a=INT, b=INT
    )
    new_df = make_df(
        spark, [(1, None, 1), (2, 0, 2), (4, None, None)], k=INT, a=INT, b=INT
    )
    actual = collect_sorted_tuples(
        diff_by_key(old_df, new_df, ["k"]), "k", "change_kind", "changed_columns"
    )
    assert actual == [(2, "changed", "a,b"), (3, "removed", None), (4, "added", None)]


def test_profile_treats_nan_as_null_and_handles_empty_table(spark):
    df = make_df(
        spark,
        [(day(0), math.nan), (day(0), None), (None, 1.0), (day(3), 1.0)],
        d=DATE,
        v=DOUBLE,
    )
    assert collect_sorted_tuples(profile_columns(df, "d")) == [
        ("d", 1, 4, 1, day(0), day(3)),
        ("v", 2, 4, 1, day(0), day(3)),
    ]
    assert collect_sorted_tuples(profile_columns(df.limit(0), "d")) == [
        ("d", 0, 0, 0, None, None),
        ("v", 0, 0, 0, None, None),
    ]
