"""Traversal algorithms for directed graphs given as ``(src, dst)`` edges.

Every iteration is checkpointed, and the distance covered per iteration doubles, so long chains converge quickly.
"""

from collections.abc import Iterator
from itertools import repeat

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_add,
    when,
)

from ratewake.operators.lookup import Lookup
from ratewake.session import materialize, materialize_and_measure

# A node with more unresolved links than this is treated as a hub.
HUB_LINKS = 32

# Number of single-hop iterations before path doubling starts. Only deeper graphs materialize multi-hop paths.
SINGLE_HOP_ITERATIONS = 6


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, depth)`` with the shortest path length for every pair connected by one or more edges.

    Once all paths up to ``max_depth`` are known, any longer shortest path has a prefix of exactly that
    length, so only those prefixes are extended.
    """
    paths = edges.select("src", "dst", lit(1).alias("depth"))
    max_depth = 1
    while True:
        is_frontier = col("depth") == max_depth
        shortest, metrics = materialize_and_measure(
            paths.groupBy("src", "dst").agg(F.min("depth").alias("depth")),
            open=count_if(is_frontier),
        )
        if not metrics["open"]:
            return shortest
        extended_paths = (
            shortest.filter(is_frontier)
            .select("src", col("dst").alias("via"))
            .join(shortest.withColumnRenamed("src", "via"), "via")
            .select("src", "dst", (col("depth") + max_depth).alias("depth"))
        )
        paths = shortest.unionByName(extended_paths)
        max_depth = max_depth * 2


def _iter_hop_lookups(edges: DataFrame) -> Iterator[tuple[Lookup, int]]:
    """For each iteration, yield a lookup of shortest ``(node, next, length)`` paths and its length limit."""
    paths = edges.select(
        col("src").alias("node"), col("dst").alias("next"), lit(1).alias("length")
    )
    max_length, iterations = 1, SINGLE_HOP_ITERATIONS
    while True:
        hops = Lookup.of(
            paths.groupBy("node", "next").agg(F.min("length").alias("length"))
        )
        yield from repeat((hops, max_length), iterations)
        frontier = (
            hops.rows.filter(col("length") == max_length)
            .select("node", "next")
            .toDF("origin", "node")
        )
        extended_paths = hops.join(frontier, "node", "inner", spread_by="origin")
        paths = hops.rows.union(
            extended_paths.select("origin", "next", col("length") + max_length)
        )
        max_length, iterations = max_length * 2, 2


def propagate_bitmasks(bitmasks: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate bitmasks along the edges. A ``(node, group, bits)`` row sets up to 64 bits of one group on a node.

    Returns ``(node, group, bits, depth)``: the bits that reach the node from other nodes, and the maximum of their
    shortest path lengths. Only reachable nodes are stored, and the bits of a group share one row per node.
    """
    state = bitmasks.select(
        "node", "group", col("bits").cast("long"), lit(0).alias("depth")
    )
    frontier_depth = 0
    depth = col("depth")
    aggregations = [bit_or("bits").alias("bits"), F.max("depth").alias("depth")]
    preceding_window = (
        Window.partitionBy("node", "group")
        .orderBy(depth)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_bits = coalesce(bit_or("bits").over(preceding_window), lit(0))
    for hops, max_length in _iter_hop_lookups(edges):
        propagated = hops.join(
            state.filter(depth == frontier_depth), "node", "inner", spread_by="group"
        )
        frontier_depth += max_length
        state, metrics = materialize_and_measure(
            state.union(
                propagated.select("next", "group", "bits", depth + col("length"))
            )
            .groupBy("node", "group", "depth")
            .agg(bit_or("bits").alias("bits"))
            .withColumn("bits", col("bits").bitwiseAND(bitwise_not(seen_bits)))
            .filter(col("bits") != 0)
            .groupBy("node", "group", depth == 0, depth == frontier_depth)
            .agg(*aggregations)
            .select(*state.columns),
            moving=count_if(depth == frontier_depth),
        )
        if not metrics["moving"]:
            break
    return state.filter(depth > 0)


def _jump_pointers(links: DataFrame, state: DataFrame) -> DataFrame:
    """Run one pointer-jumping step: replace each link with its target's state rows, including the target's links."""
    return (
        links.select("node", col("ahead").alias("via"), col("length").alias("lead"))
        .join(state.withColumnRenamed("node", "via"), "via")
        .select("node", "ahead", "flag", try_add("lead", "length").alias("length"))
    )


def longest_walks(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each ``(node, flag)`` row, return its longest walk length (``height``) and whether it reaches a flag.

    ``height`` is null for a node that lies on a cycle or reaches one; its ``flag`` may be incomplete.
    Both endpoints of every edge must be in ``nodes``.

    The state holds a node's unresolved links, each pointing to ``ahead``, and one row without a link for the longest
    walk found so far. A node is resolved once it has no links left. Pointer jumping over a hub would cross join
    its dependents with its upstreams, so links to a hub are deferred until it has few unresolved links left.
    """
    retained = nodes.select("node", "flag", lit(0).alias("length"))
    links = edges.select(
        col("src").alias("node"), col("dst").alias("ahead"), lit(1).alias("length")
    )
    state = retained.unionByName(links, allowMissingColumns=True)
    prev_unresolved_count = None
    is_link = col("ahead").isNotNull()
    is_hub = col("count") > HUB_LINKS
    while True:
        longest = state.groupBy("node", "ahead").agg(
            F.max("flag").alias("flag"), F.max("length").alias("length")
        )
        state = materialize(longest)
        retained = state.filter(~is_link)
        links = state.filter(is_link)
        link_counts = links.groupBy("node").count()
        unresolved_count, hub_count = link_counts.agg(
            count("*"), count_if(is_hub)
        ).first()
        # Each iteration resolves the lowest unresolved node of finite height, so no progress means none remain.
        if unresolved_count in (0, prev_unresolved_count):
            height = when(~bool_or(is_link), F.max("length"))
            return state.groupBy("node").agg(
                F.max("flag").alias("flag"), height.alias("height")
            )
        if hub_count:
            hubs = link_counts.filter(is_hub).select(col("node").alias("ahead"))
            retained = retained.unionByName(links.join(hubs, "ahead", "left_semi"))
            links = links.join(hubs, "ahead", "left_anti")
        state = retained.unionByName(_jump_pointers(links, state))
        prev_unresolved_count = unresolved_count


def compute_chain_distances(pointers: DataFrame) -> DataFrame:
    """Compute distances along chains in which each node has at most one successor.

    Rows are ``(node, target, length, distance)``: ``length`` is the edge weight from node to target, and
    ``distance`` is set on the start nodes only. Returns ``(node, distance)`` for every reachable node,
    with the distance at its first visit.
    """
    has_distance = col("distance").isNotNull()
    prev_reached_count = None
    while True:
        pointers, metrics = materialize_and_measure(
            pointers,
            reached=count("distance"),
            open=count_if(has_distance & col("target").isNotNull()),
        )
        if not metrics["open"] or metrics["reached"] == prev_reached_count:
            return pointers.filter(has_distance).select("node", "distance")
        prev_reached_count = metrics["reached"]
        next_hops = pointers.select(
            col("node").alias("target"),
            col("target").alias("beyond"),
            col("length").alias("further"),
        )
        doubled_pointers = pointers.join(next_hops, "target").select(
            "node",
            col("beyond").alias("target"),
            (col("length") + col("further")).alias("length"),
        )
        target_distances = pointers.filter(
            has_distance & col("target").isNotNull()
        ).select(
            col("target").alias("node"),
            (col("distance") + col("length")).alias("distance"),
        )
        pointers = (
            pointers.select("node", "distance")
            .unionByName(target_distances)
            .unionByName(doubled_pointers, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(
                    F.min(column).alias(column)
                    for column in ("target", "length", "distance")
                )
            )
        )
