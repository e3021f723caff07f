"""Link 64-bit fingerprints within a Hamming radius, using one BK-tree per shard.

By the pigeonhole principle, fingerprints that differ in at most ``radius`` bits match on one of any ``radius + 1``
disjoint bit sets. A shard holds the fingerprints that match on one such set, so every close pair shares a shard.

A small shard's tree is built and searched by one task. Trees for oversized shards are broadcast and probed from all
tasks. While the oversized shards are too large to broadcast, they are split again in the same way on their unused
bits. This bounds the amount of data held by any one machine.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, map_from_arrays

from ratewake.functions.numbers import total
from ratewake.llm.rows import broadcast_with_code
from ratewake.operators.frames import union_all
from ratewake.operators.lookup import Lookup
from ratewake.session import materialize

BITS = 64

# A shard with more fingerprints than this is considered oversized.
TREE_SIZE = 1024

# Maximum total number of fingerprints across all broadcast trees.
BROADCAST_SIZE = 8192

_ALL_BITS = 2**BITS - 1
_SHARD_KEYS = ["mask", "value"]
_EDGE_SCHEMA = "left long, right long"
_EDGES_PER_BATCH = 100_000

# A `type` statement would be pickled by name, which would require this package on the executors.
Edge = tuple[int, int]


class BKTree:
    """A BK-tree of distinct fingerprints. Nodes are ``(fingerprint, children)``, with children keyed by distance."""

    def __init__(self, root: int, *others: int):
        self._root: tuple[int, dict] = (root, {})
        for fingerprint in others:
            self.add(fingerprint)

    def add(self, fingerprint: int) -> None:
        parent, children = self._root
        while distance := ((parent ^ fingerprint) & _ALL_BITS).bit_count():
            parent, children = children.setdefault(distance, (fingerprint, {}))

    def within(self, fingerprint: int, radius: int) -> Iterator[int]:
        """Yield the fingerprints within ``radius`` of ``fingerprint``, pruning subtrees by the triangle inequality."""
        stack = [self._root]
        while stack:
            node, children = stack.pop()
            distance = ((node ^ fingerprint) & _ALL_BITS).bit_count()
            if distance <= radius:
                yield node
            if children:
                stack += [
                    child
                    for edge_distance, child in children.items()
                    if abs(edge_distance - distance) <= radius
                ]


def _spanning_forest(pairs: Iterable[Edge]) -> list[Edge]:
    """Use union-find to reduce ``pairs`` to fewer edges than fingerprints, preserving the connected components."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for pair in pairs:
        left, right = map(find_root, pair)
        if left != right:
            parents[left] = right
    return [(node, find_root(node)) for node in parents]


def _find_pairs_within_radius(first: int, *others: int, radius: int) -> Iterator[Edge]:
    """Yield the pairs within ``radius`` by querying a BK-tree with each fingerprint before inserting it."""
    tree = BKTree(first)
    for fingerprint in others:
        yield from (
            (fingerprint, neighbour) for neighbour in tree.within(fingerprint, radius)
        )
        tree.add(fingerprint)


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], list[int]]]:
    """Group the fingerprints of consecutive ``(mask, value, fingerprint)`` rows by shard key."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy().tolist() for column in batch.columns))
    )
    return (
        (shard, [row[2] for row in members])
        for shard, members in groupby(rows, itemgetter(0, 1))
    )


def _to_record_batches(edges: Iterable[Edge]) -> Iterator[pa.RecordBatch]:
    for batch in batched(edges, _EDGES_PER_BATCH):
        yield pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*batch)],
            ["left", "right"],
        )


def _search_within_partitions(shards: DataFrame, radius: int) -> DataFrame:
    def search_local_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = (
            members for _, members in _group_by_shard(batches) if len(members) > 1
        )
        return _to_record_batches(
            edge
            for members in groups
            for edge in _spanning_forest(
                _find_pairs_within_radius(*members, radius=radius)
            )
        )

    return (
        shards.repartition(*_SHARD_KEYS)
        .sortWithinPartitions(*_SHARD_KEYS, "fingerprint")
        .mapInArrow(search_local_trees, _EDGE_SCHEMA)
    )


def _search_by_broadcast(shards: DataFrame, radius: int) -> DataFrame:
    spark = shards.sparkSession
    sorted_shards = shards.toArrow().sort_by(
        [(name, "ascending") for name in shards.columns]
    )
    load_trees = broadcast_with_code(
        spark,
        {
            shard: BKTree(*members)
            for shard, members in _group_by_shard(sorted_shards.to_batches())
        },
    )

    def search_broadcast_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = load_trees()
        probes = (
            (trees[shard], member)
            for shard, members in _group_by_shard(batches)
            for member in members
        )
        return _to_record_batches(
            _spanning_forest(
                (probe, neighbour)
                for tree, probe in probes
                for neighbour in tree.within(probe, radius)
            )
        )

    repartitioned = shards.repartition(
        spark.sparkContext.defaultParallelism, "fingerprint"
    )
    return repartitioned.sortWithinPartitions(*shards.columns).mapInArrow(
        search_broadcast_trees, _EDGE_SCHEMA
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return wider masks, as signed integers, such that any close pair matching on ``mask`` matches on one of them."""
    unused_bits = [
        -(2**bit) if bit == BITS - 1 else 2**bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [
        mask + sum(unused_bits[offset :: radius + 1]) for offset in range(radius + 1)
    ]


def _split_shards(shards: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each fingerprint to ``radius + 1`` sub-shards of its current shard, whose mask must be in ``masks``."""
    refined_masks = map_from_arrays(
        lit(masks).cast("array<long>"),
        lit([_refine_mask(mask, radius) for mask in masks]),
    )
    return shards.withColumn(
        "mask", explode(refined_masks[col("mask")].cast("array<long>"))
    ).select(
        "mask", col("fingerprint").bitwiseAND(col("mask")).alias("value"), "fingerprint"
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = TREE_SIZE,
    broadcast_size: int = BROADCAST_SIZE,
) -> DataFrame:
    """Return ``(left, right)`` edges between the distinct values of the ``fingerprint`` column.

    The connected components equal those of the graph of all pairs within ``radius`` bits. The size limits only affect
    work distribution. ``tree_size`` must be at least ``2 ** radius``, so that any larger shard can be split.
    """
    if radius < 0 or tree_size < 2**radius:
        raise ValueError(
            "the radius cannot be negative, and a tree must hold at least 2 ** radius fingerprints"
        )
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    small_shards = []
    shards = _split_shards(
        distinct.withColumn("mask", lit(0).cast("long")), [0], radius
    )
    while True:
        oversized_counts = (
            shards.groupBy(*_SHARD_KEYS).count().filter(col("count") > tree_size)
        )
        oversized = Lookup.of(
            oversized_counts, masks=collect_set("mask"), members=total("count")
        )
        if not oversized.count:
            return _search_within_partitions(union_all([*small_shards, shards]), radius)
        small_shards.append(
            oversized.join(shards, _SHARD_KEYS, "left_anti", spread_by="fingerprint")
        )
        shards = materialize(
            oversized.join(shards, _SHARD_KEYS, "left_semi", spread_by="fingerprint")
        )
        if oversized.measured["members"] <= broadcast_size:
            return _search_within_partitions(union_all(small_shards), radius).union(
                _search_by_broadcast(shards, radius)
            )
        # Deduplicate, because splitting two shards can produce the same sub-shard.
        shards = _split_shards(
            shards, list(oversized.measured["masks"]), radius
        ).distinct()
