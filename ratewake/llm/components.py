"""Connected components of an undirected graph, computed by iterative contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from ratewake.operators.lookup import Lookup
from ratewake.session import materialize_and_measure

_EDGES_PER_TASK = 10_000


def connected_components(edges: DataFrame) -> Lookup:
    """Return ``(node, component)`` for every endpoint of the ``(left, right)`` edges between 64-bit node IDs.

    Each component is labelled with one of its node IDs. In each iteration, every node is relabelled to its minimum
    neighbour (including itself) in a fixed pseudo-random order, and self-loops are dropped. Stars collapse immediately
    and chains shrink geometrically, regardless of node numbering. Every iteration is checkpointed, and skew from
    high-degree nodes is handled by partial aggregation and by :class:`Lookup`.
    """
    left, right = col("left"), col("right")
    label_history: list[Lookup] = []
    while True:
        canonical_edges = edges.filter(left != right).select(
            least(left, right), greatest(left, right)
        )
        edges, metrics = materialize_and_measure(
            canonical_edges.toDF("left", "right").distinct(), links=count("*")
        )
        if label_history and not metrics["links"]:
            break
        edges = edges.coalesce(1 + metrics["links"] // _EDGES_PER_TASK)
        min_endpoint = when(xxhash64(left) < xxhash64(right), left).otherwise(right)
        candidates = edges.select(
            explode(array(left, right)).alias("node"), min_endpoint.alias("offer")
        )
        labels = Lookup.of(
            candidates.groupBy("node").agg(
                min_by("offer", xxhash64("offer")).alias("component")
            )
        )
        label_history.append(labels)
        for side, other_side in (("left", "right"), ("right", "left")):
            edges = labels.renamed(node=side, component=f"new_{side}").join(
                edges, side, spread_by=other_side
            )
        edges = edges.select(
            col("new_left").alias("left"), col("new_right").alias("right")
        )

    final_labels = label_history.pop()
    for labels in reversed(label_history):
        joined = final_labels.renamed(node="component", component="final").join(
            labels.rows, "component", spread_by="node"
        )
        resolved = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
        final_labels = Lookup.of(resolved.coalesce(1 + labels.count // _EDGES_PER_TASK))
    return final_labels
