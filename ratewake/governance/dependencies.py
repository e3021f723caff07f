"""The dependency graph declared by contracts. Invalid contracts are included because their tables still exist."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    explode,
    lit,
    shiftright,
    when,
)

from ratewake.functions.text import empty_to_null
from ratewake.functions.verdicts import first_match
from ratewake.operators.graph import longest_walks, shortest_paths, propagate_bitmasks
from ratewake.operators.lookup import Lookup
from ratewake.operators.ordered import number_rows
from ratewake.sources.inputs import read_input


def _drop_null_ids(contracts: DataFrame) -> DataFrame:
    return contracts.filter(col("dataset_id").isNotNull())


def dependency_edges(contracts: DataFrame) -> DataFrame:
    """Return an edge from each dataset (``src``) to each of its direct upstreams (``dst``)."""
    upstream = explode("upstream_dataset_ids").alias("dst")
    return (
        _drop_null_ids(contracts)
        .select(col("dataset_id").alias("src"), upstream)
        .dropna()
    )


def _nodes(contracts: DataFrame) -> DataFrame:
    """Return every declared or referenced dataset id with an ``is_registered`` flag."""
    declared = _drop_null_ids(contracts).select(
        col("dataset_id").alias("node"), lit(True).alias("is_registered")
    )
    referenced = dependency_edges(contracts).select("dst", lit(False))
    return (
        declared.union(referenced)
        .groupBy("node")
        .agg(F.max("is_registered").alias("is_registered"))
    )


def find_transitive_upstreams(contracts: DataFrame) -> DataFrame:
    """Return each dataset's transitive upstreams, with the shortest path length as ``depth``."""
    registered = contracts.select(
        col("dataset_id").alias("dst"), lit(True).alias("known")
    ).distinct()
    return (
        shortest_paths(dependency_edges(contracts))
        .join(registered, "dst", "left")
        .select(
            col("src").alias("dataset_id"),
            col("dst").alias("upstream_id"),
            "depth",
            col("known").isNotNull().alias("is_registered"),
        )
    )


def impact(contracts: DataFrame) -> DataFrame:
    """Count each dataset's downstream datasets, Gold tables and teams, and compute the maximum dependency depth.

    Dependents are tracked as bitmasks rather than enumerated. Each group of 64 datasets with adjacent ids, which
    mostly belong to the same products, shares one row per dataset that any of them depends on.
    """
    edges = dependency_edges(contracts).filter(col("src") != col("dst"))
    numbered, _ = number_rows(
        edges.select(col("src").alias("node")).distinct(), ["node"], "number"
    )
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("number") % 64).cast("int")
    )
    node_masks = numbered.select(
        "node", shiftright("number", 6).alias("group"), bit.alias("bits")
    )
    dependents = propagate_bitmasks(node_masks, edges)

    team = empty_to_null(col("owner_team")).alias("team")
    declared = (
        contracts.select(col("dataset_id").alias("node"), "layer", team)
        .distinct()
        .join(node_masks, "node")
    )
    gold_masks = (
        declared.filter(col("layer") == "gold")
        .groupBy("group")
        .agg(bit_or("bits").alias("members"))
    )
    team_masks = declared.groupBy("group", "team").agg(bit_or("bits").alias("members"))
    member_count = bit_count(col("bits").bitwiseAND(col("members")))
    metrics = [
        Lookup.of(gold_masks)
        .join(dependents, "group", spread_by="node")
        .groupBy("node")
        .agg(
            F.sum(bit_count("bits")).alias("dependent_count"),
            F.sum(member_count).alias("gold_count"),
            F.max("depth").alias("max_depth"),
        ),
        Lookup.of(team_masks)
        .join(dependents, "group", "inner", spread_by="node")
        .filter(member_count > 0)
        .groupBy("node")
        .agg(count_distinct("team").alias("team_count")),
        edges.groupBy(col("dst").alias("node")).agg(
            count_distinct("src").alias("direct_count")
        ),
    ]
    return (
        reduce(lambda acc, df: acc.join(df, "node", "left"), metrics, _nodes(contracts))
        .withColumnRenamed("node", "dataset_id")
        .select(
            "dataset_id",
            "dependent_count",
            "direct_count",
            "gold_count",
            "team_count",
            "max_depth",
        )
        .fillna(0)
    )


def assign_build_waves(contracts: DataFrame) -> DataFrame:
    """Assign each dataset a build wave, or a status explaining why it cannot be rebuilt."""
    nodes = _nodes(contracts).select("node", (~col("is_registered")).alias("flag"))
    status = first_match(
        {"cycle": col("height").isNull(), "missing_upstream": col("flag")}, "ok"
    )
    # A flagged node with no upstreams can only be an id without a contract.
    is_unregistered = col("flag") & col("height").eqNullSafe(0)
    return (
        longest_walks(nodes, dependency_edges(contracts))
        .filter(~is_unregistered)
        .select(
            col("node").alias("dataset_id"),
            status.alias("status"),
            when(status == "ok", col("height")).alias("wave"),
        )
    )


def upstream_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of every dataset's upstream dependencies."""
    return find_transitive_upstreams(read_input(spark, data_dir, "dataset_contracts"))


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the downstream impact of an incident or a breaking change in each dataset."""
    return impact(read_input(spark, data_dir, "dataset_contracts"))


def dataset_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort datasets into waves that can be rebuilt in parallel, flagging cycles and missing inputs."""
    return assign_build_waves(read_input(spark, data_dir, "dataset_contracts"))
