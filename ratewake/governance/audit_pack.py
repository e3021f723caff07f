"""Audit packs containing the end-to-end lineage of each Gold dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from ratewake.governance.contracts import valid_contracts
from ratewake.governance.dependencies import dependency_edges
from ratewake.governance.manifests import verify_manifests
from ratewake.operators.graph import propagate_bitmasks
from ratewake.operators.lookup import Lookup
from ratewake.session import materialize
from ratewake.sources.exports import replace_export
from ratewake.sources.files import Location
from ratewake.sources.inputs import read_input

PACK_FOLDER = "audit_packs"


def latest_evidence(manifests_df: DataFrame) -> DataFrame:
    """Return the verified manifest count and the latest verified manifest for each dataset."""
    latest_manifest = F.max(
        struct("evidence_timestamp", "manifest_path", "run_id", "snapshot_id")
    )
    return (
        verify_manifests(manifests_df)
        .filter(col("verdict") == "ok")
        .groupBy("dataset_id")
        .agg(count("*").alias("manifest_count"), latest_manifest.alias("latest"))
        .select(
            "dataset_id",
            "manifest_count",
            "latest.manifest_path",
            "latest.run_id",
            "latest.snapshot_id",
        )
    )


def audit_packs(contracts_df: DataFrame, manifests_df: DataFrame) -> DataFrame:
    """For each valid Gold contract, return its dataset and all upstream datasets with their latest evidence."""
    gold_df = valid_contracts(contracts_df).filter(col("layer") == "gold")
    seeds_df = materialize(
        gold_df.select("dataset_id", "dataset_id", lit(1)).toDF("node", "group", "bits")
    )
    lineage_df = propagate_bitmasks(
        seeds_df, dependency_edges(contracts_df)
    ).unionByName(seeds_df.withColumn("depth", lit(0)))
    evidence_lookup = Lookup.of(latest_evidence(manifests_df)).renamed(
        dataset_id="member_id"
    )
    members_df = lineage_df.select(
        col("group").alias("gold_id"), col("node").alias("member_id"), "depth"
    )
    members_df = materialize(
        evidence_lookup.join(members_df, "member_id", spread_by="gold_id").fillna(
            0, "manifest_count"
        )
    )
    completeness_df = members_df.groupBy("gold_id").agg(
        (F.min("manifest_count") > 0).alias("pack_complete")
    )
    return Lookup.of(completeness_df).join(members_df, "gold_id", spread_by="member_id")


def gold_audit_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit packs to the output directory as Parquet and return the stored result."""
    contracts_df = read_input(spark, data_dir, "dataset_contracts")
    packs_df = audit_packs(contracts_df, read_input(spark, data_dir, "audit_manifests"))
    output = Location.given_or_scratch(spark, output_dir)
    replace_export(output, PACK_FOLDER, packs_df.write.parquet)
    return spark.read.schema(packs_df.schema).parquet((output / PACK_FOLDER).uri)
