"""Verify the entire audit store and export its evidence as plain files for auditors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, url_encode

from ratewake.functions.documents import sha256
from ratewake.functions.verdicts import first_match
from ratewake.governance.health import operational_evidence, promotion_evidence
from ratewake.governance.manifests import (
    LINEAGE,
    ManifestStore,
    evidence_kind_from_path,
    verify_manifests,
)
from ratewake.governance.model_evidence import model_evidence_emit
from ratewake.governance.releases import rollback_drill_evidence
from ratewake.governance.tampering import verify_records
from ratewake.session import run_concurrently, materialize
from ratewake.sources.files import Location, read_named_files, write_named_files
from ratewake.sources.inputs import input_path, read_input
from ratewake.sources.warehouse import Warehouse

_MAX_NAME_LENGTH = 200


def portable_path(path: Column) -> Column:
    """Reversibly encode a path so that it is valid on any file system and cannot escape its base directory.

    Segments are percent-encoded, including any leading dot or underscore. Overlong segments are split into
    subdirectories with ``+/``. To recover the original path, remove every ``+/`` and decode the rest.
    """
    encoded = url_encode(path)
    escapes = {
        "%2F": "/",
        r"\+": "%20",
        r"\*": "%2A",
        r"(?<![^/])\.": "%2E",
        "(?<![^/])_": "%5F",
    }
    for pattern, replacement in escapes.items():
        encoded = regexp_replace(encoded, pattern, replacement)
    return regexp_replace(encoded, f"[^/]{{{_MAX_NAME_LENGTH}}}(?=[^/])", "$0+/")


def export_verified_manifests(manifests: DataFrame, output_dir: Location) -> DataFrame:
    """Write each verified lineage manifest to its :func:`portable_path`, then read it back to compare checksums.

    Every manifest gets a ``status``: its verdict if that is not ``ok``; ``conflict`` if a different file already
    exists at the path (it is not overwritten); or ``exported``.
    """
    checked = materialize(
        verify_manifests(manifests).select("manifest_path", "manifest", "verdict")
    )
    is_ok = col("verdict") == "ok"
    files = checked.filter(is_ok).withColumn(
        "path", portable_path(col("manifest_path"))
    )
    write_named_files(files.withColumnRenamed("manifest", "content"), output_dir)
    stored_files = read_named_files(
        files.select("manifest_path", "path", sha256("manifest").alias("expected")),
        output_dir,
    )
    exported = stored_files.select(
        "manifest_path",
        first_match(
            {"exported": sha256("content") == col("expected")}, "conflict"
        ).alias("status"),
        sha256("content").alias("file_sha256"),
    )
    rejected = checked.filter(~is_ok).select(
        "manifest_path", col("verdict").alias("status")
    )
    return exported.unionByName(rejected, allowMissingColumns=True)


def verify_store(manifests: DataFrame) -> DataFrame:
    """Verify all manifests and return ``(manifest_path, kind, verdict)``. The kind is derived from the path."""
    classified = manifests.withColumn("kind", evidence_kind_from_path())
    is_lineage = col("kind") == LINEAGE
    lineage_results = verify_manifests(classified.filter(is_lineage)).withColumn(
        "kind", lit(LINEAGE)
    )
    other_results = verify_records(classified.filter(~is_lineage)).drop(
        "computed_sha256"
    )
    return other_results.unionByName(lineage_results.select(*other_results.columns))


def evidence_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the verified lineage manifests as files that an auditor can read without Spark."""
    manifests = read_input(spark, data_dir, "audit_manifests")
    return export_verified_manifests(
        manifests, Location.given_or_scratch(spark, output_dir)
    )


def audit_store_verify(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the manifests in ``data_dir``, emit any pending evidence, then verify every stored manifest."""
    root = Location.given_or_scratch(spark, warehouse_dir)
    store = ManifestStore(Warehouse(root))
    for table in ("audit_manifests", "evidence_manifests"):
        store.adopt(input_path(data_dir, table))
    emitters = [
        model_evidence_emit,
        operational_evidence,
        promotion_evidence,
        rollback_drill_evidence,
    ]
    run_concurrently(spark, lambda emit: emit(spark, data_dir, root.uri), emitters)
    return verify_store(store.read())
