"""Emit lineage manifests continuously as runs finish."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.streaming import DataStreamWriter

from ratewake.datasets import TEXT, columns
from ratewake.governance.lineage import (
    LineageSources,
    emit_manifests,
    reconcile,
    run_outcomes,
    warehouse_with_manifests,
)
from ratewake.governance.manifests import ManifestStore
from ratewake.governance.runs import parse_runs
from ratewake.session import materialize
from ratewake.sources.files import Location
from ratewake.sources.inputs import read_input
from ratewake.sources.tables import VersionedTable
from ratewake.sources.warehouse import Warehouse
from ratewake.streaming.replay import replay
from ratewake.streaming.sinks import foreach_batch_writer

SKIP_SCHEMA = columns(run_id=TEXT, outcome=TEXT)


def skip_log(warehouse: Warehouse) -> VersionedTable:
    """Return the table of runs that had no manifests to write, with the reason for each."""
    return warehouse.operations("evidence_skips", SKIP_SCHEMA)


def lineage_stream(
    warehouse: Warehouse,
    read_sources: Callable[[], LineageSources],
    payloads: DataFrame,
    checkpoint: Location,
) -> DataStreamWriter:
    """Write manifests for each micro-batch of runs, reloading the lineage sources for every batch.

    The store deduplicates by path, which handles both retried batches and redelivered runs.
    """
    store = ManifestStore(warehouse)
    store.create()

    def process_batch(batch_df: DataFrame) -> None:
        version = store.version()
        runs_df = materialize(parse_runs(batch_df))
        lookup_manifests = partial(store.read_near, snapshot_id=version.snapshot_id)
        reconciled_df = materialize(
            reconcile(runs_df, read_sources(), lookup_manifests)
        )
        skipped_df = run_outcomes(runs_df, reconciled_df).filter(
            col("pending_count") == 0
        )
        skip_log(warehouse).append_missing(skipped_df, SKIP_SCHEMA.names)
        emit_manifests(warehouse, reconciled_df, version)

    return foreach_batch_writer(
        payloads, checkpoint, lambda batch_df, _: process_batch(batch_df)
    )


def written_manifests(warehouse: Warehouse) -> DataFrame:
    """Return the run, dataset, path and digest of each manifest written to the store, excluding adopted ones."""
    manifest = from_json(
        "manifest",
        "record struct<run_id: string, dataset_id: string>, record_sha256 string",
    )
    manifests_df = (
        ManifestStore(warehouse).read_written().withColumn("manifest", manifest)
    )
    return manifests_df.select(
        "manifest.record.*", "manifest_path", "manifest.record_sha256"
    )


def stream_lineage_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orchestrator's run payloads and return one row per manifest written."""
    warehouse = warehouse_with_manifests(spark, data_dir, None)
    sources, payloads = LineageSources.read(spark, data_dir), read_input(
        spark, data_dir, "run_payloads"
    )
    sources = replace(sources, contracts=materialize(sources.contracts))
    replay(payloads, "fetched_at", partial(lineage_stream, warehouse, lambda: sources))
    return written_manifests(warehouse)
