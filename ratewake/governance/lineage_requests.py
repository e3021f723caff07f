"""Generate lineage evidence on demand for specific runs and datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ratewake.functions.documents import sha256
from ratewake.functions.verdicts import first_match
from ratewake.governance import lineage
from ratewake.governance.manifests import ManifestStore, lineage_json, lineage_path
from ratewake.governance.runs import parse_runs
from ratewake.operators.frames import prefilter_by_keys
from ratewake.operators.lookup import Lookup
from ratewake.session import materialize
from ratewake.sources.inputs import read_input
from ratewake.sources.warehouse import Warehouse

EXISTS, WRITTEN = ANSWERED = ("exists", "written")

_REQUEST_KEYS = ["run_id", "dataset_id"]


def process_lineage_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    payloads: DataFrame,
    sources: lineage.LineageSources,
) -> DataFrame:
    """Store a manifest for each distinct, eligible ``(run_id, dataset_id)`` without one, or report why it was skipped.

    Only the requested runs are parsed. Requests with a null key are ignored.
    """
    request_keys = Lookup.of(requests.select(*_REQUEST_KEYS).dropna().distinct())
    runs = materialize(
        parse_runs(
            prefilter_by_keys(
                payloads, request_keys.rows.select("run_id"), request_keys.size
            )
        )
    )
    rejection_rules = {
        "no_contract": col("table_id").isNull(),
        "no_run": col("verdict").isNull(),
        "bad_run": col("verdict") != "ok",
        "not_materialized": col("fetched_at").isNull(),
    }
    enriched = (
        Lookup.of(lineage.governed_tables(sources.contracts))
        .join(request_keys.rows, "dataset_id", spread_by="run_id")
        .join(runs.select("run_id", "verdict"), "run_id", "left")
        .join(lineage.reported_steps(runs), ["run_id", "asset_key"], "left")
        .withColumns(
            {"refusal": first_match(rejection_rules), "manifest_path": lineage_path()}
        )
    )
    store = ManifestStore(warehouse)
    is_rejected = col("refusal").isNotNull()
    version = store.create()
    read_manifests = partial(store.read_near, snapshot_id=version.snapshot_id)
    reconciled = lineage.reconcile_outputs(
        enriched.filter(~is_rejected), sources, read_manifests
    )
    outcome = col("outcome")
    results = materialize(
        reconciled.replace(
            {lineage.ALREADY_EMITTED: EXISTS, "ok": WRITTEN}, subset="outcome"
        )
        .select(
            *_REQUEST_KEYS,
            outcome,
            when(outcome.isin(*ANSWERED), col("manifest_path")).alias("manifest_path"),
            when(outcome == WRITTEN, lineage_json()).alias("record_json"),
        )
        .unionByName(
            enriched.filter(is_rejected).select(
                *_REQUEST_KEYS, col("refusal").alias("outcome")
            ),
            True,
        )
    )
    store.put(results.filter(outcome == WRITTEN), free_in=version)
    return results.withColumn("record_sha256", sha256("record_json")).drop(
        "record_json"
    )


def requested_lineage_evidence(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Process lineage evidence requests, defaulting to the training data of every tracked model."""
    return process_lineage_requests(
        lineage.warehouse_with_manifests(spark, data_dir, warehouse_dir),
        (
            read_input(spark, data_dir, "experiment_runs")
            if requests is None
            else requests
        ),
        read_input(spark, data_dir, "run_payloads"),
        lineage.LineageSources.read(spark, data_dir),
    )
