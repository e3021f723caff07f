"""Command-line interface: ``python -m ratewake <command>``.

Each command is a function. Its docstring becomes the help text, its keyword-only parameters become the options,
and it may return an exit code.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from ratewake.datasets import PRODUCT, TEXT, columns
from ratewake.governance import (
    contracts,
    handover,
    health,
    lineage,
    lineage_requests,
    model_evidence,
    policy,
    releases,
    snapshots,
    tampering,
)
from ratewake.governance.manifests import ManifestStore
from ratewake.ml.sweep import run_sweep
from ratewake.plans import maintenance
from ratewake.plans.daily_run import run_daily
from ratewake.plans.deliveries import BARS, RATES, SOURCES, Source
from ratewake.plans.freshness import run_freshness_check
from ratewake.plans.gates import contract_gates, write_verdicts
from ratewake.plans.incremental import (
    BAR_RULES,
    RATE_RULES,
    MergedSilver,
    refresh_incrementally,
)
from ratewake.plans.ingest import complete_last_load, ingest
from ratewake.plans.journal import finished_steps, new_run_id
from ratewake.plans.refresh import Refresh
from ratewake.session import (
    build_session,
    materialize_and_measure,
    create_small_dataframe,
)
from ratewake.sources.contract_files import read_contract_files
from ratewake.sources.files import Location
from ratewake.sources.inputs import read_input
from ratewake.sources.warehouse import Warehouse
from ratewake.streaming.ingest import ingest_stream
from ratewake.streaming.replay import catch_up

MAX_DISPLAY_ROWS = 50

COMMANDS: dict[str, Callable[..., int | None]] = {}

OPTIONS = {
    "warehouse": {"help": "the warehouse folder"},
    "landing": {"help": "the landing folder"},
    "data": {"help": "a folder of input tables, each named <table>.parquet"},
    "files": {"help": "a folder of YAML or JSON contract files"},
    "registry": {"help": "a Parquet table of contracts"},
    "namespace": {
        "help": "the part before the dot in the ids of the contracts that gate the tables"
    },
    "file": {"help": "the delivered file"},
    "output": {
        "help": "the folder to write to; for a result, all of its rows as Parquet"
    },
    "backup": {"help": "a new folder for the backup"},
    "today": {
        "type": date.fromisoformat,
        "help": "the reporting day; the current UTC day if left out",
    },
    "run_id": {"help": "an earlier run, to resume it or to give evidence on it"},
    "dataset_id": {"help": "the dataset to give evidence on"},
    "requests": {
        "help": "a Parquet table of run_id and dataset_id to give evidence on"
    },
    "snapshot_id": {"help": "a table version; the current one if left out"},
    "environment": {"help": "the environment that the evidence names"},
    "delivery_id": {
        "type": int,
        "help": "a number that no other delivery of this source has",
    },
    "instrument_id": {"type": int, "help": "the instrument that the prices belong to"},
    "feed_id": {"type": int, "help": "the publisher of the rates"},
    "rate_type": {"help": "the rate that the document holds, such as MRO"},
    "forced": {
        "action": "store_true",
        "help": "load it even if its series was loaded today",
    },
    "follow": {
        "action": "store_true",
        "help": "keep running instead of stopping once caught up",
    },
    "record_failing": {
        "action": "store_true",
        "help": "store manifests for failing health rounds too",
    },
    "statement": {
        "help": "Spark SQL over bronze_*, silver_*, merged_* and gold_features"
    },
    "job": {"help": "module and function, such as plans.study:event_impact_summary"},
}


def command[C: Callable[..., int | None]](function: C) -> C:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _open(spark: SparkSession, warehouse: str) -> Warehouse:
    return Warehouse(Location(spark, warehouse))


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    """Write ``df`` to ``output`` as Parquet, or show its first rows if no output is given."""
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _report_failures(
    results_df: DataFrame, is_failure: Column, failure_message: str, output: str | None
) -> int:
    """Write all results or show the failures, then print the failure count. Return exit code 1 if any failed."""
    results_df, metrics = materialize_and_measure(
        results_df, total=count("*"), failed=count_if(is_failure)
    )
    _write_or_show(
        (
            results_df
            if output
            else results_df.filter(is_failure).orderBy(results_df.columns[0])
        ),
        output,
    )
    print(f"{metrics['failed']} of {metrics['total']} {failure_message}")
    return int(metrics["failed"] > 0)


def _existing_silver_tables(warehouse: Warehouse) -> list[MergedSilver]:
    silver_tables = (
        MergedSilver.of(warehouse, rules) for rules in (BAR_RULES, RATE_RULES)
    )
    return [silver for silver in silver_tables if silver.table.latest()]


def _resolve_date(today: date | None) -> date:
    return today or datetime.now(UTC).date()


@command
def bootstrap(spark, *, warehouse, data=None):
    """Create any missing tables, starting from the Bronze history in --data if given."""
    target = _open(spark, warehouse)
    if data:
        target.adopt_history(data)
    target.bootstrap()
    _write_or_show(maintenance.describe_tables(target))


def _land_file(
    spark: SparkSession, source: Source, landing: str, file: str, **metadata
) -> None:
    delivery = {
        **metadata,
        "received_at": datetime.now(UTC),
        "content": Location(spark, file).read_text(),
    }
    schema = source.delivery_schema.add("content", "string")
    source.landing(Location(spark, landing)).land(
        create_small_dataframe(spark, [delivery], schema)
    )


@command
def land_bars(spark, *, landing, file, delivery_id, instrument_id, forced=False):
    """Add one price CSV file to the landing directory."""
    _land_file(
        spark,
        BARS,
        landing,
        file,
        delivery_id=delivery_id,
        instrument_id=instrument_id,
        forced=forced,
    )


@command
def land_rates(spark, *, landing, file, delivery_id, feed_id, rate_type, forced=False):
    """Add one SDMX-JSON rate document to the landing directory."""
    series_key = {"feed_id": feed_id, "rate_type": rate_type}
    _land_file(
        spark,
        RATES,
        landing,
        file,
        delivery_id=delivery_id,
        forced=forced,
        **series_key,
    )


@command
def land_archive(spark, *, landing, data):
    """Add all deliveries from the bar_files and rate_payloads tables to the landing directory."""
    for source in SOURCES:
        source.land_archive(data, Location(spark, landing))


@command
def load(spark, *, landing, warehouse):
    """Ingest newly landed files into Bronze."""
    for source in SOURCES:
        print(
            source.name,
            ingest(
                _open(spark, warehouse),
                source,
                source.landing(Location(spark, landing)),
            ),
        )


@command
def stream(spark, *, landing, warehouse, follow=False):
    """Ingest landed files as a stream, without the once-per-day load limit."""
    target = _open(spark, warehouse)
    for source in SOURCES:
        checkpoint = target.root / "checkpoints" / f"ingest_{source.name}"
        writer = ingest_stream(
            target, source, source.landing(Location(spark, landing)), checkpoint
        )
        if follow:
            writer.start()
        else:
            catch_up(writer)
    if follow:
        spark.streams.awaitAnyTermination()


def _create_run(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    data: str,
    today: date | None,
    run_id: str | None,
):
    instruments_df = read_input(spark, data, "instruments")
    run = Refresh(
        _open(spark, warehouse),
        Location(spark, landing),
        instruments_df,
        _resolve_date(today),
        run_id or new_run_id(),
    )
    print("run id:", run.run_id)
    return run


@command
def refresh(
    spark,
    *,
    landing,
    warehouse,
    data,
    today=None,
    run_id=None,
    registry=None,
    files=None,
    namespace=PRODUCT,
):
    """Run the pipeline through Gold for the instruments in --data. Contracts in --registry or --files gate writes."""
    run = _create_run(spark, landing, warehouse, data, today, run_id)
    if registry or files:
        contracts_df = (
            spark.read.parquet(registry)
            if registry
            else _load_registry(spark, None, files)
        )
        run = replace(run, gates=contract_gates(contracts_df, run.today, namespace))
    run.run()
    _write_or_show(
        finished_steps(run.warehouse)
        .filter(col("run_id") == run.run_id)
        .orderBy("started_at")
    )


@command
def daily_run(
    spark, *, landing, warehouse, data, today=None, run_id=None, environment="dev"
):
    """Run the pipeline and the model sweep, and write evidence for every output."""
    _write_or_show(
        run_daily(
            _create_run(spark, landing, warehouse, data, today, run_id), environment
        )
    )


@command
def merge(spark, *, warehouse, data, today=None):
    """Merge new Bronze rows into merged_bars and merged_rates, then publish Gold from them."""
    instruments_df = read_input(spark, data, "instruments")
    print(
        "gold_features",
        refresh_incrementally(
            _open(spark, warehouse), instruments_df, _resolve_date(today)
        ).snapshot_id,
    )


@command
def sweep(spark, *, warehouse, snapshot_id=None, run_id=None):
    """Evaluate the model grid on one Gold version."""
    target = _open(spark, warehouse)
    runs_df = run_sweep(
        target,
        target.gold_features.version(snapshot_id).snapshot_id,
        run_id or new_run_id(),
    )
    _write_or_show(
        runs_df.select("tracking_id", *model_evidence.METRICS).orderBy("tracking_id")
    )


@command
def sql(spark, *, warehouse, statement, output=None):
    """Run a SQL statement against the current version of each table."""
    target = _open(spark, warehouse)
    for silver in _existing_silver_tables(target):
        silver.read().createOrReplaceTempView(silver.table.name)
    _write_or_show(target.sql(statement), output)


@command
def versions(spark, *, warehouse, output=None):
    """List the versions of the warehouse's tables, newest first."""
    _write_or_show(
        snapshots.version_history(_open(spark, warehouse).version_log()).orderBy(
            "steps_back", "table_id"
        ),
        output,
    )


@command
def freshness(spark, *, warehouse, data, today=None):
    """Request a reload of every series that is missing or stale."""
    decisions_df = run_freshness_check(
        _open(spark, warehouse),
        read_input(spark, data, "instruments"),
        _resolve_date(today),
    )
    _write_or_show(decisions_df.groupBy("source", "decision").count())


@command
def compact(spark, *, warehouse):
    """Compact small files in Bronze, merged Silver, the audit store and the append-only logs."""
    target = _open(spark, warehouse)
    load_logs = [complete_last_load(target, source) for source in SOURCES]
    for table in (target.bronze_bars, target.bronze_rates):
        maintenance.compact(table)
    for silver in _existing_silver_tables(target):
        silver.compact()
    for table in (
        *load_logs,
        target.quarantine,
        ManifestStore(target),
        lineage.failure_log(target),
        write_verdicts(target),
    ):
        if table.latest():
            maintenance.consolidate_partitions(table)


@command
def restore_drill(spark, *, warehouse, backup, output):
    """Back up Bronze and restore it to --output. Fails if any row differs."""
    results_df = maintenance.run_restore_drill(
        _open(spark, warehouse), Location(spark, backup), _open(spark, output)
    )
    results_df, metrics = materialize_and_measure(
        results_df, failed=count_if(~col("passed"))
    )
    _write_or_show(results_df.orderBy("passed", "table_name", "ingestion_day"))
    return int(metrics["failed"] > 0)


def _load_registry(
    spark: SparkSession, data: str | None, files: str | None
) -> DataFrame:
    if files:
        return read_contract_files(Location(spark, files))
    return (
        read_input(spark, data, "dataset_contracts")
        if data
        else contracts.builtin_contracts(spark)
    )


@command
def validate_contracts(spark, *, data=None, files=None, output=None):
    """Validate a contract registry (the built-in one by default). Fails if it is empty or any contract is invalid."""
    registry = _load_registry(spark, data, files)
    exit_code = _report_failures(
        contracts.validate_registry(registry),
        ~col("is_valid"),
        "contracts are invalid",
        output,
    )
    return exit_code or int(registry.isEmpty())


@command
def export_policies(spark, *, output, data=None, files=None):
    """Export each valid contract's policy and the sealed catalog. Fails without making changes if none is valid."""
    registry = _load_registry(spark, data, files)
    output_dir = Location(spark, output)
    policy.export_hooks(contracts.valid_contracts(registry), output_dir)
    catalog_seal = policy.seal_catalog(registry, output_dir).first()
    print(catalog_seal.asDict() if catalog_seal else "no contract is valid")
    return int(catalog_seal is None)


@command
def lineage_evidence(spark, *, data, warehouse, output=None):
    """Write any missing lineage manifests."""
    _write_or_show(
        lineage.lineage_evidence_emit(spark, data, warehouse).select(
            "manifest_path", "record_sha256"
        ),
        output,
    )


@command
def request_evidence(
    spark, *, data, warehouse, run_id=None, dataset_id=None, requests=None, output=None
):
    """Produce lineage evidence for one run and dataset, or a table of --requests. Fails if any is unfulfilled."""
    if requests:
        requests_df = spark.read.parquet(requests)
    elif run_id and dataset_id:
        request = {"run_id": run_id, "dataset_id": dataset_id}
        requests_df = create_small_dataframe(
            spark, [request], columns(run_id=TEXT, dataset_id=TEXT)
        )
    else:
        raise SystemExit("give --requests, or both --run-id and --dataset-id")
    results_df = lineage_requests.requested_lineage_evidence(
        spark, data, warehouse, requests_df
    )
    _write_or_show(results_df, output)
    return int(
        not results_df.filter(
            ~col("outcome").isin(*lineage_requests.ANSWERED)
        ).isEmpty()
    )


@command
def sweep_evidence(spark, *, data, warehouse, output=None):
    """Write a model card and a manifest for the best run of every governed sweep."""
    _write_or_show(
        model_evidence.model_evidence_emit(spark, data, warehouse).select(
            "manifest_path", "evidence_sha256"
        ),
        output,
    )


@command
def operational_evidence(spark, *, data, warehouse, record_failing=False, output=None):
    """Evaluate health check rounds against availability SLOs. Fails on any miss unless --record-failing is set."""
    results_df = health.operational_evidence(spark, data, warehouse, record_failing)
    exit_code = _report_failures(
        results_df, ~col("passed"), "health rounds miss an objective", output
    )
    return 0 if record_failing else exit_code


@command
def promotion_evidence(spark, *, data, warehouse, output=None):
    """Evaluate promotion requests. Fails if any is not approved."""
    results_df = health.promotion_evidence(spark, data, warehouse)
    return _report_failures(
        results_df, col("verdict") != "approved", "promotions are not approved", output
    )


@command
def rollback_evidence(spark, *, data, warehouse, output=None):
    """Evaluate rollback drills. Fails if any drill produces no manifest."""
    results_df = releases.rollback_drill_evidence(spark, data, warehouse)
    return _report_failures(
        results_df, col("record_sha256").isNull(), "drills got no manifest", output
    )


@command
def release_gate(spark, *, data, warehouse, output=None):
    """Check promotion requests for release readiness. Fails if any is blocked."""
    results_df = releases.release_readiness_gate(spark, data, warehouse)
    return _report_failures(
        results_df, ~col("releasable"), "releases are held back", output
    )


@command
def tamper_report(spark, *, data, output):
    """Verify the evidence_manifests table and write a report of invalid manifests. Fails if any are found."""
    results_df = tampering.evidence_tamper_report(spark, data, output)
    return _report_failures(
        results_df, col("verdict") != "ok", "manifests do not verify", None
    )


@command
def verify_store(spark, *, warehouse, output=None):
    """Verify every manifest in the warehouse's audit store. Fails if any is invalid."""
    results_df = handover.verify_store(ManifestStore(_open(spark, warehouse)).read())
    return _report_failures(
        results_df, col("verdict") != "ok", "manifests do not verify", output
    )


@command
def report(spark, *, job, data, output=None):
    """Run any job that takes a data directory; show its first rows, or write the full result as Parquet."""
    _write_or_show(pkgutil.resolve_name(f"{__package__}.{job}")(spark, data), output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratewake")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for param in inspect.signature(function).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else {"default": param.default}
                )
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}", **OPTIONS[param.name], **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return COMMANDS[options.pop("command")](spark or build_session(), **options) or 0
