"""Evaluate rollback drills and the final release readiness gate."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    forall,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    trim,
    when,
)

from ratewake.datasets import BOOLEAN, INT, LONG, TEXT, columns
from ratewake.functions.arrays import has_items, or_empty, join_sorted_names
from ratewake.functions.documents import json_object, sha256
from ratewake.functions.text import concat, empty_to_null, is_empty, matches
from ratewake.functions.verdicts import any_of, first_match, joined_matches
from ratewake.governance import health
from ratewake.governance.runs import extract_materializations, read_runs
from ratewake.operators.ordered import as_of
from ratewake.session import run_concurrently, materialize
from ratewake.sources.inputs import read_input
from ratewake.sources.tables import VersionedTable
from ratewake.sources.warehouse import Warehouse

# Commands an operator runs after checking out the known-good tag.
ROLLBACK_STEPS = ("make down", "make up", "make verify", "make demo")

DRILL_GATE_SCHEMA = columns(
    drill_id=LONG, gate_no=INT, gate_id=TEXT, status=TEXT, detail=TEXT
)
DECISION_SCHEMA = columns(
    round_id=LONG,
    product_id=TEXT,
    run_id=TEXT,
    drill_id=LONG,
    blockers=TEXT,
    releasable=BOOLEAN,
)

_COMMIT_COLUMNS = ("current_git_commit", "rollback_target_commit")


def _drill_gates() -> Column:
    """Combine a drill's service checks and extra gates into one array. Unlike in a promotion, a skipped gate fails."""

    def build_gate(gate_id: Column, entry: Column, pass_status: str) -> Column:
        status = when(entry["status"] == pass_status, "pass").otherwise("fail")
        return json_object(
            {"gate_id": gate_id, "status": status, "detail": entry["detail"]}
        )

    runtime_gates = transform(
        or_empty(col("checks")),
        lambda check: build_gate(health.runtime_gate_id(check), check, "PASS"),
    )
    extra_gates = transform(
        or_empty(col("gates")), lambda gate: build_gate(gate["gate_id"], gate, "pass")
    )
    return F.filter(
        F.concat(runtime_gates, extra_gates), lambda gate: gate["gate_id"].isNotNull()
    )


def evaluate_drills(drills: DataFrame) -> DataFrame:
    """Normalize each drill's tag, commits and gates, and add ``failing_gates`` and ``verdict``."""
    normalized_cols = {name: lower(trim(name)) for name in _COMMIT_COLUMNS} | {
        "rollback_target_tag": trim("rollback_target_tag")
    }
    is_current_invalid, is_target_invalid = (
        ~matches(col(name), health.COMMIT_SHA_PATTERN) for name in _COMMIT_COLUMNS
    )
    request_errors = [
        is_current_invalid,
        ~has_items(col("gates")),
        *(is_empty(col(name)) for name in health.DEPLOYMENT_COLUMNS),
    ]
    failing_gates = F.filter("gates", lambda gate: gate["status"] == "fail")["gate_id"]
    verdict_rules = {
        "bad_target": is_empty(col("rollback_target_tag")) | is_target_invalid,
        "bad_request": any_of(request_errors),
        "ready": ~has_items(failing_gates),
        "unhealthy": col("allow_unhealthy"),
    }
    return drills.withColumns(normalized_cols | {"gates": _drill_gates()}).withColumns(
        {
            "failing_gates": join_sorted_names(failing_gates),
            "verdict": first_match(verdict_rules, "blocked"),
        }
    )


def drill_gate_results_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of gate results for all drills, including those without a manifest."""
    return warehouse.operations("rollback_gates", DRILL_GATE_SCHEMA)


def record_drills(warehouse: Warehouse, drills: DataFrame) -> DataFrame:
    """Evaluate drills, write their gate results, and store manifests for ``ready`` and ``unhealthy`` drills."""
    checkout_command = concat("git checkout ", col("rollback_target_tag"))
    fields = {
        **{
            name: col(name)
            for name in (*_COMMIT_COLUMNS, "rollback_target_tag", "gates")
        },
        "runtime_checks_passed": col("verdict") == "ready",
        "rollback_commands": array(checkout_command, *map(lit, ROLLBACK_STEPS)),
    }
    record = when(
        col("verdict").isin("ready", "unhealthy"),
        health.deployment_record(fields, "drilled_at"),
    )
    evidence_cols = {
        "manifest_path": health.manifest_path("rollback", "drill_id", "drilled_at"),
        "record_json": record,
    }
    evaluated = materialize(
        evaluate_drills(drills).withColumns(evidence_cols).drop("checks")
    )
    gates = evaluated.select("drill_id", posexplode("gates").alias("gate_no", "gate"))
    drill_gate_results_table(warehouse).append_missing(
        gates.select("drill_id", "gate_no", "gate.*"), ["drill_id", "gate_no"]
    )
    health.store_manifests(warehouse, evaluated)
    return evaluated.select(
        "drill_id",
        "failing_gates",
        "verdict",
        sha256("record_json").alias("record_sha256"),
    )


def evaluate_releases(
    health_rounds: DataFrame, runs: DataFrame, drills: DataFrame
) -> DataFrame:
    """Return each promotion request's blockers, its product's latest finished run and its tag's latest drill.

    Requests are matched to runs and drills with as-of joins, bucketed by hour to avoid skew from a busy product.
    """
    has_product = col("product_id").isNotNull()
    passes_checks = coalesce(bool_and("check_passed"), lit(True))

    def drill_join_key(tag_col: str) -> Column:
        return struct("product_id", empty_to_null(col(tag_col)).alias("tag")).alias(
            "rehearsal"
        )

    is_available = forall(
        health.slo_results(), lambda result: result["status"] == "pass"
    )
    join_inputs = [
        health.evaluate_promotions(
            health_rounds.withColumn("is_available", is_available)
        ).select(
            "round_id",
            "product_id",
            "checked_at",
            "verdict",
            "is_available",
            drill_join_key("rollback_tag"),
        ),
        extract_materializations(
            runs.filter(has_product & ~col("status").eqNullSafe("STARTED")),
            keep_all_runs=True,
        )
        .groupBy(
            "run_id", "product_id", "fetched_at", col("verdict").alias("run_verdict")
        )
        .agg(passes_checks.alias("passes_checks")),
        evaluate_drills(drills)
        .filter(has_product & ~is_empty(col("rollback_target_tag")))
        .select(
            drill_join_key("rollback_target_tag"),
            "drilled_at",
            "drill_id",
            col("verdict").alias("drill_verdict"),
        ),
    ]
    requests, finished_runs, drill_results = run_concurrently(
        health_rounds.sparkSession, materialize, join_inputs
    )
    as_of_request = partial(as_of, asked_at="checked_at")
    run_cols = ["run_id", "run_verdict", "passes_checks"]
    drill_cols = ["drill_id", "drill_verdict"]
    joined = as_of_request(
        requests,
        finished_runs,
        key="product_id",
        valid_from="fetched_at",
        state=run_cols,
    )
    joined = as_of_request(
        materialize(joined),
        drill_results,
        key="rehearsal",
        valid_from="drilled_at",
        state=drill_cols,
    )
    blockers = {
        "promotion": col("verdict") != "approved",
        "slo": ~col("is_available"),
        "run": ~col("run_verdict").eqNullSafe("ok"),
        "quality": ~col("passes_checks"),
        "rollback": ~col("drill_verdict").eqNullSafe("ready"),
    }
    decisions = joined.withColumn("blockers", joined_matches(blockers)).withColumn(
        "releasable", col("blockers") == ""
    )
    return decisions.select(*DECISION_SCHEMA.names)


def release_decisions(warehouse: Warehouse) -> VersionedTable:
    """Return the table holding the latest decision per request. Earlier decisions remain in previous table versions."""
    return warehouse.operations("release_decisions", DECISION_SCHEMA)


def read_drills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rollback drills in ``data_dir``, deduplicated by ``drill_id``."""
    return read_input(spark, data_dir, "rollback_drills").dropDuplicates(["drill_id"])


def rollback_drill_evidence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate each rollback drill against its known-good tag and compute a digest for each recorded drill."""
    return record_drills(
        Warehouse.given_or_scratch(spark, warehouse_dir), read_drills(spark, data_dir)
    )


def release_readiness_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Determine which promotion requests can be released and return the stored decisions."""
    table = release_decisions(Warehouse.given_or_scratch(spark, warehouse_dir))
    inputs = (
        read(spark, data_dir)
        for read in (health.read_health_rounds, read_runs, read_drills)
    )
    return table.read(table.overwrite(evaluate_releases(*inputs)).snapshot_id)
