"""Input table schemas and reader. Each table is a ``<table>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from ratewake.datasets import (
    BOOLEAN,
    BRONZE_BARS,
    BRONZE_RATES,
    DOUBLE,
    INSTANT,
    INT,
    LONG,
    TEXT,
    columns,
)

_TEXT_ARRAY = ArrayType(TEXT)
_SERVICE_CHECKS_TYPE = ArrayType(columns(service_name=TEXT, status=TEXT, detail=TEXT))

INPUT_SCHEMAS = {
    "instruments": columns(instrument_id=LONG, symbol=TEXT, kind=TEXT, feed_id=LONG),
    "bar_files": columns(
        file_id=LONG,
        instrument_id=LONG,
        received_at=INSTANT,
        forced=BOOLEAN,
        csv_text=TEXT,
    ),
    "rate_payloads": columns(
        payload_id=LONG,
        feed_id=LONG,
        rate_type=TEXT,
        received_at=INSTANT,
        forced=BOOLEAN,
        payload=TEXT,
    ),
    "bronze_bars": BRONZE_BARS.schema,
    "bronze_rates": BRONZE_RATES.schema,
    "dataset_contracts": columns(
        file_name=TEXT,
        dataset_id=TEXT,
        owner_team=TEXT,
        business_purpose=TEXT,
        refresh_sla=TEXT,
        quality_class=TEXT,
        retention=TEXT,
        classification=TEXT,
        source_of_truth=TEXT,
        access_policy_hint=TEXT,
        layer=TEXT,
        asset_key=TEXT,
        consumers=_TEXT_ARRAY,
        approved_consumer_class=_TEXT_ARRAY,
        upstream_dataset_ids=_TEXT_ARRAY,
        physical_location=columns(catalog_name=TEXT, schema_name=TEXT, table_name=TEXT),
        quality_rules=columns(
            required_columns=_TEXT_ARRAY,
            non_null_columns=_TEXT_ARRAY,
            min_row_count=INT,
            date_column=TEXT,
            max_gap_days=INT,
            forbid_future_dates=BOOLEAN,
        ),
        ai_governance=columns(
            ai_use_allowed=BOOLEAN,
            risk_tier=TEXT,
            intended_uses=_TEXT_ARRAY,
            prohibited_uses=_TEXT_ARRAY,
            human_oversight_required=BOOLEAN,
            model_lineage_required=BOOLEAN,
        ),
        extra_keys=_TEXT_ARRAY,
    ),
    "catalog_entries": columns(
        table_fqn=TEXT,
        owners=ArrayType(columns(owner_name=TEXT, display_name=TEXT)),
        tags=_TEXT_ARRAY,
        description=TEXT,
    ),
    "table_snapshots": columns(
        table_id=TEXT,
        snapshot_id=TEXT,
        parent_id=TEXT,
        committed_at=INSTANT,
        write_mode=TEXT,
        total_records=LONG,
        metadata_location=TEXT,
        table_columns=ArrayType(
            columns(column_name=TEXT, data_type=TEXT, is_required=BOOLEAN)
        ),
    ),
    "run_payloads": columns(
        run_id=TEXT,
        product_id=TEXT,
        environment=TEXT,
        runtime_version=TEXT,
        fetched_at=INSTANT,
        payload=TEXT,
    ),
    "audit_manifests": columns(manifest_path=TEXT, written_at=INSTANT, manifest=TEXT),
    "evidence_manifests": columns(
        manifest_path=TEXT, kind=TEXT, written_at=INSTANT, manifest=TEXT
    ),
    "experiment_runs": columns(
        tracking_id=TEXT,
        started_at=INSTANT,
        model_type=TEXT,
        n_estimators=INT,
        max_depth=INT,
        accuracy=DOUBLE,
        precision_score=DOUBLE,
        recall=DOUBLE,
        f1=DOUBLE,
        run_id=TEXT,
        dataset_id=TEXT,
        consumer_class=TEXT,
        snapshot_id=TEXT,
        feature_version=TEXT,
        code_commit=TEXT,
        data_contract_hash=TEXT,
    ),
    "health_rounds": columns(
        round_id=LONG,
        product_id=TEXT,
        environment=TEXT,
        runtime_version=TEXT,
        checked_at=INSTANT,
        checks=_SERVICE_CHECKS_TYPE,
        promotion=columns(
            target_stage=TEXT,
            git_commit=TEXT,
            rollback_tag=TEXT,
            gates=ArrayType(columns(gate_id=TEXT, status=TEXT)),
        ),
    ),
    "rollback_drills": columns(
        drill_id=LONG,
        product_id=TEXT,
        environment=TEXT,
        runtime_version=TEXT,
        drilled_at=INSTANT,
        current_git_commit=TEXT,
        rollback_target_tag=TEXT,
        rollback_target_commit=TEXT,
        allow_unhealthy=BOOLEAN,
        checks=_SERVICE_CHECKS_TYPE,
        gates=ArrayType(columns(gate_id=TEXT, status=TEXT, detail=TEXT)),
    ),
    # Tick timestamps stored without a time zone are read as UTC.
    "events": columns(event_id=LONG, ts=INSTANT, event_type=TEXT, value=DOUBLE),
}


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))
