"""Builders for small input tables. All test data is synthetic."""

import hashlib
import json
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ratewake.datasets import BAR_VALUE_COLUMNS, GOLD_FEATURES
from ratewake.governance.health import SERVICES
from ratewake.governance.manifests import LINEAGE_FIELDS
from ratewake.session import create_small_dataframe
from ratewake.sources.inputs import INPUT_SCHEMAS

type Record = dict[str, Any]

MONDAY = date(2024, 1, 1)
CSV_HEADER = "date,open,high,low,close,volume"
PASSING_SERVICE_CHECKS = [{"service_name": name, "status": "PASS"} for name in SERVICES]
NO_AI_USE_POLICY = {
    "ai_use_allowed": False,
    "risk_tier": "not_applicable",
    "intended_uses": [],
    "model_lineage_required": False,
}


def table(spark: SparkSession, table_name: str, records: list[Record]) -> DataFrame:
    return create_small_dataframe(spark, records, INPUT_SCHEMAS[table_name])


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def weekday(offset: int) -> date:
    return day(offset // 5 * 7 + offset % 5)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-12-01 00:00 UTC."""
    return datetime(2024, 12, 1, tzinfo=UTC) + timedelta(hours=hours)


def _ingestion_metadata(on: date | None, load: int, series_id: int) -> Record:
    """Build ingestion metadata with ``load`` as the hour offset and one batch per load and series."""
    return {
        "ingested_at": timestamp_at(load),
        "batch_id": load * 1000 + series_id,
        "row_seq": on.toordinal() if on else 0,
    }


def bar(
    on: date | None,
    close: float | None,
    load: int = 0,
    instrument_id: int = 1,
    **changes: Any,
) -> Record:
    values = dict.fromkeys(BAR_VALUE_COLUMNS, 1.0) | {
        "instrument_id": instrument_id,
        "observation_date": on,
    }
    return (
        values
        | {"close_price": close}
        | _ingestion_metadata(on, load, instrument_id)
        | changes
    )


def rate(
    on: date | None,
    value: float | None,
    load: int = 0,
    feed_id: int = 7,
    **changes: Any,
) -> Record:
    values = {
        "feed_id": feed_id,
        "rate_type": "MRO",
        "observation_date": on,
        "rate_pct": value,
    }
    return values | _ingestion_metadata(on, load, feed_id) | changes


def make_price_csv(*dates: date | str, close: float = 10.0) -> str:
    return "\n".join(
        [
            CSV_HEADER,
            *(
                f"{observation_date},10,20,5,{close + index % 3},100"
                for index, observation_date in enumerate(dates)
            ),
        ]
    )


def make_rate_json(periods: list[Any], *series: Any) -> str:
    values = [
        {"id": str(period)} if isinstance(period, str | date) else period
        for period in periods
    ]
    return json.dumps(
        {
            "dataSets": [
                {
                    "series": {
                        f"s{9 - index}": {"observations": observations}
                        for index, observations in enumerate(series)
                    }
                }
            ],
            "structure": {"dimensions": {"observation": [{"values": values}]}},
        }
    )


def deliveries(spark: SparkSession, source, *records: Record | str | None) -> DataFrame:
    """Build hourly deliveries for one series, with IDs from 1. A string record is used as the content."""
    series_keys = {"instrument_id": 1, "feed_id": 7, "rate_type": "MRO"}
    overrides = (
        record if isinstance(record, dict) else {"content": record}
        for record in records
    )
    rows = [
        series_keys | {"delivery_id": i, "received_at": timestamp_at(i)} | override
        for i, override in enumerate(overrides, 1)
    ]
    return create_small_dataframe(
        spark, rows, source.delivery_schema.add("content", "string")
    )


def contract(dataset_id: str | None, *upstream: str | None, **changes: Any) -> Record:
    """Build a valid contract that allows training. Dict values in ``changes`` are merged into their sections."""
    table_name = (dataset_id or "").partition(".")[2]
    record = GOLD_FEATURES.contract() | {
        "file_name": f"{dataset_id}.yaml",
        "dataset_id": dataset_id,
        "asset_key": f"shop/{table_name}",
        "layer": "gold" if upstream else "bronze",
        "upstream_dataset_ids": list(upstream),
        "physical_location": {
            "catalog_name": "main",
            "schema_name": "shop",
            "table_name": table_name,
        },
    }
    return record | {
        key: record[key] | value if isinstance(value, dict) else value
        for key, value in changes.items()
    }


def make_snapshot(
    snapshot_id: str,
    parent_id: str | None,
    hours: float,
    table_name: str = "a",
    **changes: Any,
) -> Record:
    return {
        "table_id": f"main.shop.{table_name}",
        "snapshot_id": snapshot_id,
        "parent_id": parent_id,
        "committed_at": timestamp_at(hours),
        "metadata_location": f"s3://lake/{table_name}/{snapshot_id}.json",
    } | changes


def asset(name: str, **metadata: Any) -> Record:
    entries = [{"label": label, "text": text} for label, text in metadata.items()]
    return {"assetKey": {"path": ["shop", name]}, "metadataEntries": entries}


def run(run_id: str, *assets: Record, hours: float = 10, **changes: Any) -> Record:
    """Build an orchestrator response for a successful one-minute run, fetched an hour after it started."""
    start_time = timestamp_at(hours).timestamp()
    response = {
        "__typename": "Run",
        "runId": run_id,
        "jobName": "daily",
        "status": "SUCCESS",
        "startTime": start_time,
    }
    response |= {
        "endTime": start_time + 60,
        "assetMaterializations": list(assets),
    } | changes
    deployment = {"product_id": "shop", "environment": "dev", "runtime_version": "1"}
    payload = json.dumps({"data": {"runOrError": response}})
    return deployment | {
        "run_id": run_id,
        "fetched_at": timestamp_at(hours + 1),
        "payload": payload,
    }


def make_experiment_run(
    tracking_id: str, accuracy: float | None, **changes: Any
) -> Record:
    return {
        "tracking_id": tracking_id,
        "started_at": timestamp_at(1),
        "accuracy": accuracy,
        "run_id": "r1",
        "dataset_id": "shop.a",
        "snapshot_id": "s1",
        "feature_version": "v1",
        "code_commit": "abc1234",
        "data_contract_hash": "0" * 64,
    } | changes


def digest(record: Record) -> str:
    return hashlib.sha256(
        json.dumps(record, sort_keys=True, separators=(",", ":")).encode()
    ).hexdigest()


def manifest(
    run_id, dataset_id="shop.a", folder_day="2024-12-01", edits=None, **fields
):
    """Build a stored manifest, applying ``edits`` after computing the digest to simulate tampering."""
    record = dict.fromkeys(LINEAGE_FIELDS, "é") | {
        "dataset_id": dataset_id,
        "run_id": run_id,
    }
    record |= {"evidence_timestamp": "2024-12-01T23:00:00Z"} | fields
    manifest_json = json.dumps(
        {"record_sha256": digest(record), "record": record | (edits or {})},
        indent=1,
        ensure_ascii=False,
    )
    return {
        "manifest_path": f"lineage/{dataset_id}/{folder_day}/{run_id}/manifest.json",
        "manifest": manifest_json,
    }


def health_rounds(spark: SparkSession, *records: Record) -> DataFrame:
    """Build passing hourly health check rounds for one product, with IDs from 0."""
    defaults = {"product_id": "shop", "checks": PASSING_SERVICE_CHECKS}
    rows = [
        defaults | {"round_id": i, "checked_at": timestamp_at(i)} | record
        for i, record in enumerate(records)
    ]
    return table(spark, "health_rounds", rows)


def make_promotion_request(
    environment: str | None = "dev",
    checks: list[Record] | None = PASSING_SERVICE_CHECKS,
    **changes: Any,
) -> Record:
    """Build the health check round fields for a valid promotion request."""
    promotion = {"git_commit": f" {'aB' * 20} ", "rollback_tag": "v1"} | changes
    return {"environment": environment, "checks": checks, "promotion": promotion}


def make_rollback_drill(drill_id: int, hours: float = 0, **changes: Any) -> Record:
    """Build a successful rollback drill targeting tag v1."""
    target = {
        "current_git_commit": f" {'A' * 40} ",
        "rollback_target_tag": "v1 ",
        "rollback_target_commit": "b" * 40,
    }
    deployment = {
        "product_id": "shop",
        "environment": "dev",
        "runtime_version": "1",
        "checks": PASSING_SERVICE_CHECKS,
    }
    return (
        {"drill_id": drill_id, "drilled_at": timestamp_at(hours)}
        | deployment
        | target
        | changes
    )
