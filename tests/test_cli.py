import json

import pytest

from ratewake import cli
from ratewake.governance.contracts import CONTENT_FIELDS
from tests import rows
from tests.rows import contract, table, weekday


@pytest.fixture
def ratewake(spark):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.main([command, *flags], spark)

    return run_command


@pytest.mark.parametrize(
    ("registry", "status"),
    [([contract("shop.a")], 0), ([contract("shop.a"), contract("Shop")], 1), ([], 1)],
    ids=["valid", "invalid", "empty"],
)
def test_validate_contracts_exits_nonzero_for_invalid_or_empty_registry(
    spark, ratewake, tmp_path, registry, status
):
    table(spark, "dataset_contracts", registry).write.parquet(
        f"{tmp_path}/dataset_contracts.parquet"
    )
    assert ratewake("validate-contracts", data=tmp_path) == status


@pytest.mark.parametrize("status", [0, 1])
def test_gate_commands_report_result_in_exit_status(
    spark, ratewake, data_folder, tmp_path, status
):
    checks = (
        rows.PASSING_SERVICE_CHECKS
        + [{"service_name": "Dashboards", "status": "FAIL"}] * status
    )
    record = {"generated_at": "2024-11-01T00:00:00Z"}
    # In the failing case, both the evidence and audit manifests are intentionally tampered with.
    manifest_json = json.dumps(
        {
            "record": record | dict.fromkeys(["edited"] * status),
            "record_sha256": rows.digest(record),
        }
    )
    data_dir = data_folder(
        health_rounds=rows.health_rounds(
            spark, rows.make_promotion_request(checks=checks)
        ),
        rollback_drills=[rows.make_rollback_drill(1, checks=checks)],
        run_payloads=[
            rows.run("r", rows.asset("a", snapshot_id=f"s{status}"), hours=-2)
        ],
        dataset_contracts=[contract("shop.a")],
        catalog_entries=[
            {"table_fqn": "warehouse.lake.shop.a", "owners": [{"owner_name": "ops"}]}
        ],
        table_snapshots=[rows.make_snapshot("s0", None, -3)],
        audit_manifests=[
            rows.manifest("old", edits={"bucket": "other"} if status else None)
        ],
        evidence_manifests=[
            {
                "manifest_path": "operational/1.json",
                "kind": "operational",
                "manifest": manifest_json,
            }
        ],
    )
    warehouse = tmp_path / "warehouse"
    for command in (
        "operational-evidence",
        "promotion-evidence",
        "rollback-evidence",
        "release-gate",
    ):
        assert ratewake(command, data=data_dir, warehouse=warehouse) == status, command
    assert (
        ratewake(
            "request-evidence",
            data=data_dir,
            warehouse=warehouse,
            run_id="r",
            dataset_id="shop.a",
        )
        == status
    )
    assert (
        ratewake("tamper-report", data=data_dir, output=tmp_path / "report") == status
    )
    assert ratewake("verify-store", warehouse=warehouse) == status


def test_invalid_registry_writes_all_validation_results_and_preserves_existing_export(
    spark, ratewake, data_folder, tmp_path
):
    invalid_dir = data_folder(
        dataset_contracts=[contract(f"Shop{i}") for i in range(60)]
    )
    output_dir = tmp_path / "policies"
    assert (
        ratewake("validate-contracts", data=invalid_dir, output=tmp_path / "verdicts")
        == 1
    )
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == 60
    assert ratewake("export-policies", output=output_dir) == 0
    exported_paths = set(output_dir.rglob("*"))
    assert (
        ratewake("export-policies", data=invalid_dir, output=output_dir) == 1
        and set(output_dir.rglob("*")) == exported_paths
    )


def test_report_command_writes_job_output(spark, ratewake, tiny_dir, tmp_path):
    assert (
        ratewake(
            "report",
            job="plans.audits:bronze_coverage",
            data=tiny_dir,
            output=tmp_path / "report",
        )
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/report").isEmpty()
