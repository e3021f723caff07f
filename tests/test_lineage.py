"""Tests for runs, lineage and manifests. The corrupted payloads and tampered manifests are synthetic."""

import json
from pathlib import Path
from urllib.parse import unquote
from ratewake.governance.audit_pack import audit_packs
from ratewake.governance.handover import export_verified_manifests, verify_store
from ratewake.governance.lineage_requests import requested_lineage_evidence
from ratewake.governance.manifests import ManifestStore, verify_manifests
from ratewake.governance.runs import extract_materializations, parse_runs
from ratewake.governance.service_levels import daily_service_levels
from tests.rows import (
    asset,
    timestamp_at,
    contract,
    digest,
    manifest,
    run,
    make_snapshot,
    table,
    make_experiment_run,
)
from tests.support import collect_as_dict, collect_sorted_tuples


def make_runs_df(spark, *records):
    return parse_runs(table(spark, "run_payloads", list(records)))


def test_parse_runs_assigns_first_matching_verdict(spark):
    valid_run = run("ok", asset("a"))
    cases = [
        valid_run,
        valid_run,
        run("unreadable.cut") | {"payload": valid_run["payload"][:-1]},
        run("unreadable.list") | {"payload": "[]"},
        run("errors") | {"payload": '{"errors":[null]}'},
        run("no_run.empty") | {"payload": '{"errors":[],"data":7}'},
        run("no_run.type", **{"__typename": "NotFound"}),
        run("wrong_run", runId="other"),
        run("not_success", status="success"),
        run("bad_assets.none"),
        run("bad_assets.number", asset("a"), {"assetKey": {"path": ["shop", 1]}}),
        run("bad_assets.null", None),
        run("no_start", asset("a"), startTime="1733000000"),
        run("no_start.year_10000", asset("a"), startTime=253402300800),
        run("ok.year_9999", asset("a"), startTime=253402300799),
        run("ok.repeated")
        | {
            "payload": '{"data":{"a":1,"a":2},'
            + run("ok.repeated", asset("a"))["payload"][1:]
        },
    ]
    expected = sorted(
        {(case["run_id"], case["run_id"].partition(".")[0]) for case in cases}
    )
    assert (
        collect_sorted_tuples(make_runs_df(spark, *cases), "run_id", "verdict")
        == expected
    )


def test_keeps_first_materialization_per_asset_and_last_non_null_text_per_label(spark):
    first_asset = asset(
        "a",
        snapshot_id="old",
        row_count="1" * 16,
        duration_ms="007",
        check_passed="True",
    )
    first_asset["metadataEntries"] += [
        {"label": "snapshot_id", "text": "new"},
        {"label": "snapshot_id", "text": None},
        None,
    ]
    steps_df = extract_materializations(
        make_runs_df(
            spark,
            run(
                "r", first_asset, asset("a", row_count="5"), asset("b", snapshot_id="")
            ),
        )
    )
    assert collect_sorted_tuples(
        steps_df,
        "asset_key",
        "step_no",
        "snapshot_id",
        "row_count",
        "duration_ms",
        "check_passed",
    ) == [
        ("shop/a", 1, "new", None, 7, None),
        ("shop/b", 3, None, None, None, None),
    ]


def test_service_levels_count_each_run_once(spark):
    assets = (
        asset("a", check_passed="true"),
        asset("b", check_passed="false"),
        asset("c"),
    )
    payloads = [
        run("early", status="FAILURE", hours=-5),
        run("good", *assets),
        run("backwards", status="CANCELED", endTime=0),
        run("running", status="STARTED"),
        run("late", status="FAILURE", hours=75, endTime=None),
    ]
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            daily_service_levels(make_runs_df(spark, *payloads))
        )
    ] == [
        (1, 0.0, None, 60.0, 60.0, None),
        (2, 0.5, 0.5, 60.0, 60.0, 0),
        (1, 0.0, None, None, None, 3),
    ]


def test_lineage_request_returns_manifest_or_first_rejection_reason(
    spark, data_folder, warehouse
):
    cases = {
        ("r", "shop.a"): "written",
        ("r", "shop.twin"): "written",
        ("old", "shop.a"): "exists",
        ("gone", "shop.unknown"): "no_contract",
        ("gone", "shop.a"): "no_run",
        ("failed", "shop.a"): "bad_run",
        ("old", "shop.b"): "not_materialized",
        ("r", "shop.b"): "no_catalog_entry",
    }
    valid_asset = asset("a", snapshot_id="s1")
    requests = [*cases, ("r", "shop.a"), (None, "shop.a"), ("r", None)]
    alias_contract = contract(
        "shop.twin", asset_key="shop/a", physical_location={"table_name": "a"}
    )
    folder = data_folder(
        experiment_runs=[
            make_experiment_run(str(n), None, run_id=run_id, dataset_id=dataset_id)
            for n, (run_id, dataset_id) in enumerate(requests)
        ],
        run_payloads=[
            run("r", valid_asset, asset("b")),
            run("old", valid_asset),
            run("unasked", valid_asset),
            run("failed"),
        ],
        dataset_contracts=[contract("shop.a"), contract("shop.b"), alias_contract],
        catalog_entries=[
            {"table_fqn": "warehouse.lake.shop.a", "owners": [{"owner_name": "ops"}]}
        ],
        table_snapshots=[make_snapshot("s1", None, 0)],
        audit_manifests=[manifest("old")],
    )
    result_df = requested_lineage_evidence(spark, folder, warehouse.root.uri)
    assert {
        row[:2]: row[2] for row in collect_sorted_tuples(result_df)
    } == cases and result_df.count() == len(cases)
    assert (
        collect_as_dict(result_df, "outcome", "manifest_path")["exists"]
        == manifest("old")["manifest_path"]
    )
    written_manifests = collect_sorted_tuples(
        ManifestStore(warehouse).read_written(), "manifest_path", "manifest"
    )
    expected_digests = [
        (path, digest(json.loads(text)["record"])) for path, text in written_manifests
    ]
    assert (
        collect_sorted_tuples(result_df.dropna(), "manifest_path", "record_sha256")
        == expected_digests
    )


def test_manifests_are_verified_regardless_of_json_formatting(spark):
    records = [
        manifest("ok.plain"),
        manifest("ok.repeated")
        | {
            "manifest": '{"record":1,"x":1,"x":2,'
            + manifest("ok.repeated")["manifest"][1:]
        },
        manifest("ok.no_version", snapshot_id=None),
        manifest(
            "ok.offset", edits={"evidence_timestamp": "2024-12-02T01:00:00.0+02:00"}
        ),
        manifest("unreadable.null") | {"manifest": None},
        manifest("unreadable.text") | {"manifest": '{"record": "{}"}'},
        manifest("bad_record.extra", note="x"),
        manifest("bad_record.number", snapshot_id=5),
        manifest("bad_record.empty", bucket=""),
        manifest("bad_record.path", object_path="a/../b"),
        manifest("bad_record.zone", evidence_timestamp="2024-12-01T23:00:00"),
        manifest("digest_mismatch", edits={"bucket": "other"}),
        manifest("misplaced", folder_day="2024-12-02"),
    ]
    actual = collect_as_dict(
        verify_manifests(table(spark, "audit_manifests", records)),
        "manifest_path",
        "verdict",
    )
    assert actual == {
        record["manifest_path"]: record["manifest_path"].split("/")[3].partition(".")[0]
        for record in records
    }


def test_audit_pack_uses_only_verified_manifests(spark):
    contracts = [contract("shop.a"), contract("shop.b")]
    contracts += [contract("shop.x", "shop.a", "shop.x"), contract("shop.y", "shop.b")]
    manifests = [
        manifest("r9", evidence_timestamp="2024-12-01T01:00:00Z"),
        manifest("r1"),
        manifest("r1", "shop.b", edits={"bucket": "other"}),
        manifest("r1", "shop.x"),
        manifest("r1", "shop.y"),
    ]
    packs_df = audit_packs(
        table(spark, "dataset_contracts", contracts),
        table(spark, "audit_manifests", manifests),
    )
    assert collect_sorted_tuples(
        packs_df, "gold_id", "depth", "manifest_count", "run_id", "pack_complete"
    ) == [
        ("shop.x", 0, 1, "r1", True),
        ("shop.x", 1, 2, "r1", True),
        ("shop.y", 0, 1, "r1", False),
        ("shop.y", 1, 0, None, False),
    ]


def test_export_escapes_run_ids_prevents_path_traversal_and_never_overwrites(
    spark, folder
):
    exportable = [
        manifest(run_id)
        for run_id in (
            "..",
            "_x",
            "scheduled__2024-12-01T06:00:00",
            "a+b *%2F",
            "é" * 200,
        )
    ]
    conflicting = manifest("taken")
    tampered = manifest("tampered", edits={"bucket": "other"})
    existing_path = Path(folder.uri, conflicting["manifest_path"])
    existing_path.parent.mkdir(parents=True)
    existing_path.write_text("earlier")
    result_df = export_verified_manifests(
        table(spark, "audit_manifests", [*exportable, conflicting, tampered]), folder
    )
    assert collect_sorted_tuples(result_df.groupBy("status").count()) == [
        ("conflict", 1),
        ("digest_mismatch", 1),
        ("exported", 5),
    ]
    files = {
        unquote(str(file.relative_to(folder.uri)).replace("+/", "")): file.read_text(
            "utf-8"
        )
        for file in Path(folder.uri).rglob("*.json")
    }
    assert files.pop(conflicting["manifest_path"]) == "earlier"
    assert files == {
        record["manifest_path"]: record["manifest"] for record in exportable
    }
