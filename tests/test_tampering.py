"""Test integrity verification of stored manifests. The tampered and corrupted manifests are synthetic test data."""

import json
from ratewake.governance.handover import audit_store_verify
from ratewake.governance.tampering import evidence_tamper_report, verify_records
from tests.rows import digest, table

MODEL_PATH = "lineage/shop.a/2024-11-30/r1/model-evidence/t1.json"
RECORD = {
    "dataset_id": "shop.a",
    "generated_at": "2024-11-30T23:30:00.500000Z",
    "gates": [{"b": None, "a": "é😀"}, True],
    "ml_lineage": {"run_id": "r1"},
    "scores": {"accuracy": 0.525, "recall": 1.0},
    "tracking_id": "t1",
}


def make_evidence_json(payload_key="record", record_to_hash=RECORD, **edits) -> str:
    return json.dumps(
        {f"{payload_key}_sha256": digest(record_to_hash), payload_key: RECORD | edits},
        indent=2,
        ensure_ascii=False,
    )


def test_verify_records_returns_first_matching_verdict(spark):
    malformed_lineage_record = RECORD | {"ml_lineage": "r1"}
    cases = [
        (None, make_evidence_json(), "ok"),
        ("model", make_evidence_json("evidence"), "ok"),
        (
            "model",
            make_evidence_json("evidence", generated_at="2024-12-01T01:30:00.5+02:00"),
            "ok",
        ),
        (
            "promotion",
            make_evidence_json()
            .replace("0.525", "52.50e-2")
            .replace("1.0", "1")
            .replace("shop", "\\u0073hop"),
            "ok",
        ),
        (
            "promotion",
            make_evidence_json().replace('"recall"', '"recall": 0, "recall"'),
            "ok",
        ),
        ("model", make_evidence_json(), "unreadable"),
        (None, make_evidence_json("evidence"), "unreadable"),
        ("rollback", None, "unreadable"),
        ("rollback", make_evidence_json()[:-1], "unreadable"),
        ("rollback", make_evidence_json().replace("1.0", "NaN"), "unreadable"),
        ("rollback", json.dumps({"record": json.dumps(RECORD)}), "unreadable"),
        ("rollback", "[]", "unreadable"),
        (
            "operational",
            make_evidence_json(generated_at="2024-11-30T23:30:00"),
            "bad_record",
        ),
        ("operational", '{"record": {}}', "bad_record"),
        (
            "operational",
            make_evidence_json(gates=RECORD["gates"][::-1]),
            "digest_mismatch",
        ),
        (
            "operational",
            make_evidence_json().replace(digest(RECORD), digest(RECORD).upper()),
            "digest_mismatch",
        ),
        (
            "model",
            make_evidence_json(
                "evidence", RECORD | {"tracking_id": "t2"}, tracking_id="t2"
            ),
            "misplaced",
        ),
        (
            "model",
            make_evidence_json(
                "evidence", malformed_lineage_record, **malformed_lineage_record
            ),
            "misplaced",
        ),
    ]
    records = [
        {"manifest_path": MODEL_PATH, "kind": kind, "manifest": manifest_json}
        for kind, manifest_json, _ in cases
    ]
    results = verify_records(table(spark, "evidence_manifests", records)).collect()
    assert [row.verdict for row in results] == [verdict for *_, verdict in cases]
    assert {row.computed_sha256 for row in results if row.verdict == "ok"} == {
        digest(RECORD)
    }
    assert all(
        (row.computed_sha256 is None) == (row.verdict in ("unreadable", "bad_record"))
        for row in results
    )
