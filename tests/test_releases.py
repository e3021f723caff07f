"""Tests for rollback drills, release decisions and incidents. Commits and tags are synthetic."""

from ratewake.governance import releases
from ratewake.governance.handover import verify_store
from ratewake.governance.incidents import find_incidents
from ratewake.governance.manifests import ManifestStore
from ratewake.governance.runs import parse_runs
from tests.rows import (
    PASSING_SERVICE_CHECKS,
    asset,
    timestamp_at,
    digest,
    make_rollback_drill,
    health_rounds,
    make_promotion_request,
    run,
    table,
)
from tests.support import collect_as_dict, collect_sorted_tuples


def test_record_drills_assigns_verdicts_and_writes_manifests(spark, warehouse):
    non_passing_gates = [
        {"gate_id": "settings", "status": "skip", "detail": "é"},
        {"status": "fail"},
        None,
    ]
    cases = [
        ({}, ("", "ready")),
        (
            {"gates": non_passing_gates, "allow_unhealthy": True, "checks": None},
            ("settings", "unhealthy"),
        ),
        (
            {"gates": non_passing_gates * 2, "checks": [{"service_name": "A B"}]},
            ("runtime.a_b,settings", "blocked"),
        ),
        (
            {"rollback_target_tag": " ", "gates": non_passing_gates},
            ("settings", "bad_target"),
        ),
        ({"rollback_target_commit": "b" * 39, "product_id": None}, ("", "bad_target")),
        ({"current_git_commit": "a" * 40 + "\n"}, ("", "bad_request")),
        ({"environment": ""}, ("", "bad_request")),
        ({"checks": [{"status": "PASS"}]}, ("", "bad_request")),
    ]
    drills_df = table(
        spark,
        "rollback_drills",
        [make_rollback_drill(n, **overrides) for n, (overrides, _) in enumerate(cases)],
    )
    result_df = releases.record_drills(warehouse, drills_df)
    assert [row[1:3] for row in collect_sorted_tuples(result_df)] == [
        expected for _, expected in cases
    ]
    expected_record = {
        "schema_version": "v1",
        "generated_at": "2024-12-01T00:00:00Z",
        "product_id": "shop",
        "runtime_version": "1",
        "environment": "dev",
        "current_git_commit": "a" * 40,
        "rollback_target_tag": "v1",
        "rollback_target_commit": "b" * 40,
        "runtime_checks_passed": False,
        "gates": [{"gate_id": "settings", "status": "fail", "detail": "é"}],
        "rollback_commands": [
            "git checkout v1",
            "make down",
            "make up",
            "make verify",
            "make demo",
        ],
    }
    assert (
        list(collect_as_dict(result_df, "drill_id", "record_sha256").values())[1:]
        == [digest(expected_record)] + [None] * 6
    )
    assert (
        collect_sorted_tuples(
            verify_store(ManifestStore(warehouse).read()), "kind", "verdict"
        )
        == [("rollback", "ok")] * 2
    )
    assert (
        releases.drill_gate_results_table(warehouse)
        .read()
        .filter("drill_id = 2")
        .count()
        == 3
    )


def test_release_decision_uses_latest_finished_run_and_latest_drill_for_tag(spark):
    runs = [
        run("a", status="FAILURE", hours=0),
        run("b", asset("x", check_passed="true"), asset("y"), hours=0),
        run("running", status="STARTED", hours=1),
        run(
            "dirty",
            asset("x", check_passed="true"),
            asset("y", check_passed="false"),
            hours=3,
        ),
        run("garbled", hours=4) | {"payload": None},
        run("nobody's", asset("x"), hours=0) | {"product_id": None},
    ]
    drills = [
        make_rollback_drill(1, 1, checks=None),
        make_rollback_drill(2, 1),
        make_rollback_drill(3, 2, rollback_target_tag="V1"),
        make_rollback_drill(4, 5, checks=None),
    ]
    drills += [
        make_rollback_drill(5, product_id=None),
        make_rollback_drill(6, rollback_target_tag=" "),
    ]
    cases = [
        (make_promotion_request(), (None, None, "run;rollback")),
        (make_promotion_request(rollback_tag=" v1"), ("b", 2, "")),
        (make_promotion_request("staging"), ("b", 2, "")),
        (make_promotion_request(checks=PASSING_SERVICE_CHECKS[1:]), ("b", 2, "slo")),
        (
            make_promotion_request(rollback_tag=""),
            ("dirty", None, "promotion;quality;rollback"),
        ),
        (make_promotion_request(), ("garbled", 4, "run;rollback")),
        (make_promotion_request() | {"product_id": None}, (None, None, "run;rollback")),
    ]
    decisions_df = releases.evaluate_releases(
        health_rounds(spark, *(request for request, _ in cases), {}),
        parse_runs(table(spark, "run_payloads", runs)),
        table(spark, "rollback_drills", drills),
    )
    assert [row[2:] for row in collect_sorted_tuples(decisions_df)] == [
        (*expected, not expected[2]) for _, expected in cases
    ]


def test_incident_spans_first_failure_to_next_passing_check(spark):
    incomplete_checks = PASSING_SERVICE_CHECKS[1:]
    failing_checks = [
        *PASSING_SERVICE_CHECKS,
        {"service_name": "Object Store", "status": "TIMEOUT"},
    ]
    history = [
        {"checks": incomplete_checks, "checked_at": timestamp_at(0)},
        {"checks": failing_checks, "checked_at": timestamp_at(50)},
        {"checked_at": timestamp_at(50.0005)},
        {"checks": failing_checks, "checked_at": timestamp_at(50.0005)},
        {"checked_at": timestamp_at(1), "environment": "dev"},
        {
            "checks": incomplete_checks,
            "checked_at": timestamp_at(1),
            "product_id": None,
        },
        {"checked_at": timestamp_at(1), "product_id": None},
    ]
    incidents = collect_sorted_tuples(find_incidents(health_rounds(spark, *history)))
    assert {row[0] for row in incidents} == {"platform.object_store.availability"}
    assert [row[1:] for row in incidents] == [
        (0, "shop", None, timestamp_at(0), timestamp_at(50.0005), 2, 180_001),
        (3, "shop", None, timestamp_at(50.0005), None, 1, None),
        (5, None, None, timestamp_at(1), timestamp_at(1), 1, 0),
    ]
