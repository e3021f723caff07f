import hashlib
import json
import math
from pathlib import Path

import pytest

from ratewake.governance import contracts
from ratewake.governance.dependencies import assign_build_waves, impact
from ratewake.sources.contract_files import read_contract_files
from ratewake.sources.files import Location
from tests.rows import NO_AI_USE_POLICY, contract, day, digest, table
from tests.support import collect_as_dict, collect_sorted_tuples


def registry(spark, *records):
    return table(spark, "dataset_contracts", list(records))


def test_builtin_contracts_are_valid(spark):
    assert (
        collect_sorted_tuples(
            contracts.validate_registry(contracts.builtin_contracts(spark)),
            "violations",
        )
        == [("",)] * 5
    )


def test_all_violations_are_reported_in_order(spark):
    cases = [
        (
            contract(
                "shop.fine", upstream_dataset_ids=None, extra_keys=None, owner_team=" "
            ),
            "",
        ),
        (contract("shop.newline\n"), "bad_id"),
        (contract(None), "bad_id"),
        (contract(None, file_name="second"), "bad_id"),
        (contract("shop.twice"), "duplicate_id"),
        (
            contract("shop.twice", file_name="again", layer="Gold"),
            "duplicate_id;bad_layer",
        ),
        (
            contract("shop.a", physical_location=None, extra_keys=[None]),
            "missing_field;unknown_field",
        ),
        (
            contract("shop.b", None, layer="bronze", consumers=[]),
            "missing_field;bad_list;bad_lineage",
        ),
        (
            contract("shop.c", layer="silver", consumers=["x", "x"]),
            "bad_list;bad_lineage",
        ),
        (
            contract("shop.d", quality_rules=None, ai_governance=None),
            "bad_quality_rules;bad_ai_governance",
        ),
        (contract("shop.e", quality_rules={"date_column": None}), "bad_quality_rules"),
        (contract("shop.f", quality_rules={"max_gap_days": 0}), "bad_quality_rules"),
    ]
    registry_df = registry(spark, *(record for record, _ in cases))
    actual = collect_as_dict(
        contracts.validate_registry(registry_df), "file_name", "violations"
    )
    assert actual == {record["file_name"]: violations for record, violations in cases}
    assert collect_sorted_tuples(
        contracts.valid_contracts(registry_df), "dataset_id"
    ) == [("shop.fine",)]


def test_incomplete_ai_governance_suppresses_other_findings(spark):
    registry_df = registry(
        spark,
        contract("shop.a", ai_governance={"risk_tier": "odd", "intended_uses": [None]}),
        contract("shop.b", ai_governance={"ai_use_allowed": False}),
        contract("shop.c", ai_governance=NO_AI_USE_POLICY),
    )
    assert collect_sorted_tuples(contracts.ai_findings(registry_df)) == [
        ("shop.a.yaml", "incomplete"),
        *(
            ("shop.b.yaml", f"{setting}_without_ai")
            for setting in ("lineage", "tier", "uses")
        ),
    ]


def test_digest_ignores_explicit_defaults_and_file_name(spark):
    explicit_defaults = contract(
        "shop.a", quality_rules={"non_null_columns": [], "forbid_future_dates": False}
    )
    unset_rules = {"non_null_columns": None, "forbid_future_dates": None}
    implicit_defaults = contract(
        "shop.a",
        file_name="other",
        upstream_dataset_ids=None,
        quality_rules=unset_rules,
    )
    digests_df = contracts.add_contract_digests(
        registry(spark, explicit_defaults, implicit_defaults, contract("shop.a"))
    )
    assert collect_sorted_tuples(
        digests_df.groupBy("contract_sha256").count(), "count"
    ) == [(1,), (2,)]


def test_contract_files_are_parsed_strictly_and_independently(spark, folder):
    yaml = pytest.importorskip("yaml")

    def make_content(dataset_id, **changes):
        return {
            key: value
            for key, value in contract(dataset_id, **changes).items()
            if key in contracts.CONTENT_FIELDS
        }

    files = {
        "a.yaml": yaml.safe_dump(make_content("shop.a")),
        "b.json": json.dumps(make_content("shop.b")),
        "c.yaml": yaml.safe_dump(
            make_content("shop.c", quality_rules={"colour": "red"})
        ),
        "d.yaml": yaml.safe_dump(
            make_content("shop.d", quality_rules={"max_gap_days": "five"})
        ),
        # Synthetic YAML, intentionally malformed.
        "e.yaml": "dataset_id: [unclosed",
        "empty.yml": "",
        "_hidden.yaml": yaml.safe_dump(make_content("shop.hidden", layer="tin")),
        ".object.json": json.dumps(make_content("shop.f") | {"owner_team": {"x": 1}}),
        "list.json": json.dumps(make_content("shop.g", retention=[])),
        "numbers.yaml": yaml.safe_dump(make_content("shop.h", consumers=[1, 2])),
        "date.yaml": yaml.safe_dump(make_content("shop.i", retention=day(0))),
        "huge.json": json.dumps(
            make_content("shop.j", quality_rules={"max_gap_days": 2**31})
        ),
        "notes.txt": "not a contract",
    }
    for file_name, text in files.items():
        Path(folder.uri, file_name).write_text(text)
    registry_df = read_contract_files(folder)
    expected = dict.fromkeys(files.keys() - {"notes.txt"}, "wrong_type") | {
        "a.yaml": "",
        "b.json": "",
    }
    expected |= {
        "c.yaml": "unknown_field",
        "e.yaml": "unreadable",
        "empty.yml": "unreadable",
    }
    expected["_hidden.yaml"] = "bad_layer"
    assert (
        collect_as_dict(
            contracts.validate_registry(registry_df), "file_name", "violations"
        )
        == expected
    )
    assert collect_sorted_tuples(
        contracts.valid_contracts(registry_df), "dataset_id"
    ) == [("shop.a",), ("shop.b",)]

    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.registry.link./files", Path(folder.uri).as_uri()
    )
    registry_df = read_contract_files(Location(spark, "viewfs://registry/files"))
    hidden_file_violations = dict.fromkeys(
        ["_hidden.yaml", ".object.json"], "unreadable"
    )
    assert (
        collect_as_dict(
            contracts.validate_registry(registry_df), "file_name", "violations"
        )
        == expected | hidden_file_violations
    )


def test_build_waves_and_impact_handle_cycles_and_missing_upstreams(spark):
    registry_df = registry(
        spark,
        contract("s.base"),
        contract("s.mid", "s.base", None, layer="silver", owner_team=""),
        contract("s.top", "s.base"),
        contract("s.top", "s.mid", owner_team="other"),
        contract("s.loop", "s.loop", "s.ghost"),
        contract("s.orphan", "s.ghost"),
        contract(None, "s.base"),
    )
    assert collect_sorted_tuples(assign_build_waves(registry_df)) == [
        ("s.base", "ok", 0),
        ("s.loop", "cycle", None),
        ("s.mid", "ok", 1),
        ("s.orphan", "missing_upstream", None),
        ("s.top", "ok", 2),
    ]
    impact_by_dataset = {
        row[0]: row[1:] for row in collect_sorted_tuples(impact(registry_df))
    }
    assert (
        impact_by_dataset["s.base"],
        impact_by_dataset["s.ghost"],
        impact_by_dataset["s.loop"],
    ) == ((2, 2, 1, 2, 1), (2, 2, 2, 1, 1), (0,) * 5)
