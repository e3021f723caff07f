"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from ratewake.governance import manifests, runs
from ratewake.operators import frames
from ratewake.plans import deliveries, gold
from tests.rows import asset, contract, manifest, run, make_snapshot


@pytest.fixture
def plan(spark, tiny_dir, capsys, monkeypatch):
    """Yield a function that returns a job's physical plan, with broadcast joins disabled to simulate large tables."""

    def explain(job):
        job(spark, tiny_dir).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name in settings:
        spark.conf.unset(name)


def test_gold_prunes_unused_price_columns_and_deduplicates_before_shuffle(plan):
    plan_text = plan(gold.gold_features_by_rate_kind)
    assert "close_price" in plan_text and "open_price" not in plan_text
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan_text)) == 2


def test_features_events_and_quality_gates_share_one_shuffle_by_instrument(plan):
    assert plan(gold.bar_window_features).count("Exchange") == 2
    plan_above_bars_scan = plan(gold.read_gated_features).partition("bronze_bars")[0]
    assert plan_above_bars_scan.count("Exchange") == 2


@pytest.mark.parametrize(
    "job",
    [
        deliveries.rate_row_validation,
        runs.run_materializations,
        manifests.evidence_verify,
    ],
    ids=lambda job: job.__name__,
)
def test_json_is_parsed_once(plan, job):
    assert plan(job).count("parseJson") == 1


def test_observation_date_and_rate_are_each_cast_to_string_once(plan):
    paths = re.findall(
        r"variant_get\([^(),]+, (\S+), StringType", plan(deliveries.rate_row_validation)
    )
    assert sorted(paths) == ["$.id", "$[0]"]
