import random

import numpy as np
import pytest

from ratewake.datasets import GOLD_FEATURES
from ratewake.ml import trees
from ratewake.ml.per_instrument import evaluate_each_instrument, per_instrument_models
from ratewake.ml.scoring import final_model_scoring, walk_forward_predictions
from ratewake.session import create_small_dataframe
from tests.rows import contract, day, table
from tests.support import assert_same_rows, run_cross_check_query, collect_sorted_tuples


def events(count, instrument_id=1, rises=None):
    """Generate synthetic Gold rows. By default, low prices rise after a rate cut and high prices after a hike."""
    rng, records = random.Random(instrument_id), []
    for n in range(count):
        change_bps = rng.choice([-25.0, 25.0, 50.0])
        close = rng.choice([10, 200]) + rng.random()
        is_up = (change_bps < 0) == (close < 100) if rises is None else rises(n)
        features = [change_bps, rng.random(), change_bps > 0, change_bps < 0, close]
        outcome = [1.0 if is_up else -1.0, 0.0, rng.choice([None, rng.random()])]
        records.append(
            dict(
                zip(
                    GOLD_FEATURES.schema.names,
                    [instrument_id, day(n), *features, *outcome],
                )
            )
        )
    return records


def gold(spark, records):
    return create_small_dataframe(spark, records, GOLD_FEATURES.schema)


def test_root_split_maximizes_gain():
    rng = np.random.default_rng(1)
    ranks = rng.integers(0, 200, (300, 4))
    labels = rng.integers(0, 2, 300)

    def split_gain(split):
        right_mask = ranks[:, split[0]] > split[1]
        return sum(
            (labels[mask] - 0.5).sum() ** 2 / (mask.sum() / 4 + trees.L2_PENALTY)
            for mask in (right_mask, ~right_mask)
        )

    stump = next(trees.fit_boosted_trees(ranks, np.zeros(300, int), labels, 1))
    assert (stump.feature[0, 1], stump.threshold[0, 1]) == max(
        np.ndindex(4, 200), key=split_gain
    )


def test_per_instrument_trees_can_split_between_any_two_values(spark):
    records = [
        event | {"return_1d": 1.0 if event["pre_close"] > 200.95 else -1.0}
        for event in events(3_000)
    ]
    assert evaluate_each_instrument(gold(spark, records)).first().f1 > 0.9


def test_instrument_metrics_are_independent_of_other_instruments(spark):
    target_events = events(125)
    other_events = (
        events(20, 2, rises=lambda n: True)
        + events(11, 3, rises=lambda n: False)
        + events(5, 4)
    )
    metrics = collect_sorted_tuples(
        evaluate_each_instrument(
            gold(spark, target_events + other_events + events(40, 5) + events(40, 6))
        )
    )
    assert metrics[:1] == collect_sorted_tuples(
        evaluate_each_instrument(gold(spark, target_events))
    )
    assert metrics[0][:3] == (1, 125, 100) and metrics[0][4] > 0.7
    assert metrics[1:3] == [
        (2, 20, 15, 1.0, 1.0, 1.0, 1.0, 1.0),
        (3, 11, 5, 0.0, 1.0, 0.0, 0.0, 0.0),
    ]
    assert [row[0] for row in metrics] == [1, 2, 3, 5, 6]


def test_final_model_scores_every_input_event(spark, small_dir):
    expected = run_cross_check_query(small_dir, "build_gold_features").to_pandas()
    scored = (
        final_model_scoring(spark, small_dir)
        .toPandas()
        .merge(expected, on=["instrument_id", "event_date"])
    )
    assert len(scored) == len(expected) and scored.probability.between(0, 1).all()
    assert (scored.in_training == scored.gate_passed).all()
    training = scored[scored.in_training]
    is_up = training.return_1d > 0
    assert (training.prediction == is_up).mean() >= (
        training.is_rate_cut == is_up
    ).mean() - 0.01


def test_each_published_instrument_is_evaluated_separately(spark, small_dir):
    query = """
        SELECT instrument_id, count(*) AS row_count, count(*) // 6 * 5 AS test_rows,
               list_avg(list((return_1d > 0)::INT ORDER BY event_date DESC)[:count(*) // 6 * 5]) AS up_share
        FROM stated WHERE gate_passed GROUP BY 1
    """
    expected = run_cross_check_query(small_dir, "build_gold_features", query)
    assert_same_rows(
        per_instrument_models(spark, small_dir).select(*expected.column_names), expected
    )
