"""Per-instrument walk-forward evaluation, using only each instrument's own events.

An instrument has at most one event per day, so its history fits in one row. Many of these small models are
trained in one vectorized batch, which is much faster than training them individually and produces the same trees.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    sort_array,
    struct,
)

from ratewake.functions.numbers import finite_or_null
from ratewake.ml.folds import (
    FEATURES,
    FINAL_FOLD,
    TEST_FOLDS,
    first_test_row,
    with_model_inputs,
)
from ratewake.ml.metrics import TALLY_SCHEMA, mean_scores
from ratewake.ml.trees import fit_boosted_trees
from ratewake.operators.quality import GATE_COLUMN
from ratewake.plans.gold import read_gated_features

TREES, DEPTH = 50, 3

_INSTRUMENT_BATCH_SIZE = 32


def _rank_encode_fold(events: np.ndarray, fold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a fold's train and test sets, label last, with features ranked against the distinct training values.

    Missing values get rank 0, and each test value gets the rank of the nearest training value.
    """
    test_start = first_test_row(len(events), fold)
    test_end = first_test_row(len(events), fold + 1)

    def rank_encode(values: np.ndarray) -> np.ndarray:
        train_values = np.unique(values[:test_start][~np.isnan(values[:test_start])])
        return np.where(
            np.isnan(values),
            0,
            1 + np.searchsorted(train_values[:-1] / 2 + train_values[1:] / 2, values),
        )

    encoded = np.column_stack(
        [*map(rank_encode, events[:test_end, :-1].T), events[:test_end, -1].astype(int)]
    )
    return encoded[:test_start], encoded[test_start:]


def _stack_samples(
    datasets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate per-model datasets and return their feature ranks, model IDs and labels."""
    samples = np.concatenate(datasets)
    return (
        samples[:, :-1],
        np.repeat(np.arange(len(datasets)), [len(dataset) for dataset in datasets]),
        samples[:, -1],
    )


def _evaluate_folds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for group in batched(
            zip(batch.instrument_id, map(np.stack, batch.events)),
            _INSTRUMENT_BATCH_SIZE,
        ):
            train_sets, test_sets = zip(
                *(
                    _rank_encode_fold(events, fold)
                    for _, events in group
                    for fold in TEST_FOLDS
                )
            )
            trees = islice(fit_boosted_trees(*_stack_samples(train_sets), DEPTH), TREES)
            test_ranks, test_model_ids, actual = _stack_samples(test_sets)
            predicted = (
                sum(tree.predict(test_ranks, test_model_ids) for tree in trees) > 0
            )
            yield pd.DataFrame(
                {
                    "instrument_id": np.repeat(
                        [instrument_id for instrument_id, _ in group], len(TEST_FOLDS)
                    ),
                    "row_count": np.repeat(
                        [len(events) for _, events in group], len(TEST_FOLDS)
                    ),
                    "test_rows": np.bincount(test_model_ids),
                    "actual_positives": np.bincount(test_model_ids, actual).astype(int),
                    "predicted_positives": np.bincount(
                        test_model_ids, predicted
                    ).astype(int),
                    "true_positives": np.bincount(
                        test_model_ids, predicted * actual
                    ).astype(int),
                }
            )


def evaluate_each_instrument(gold_df: DataFrame) -> DataFrame:
    """Return mean fold metrics per instrument, excluding instruments with too few events for five folds."""
    values = array(
        *(finite_or_null(col(name).cast("double")) for name in (*FEATURES, "label"))
    )
    events = sort_array(collect_list(struct("event_date", values.alias("values"))))[
        "values"
    ]
    # Training is expensive relative to the data size, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(gold_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_model_inputs(gold_df)
        .repartition(num_partitions, "instrument_id")
        .groupBy("instrument_id")
        .agg(events.alias("events"))
        .where(array_size("events") >= FINAL_FOLD)
        .mapInPandas(
            _evaluate_folds, f"instrument_id long, row_count long, {TALLY_SCHEMA}"
        )
        .groupBy("instrument_id", "row_count")
        .agg(
            F.sum("test_rows").alias("test_rows"),
            (F.sum("actual_positives") / F.sum("test_rows")).alias("up_share"),
            *mean_scores(),
        )
    )


def per_instrument_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate one classifier per published instrument, trained on that instrument's events only."""
    return evaluate_each_instrument(
        read_gated_features(spark, data_dir).where(GATE_COLUMN)
    )
