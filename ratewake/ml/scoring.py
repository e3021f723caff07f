"""Backtest the classifier and score all events with the final model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from ratewake.ml.ensembles import BOOSTED_TREES, ModelStore, Setting, fit_ensembles
from ratewake.ml.folds import (
    FINAL_FOLD,
    TEST_FOLDS,
    fold_size,
    read_walk_forward,
    with_model_inputs,
)
from ratewake.operators.frames import union_all
from ratewake.operators.quality import GATE_COLUMN
from ratewake.plans.gold import read_gated_features
from ratewake.session import materialize_and_measure
from ratewake.sources.warehouse import Warehouse

BACKTEST_SETTING = Setting(BOOSTED_TREES, n_estimators=50, max_depth=3)
FINAL_SETTING = Setting(BOOSTED_TREES, n_estimators=100, max_depth=3)


def _empty_predictions(df: DataFrame) -> DataFrame:
    return df.filter(lit(False)).withColumns(
        {"probability": lit(0.0), "prediction": lit(0)}
    )


def backtest(df: DataFrame, setting: Setting = BACKTEST_SETTING) -> DataFrame:
    """Score each walk-forward test row with a model trained only on the rows before its fold."""
    if df.isEmpty():
        scored_df = _empty_predictions(df)
    else:
        models = fit_ensembles(df, [setting], TEST_FOLDS)
        scored_df = union_all(
            models[fold, setting].score(df.filter(col("test_fold") == fold))
            for fold in TEST_FOLDS
        )
    return scored_df.select(
        "instrument_id", "event_date", "test_fold", "label", "probability", "prediction"
    )


def fit_and_score(
    features_df: DataFrame,
    store: ModelStore,
    model_id: str,
    setting: Setting = FINAL_SETTING,
) -> DataFrame:
    """Fit on the Gold rows that passed the quality gate, save the model, then reload it and score all rows."""
    df, stats = materialize_and_measure(
        with_model_inputs(features_df), training=count_if(GATE_COLUMN)
    )
    if fold_size(stats["training"]):
        # The final model has no holdout set, so the rows do not need to be sorted first.
        train_df = df.filter(GATE_COLUMN).withColumn("test_fold", lit(None).cast("int"))
        store.save(
            {
                model_id: fit_ensembles(train_df, [setting], [FINAL_FOLD])[
                    FINAL_FOLD, setting
                ]
            }
        )
        scored_df = store.load(model_id).score(df)
    else:
        scored_df = _empty_predictions(df)
    return scored_df.select(
        "instrument_id",
        "event_date",
        col(GATE_COLUMN).alias("in_training"),
        "probability",
        "prediction",
    )


def walk_forward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's price direction with a model trained only on earlier rows."""
    return backtest(read_walk_forward(spark, data_dir).rows)


def final_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final classifier on published Gold data, save it, reload it and score every event."""
    return fit_and_score(
        read_gated_features(spark, data_dir),
        ModelStore(Warehouse.scratch(spark)),
        "final",
    )
