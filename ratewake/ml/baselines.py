"""Two rule-based baselines for benchmarking trained models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from ratewake.functions.numbers import total
from ratewake.ml.folds import TEST_FOLDS, by_fold, read_walk_forward
from ratewake.ml.metrics import mean_scores


def score_baselines(df: DataFrame) -> DataFrame:
    """Return per-fold metrics for both baselines, with the mean across folds reported as fold 0.

    ``direction`` predicts a rise if and only if the event is a rate cut; ``majority`` predicts the training majority class.
    """
    is_test = col("is_test")
    is_up = col("label") == 1
    is_cut = col("is_rate_cut") == 1

    def count_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    def build_predictor(name: str, positives: Column, true_positives: Column) -> Column:
        return struct(
            lit(name).alias("predictor"),
            positives.alias("predicted_positives"),
            true_positives.alias("true_positives"),
        )

    majority_label = (2 * count_where(~is_test & is_up) > count_where(~is_test)).cast(
        "long"
    )
    predictors = array(
        build_predictor(
            "direction",
            count_where(is_test & is_cut),
            count_where(is_test & is_cut & is_up),
        ),
        build_predictor(
            "majority",
            majority_label * count_where(is_test),
            majority_label * count_where(is_test & is_up),
        ),
    )
    counts_df = (
        by_fold(df.groupBy("test_fold", "is_rate_cut", "label").count(), TEST_FOLDS)
        .groupBy("fold")
        .agg(
            count_where(~is_test).alias("train_rows"),
            count_where(is_test).alias("test_rows"),
            count_where(is_test & is_up).alias("actual_positives"),
            predictors.alias("predictors"),
        )
        .select("*", inline("predictors"))
    )
    fold_sizes = [
        when(col("fold") > 0, F.max(name)).alias(name)
        for name in ("train_rows", "test_rows")
    ]
    return (
        counts_df.withColumn("fold", explode(array("fold", lit(0))))
        .groupBy("predictor", "fold")
        .agg(*fold_sizes, *mean_scores())
    )


def baseline_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both baselines on the walk-forward folds."""
    return score_baselines(read_walk_forward(spark, data_dir).rows)
