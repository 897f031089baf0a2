"""Classification metrics over ``final_status`` and ``probability`` that require no sorting.

All are built from counts and sums, so only a few partial aggregates per group and task are
shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.functions import metrics
from fundcast.operators.relational import count_rows
from fundcast.settings import OUTCOMES, THRESHOLD


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a known outcome and a probability in [0, 1]."""
    return scores.filter(
        F.col("final_status").isin(*OUTCOMES)
        & metrics.is_probability(F.col("probability"))
    )


def with_prediction(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``prediction``: 1 if the probability exceeds the threshold, otherwise 0."""
    prediction = metrics.predicted_outcome(F.col("probability"), threshold)
    return scores.withColumn("prediction", prediction)


def compute_confusion_matrix(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``n_rows`` per group, label and prediction. Empty cells are omitted."""
    return count_rows(
        with_prediction(scores, threshold), *by, "final_status", "prediction"
    )


def confusion_summary(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``n_rows``, ``tn``, ``fp``, ``fn``, ``tp`` and the class-weighted ``f1`` per group."""
    counts = metrics.confusion_counts(F.col("final_status"), F.col("prediction"))
    return (
        with_prediction(scores, threshold)
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), *counts)
        .withColumn("f1", metrics.weighted_f1())
    )


def compute_class_metrics(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute precision, recall and F1 for each class present in a group, plus the weighted F1."""
    tn, fp, fn, tp = (F.col(cell) for cell in metrics.CONFUSION_CELLS)
    n_actual = F.col("n_actual")
    n_predicted = F.col("n_predicted")
    n_correct = F.col("n_hits")
    class_counts = F.stack(
        F.lit(2), F.lit(0), tn + fp, tn + fn, tn, F.lit(1), fn + tp, fp + tp, tp
    )
    class_columns = ["final_status", "n_actual", "n_predicted", "n_hits"]
    return (
        confusion_summary(scores, by, threshold)
        .select(*by, "f1", class_counts.alias(*class_columns))
        .filter(n_actual > 0)
        .select(
            *by,
            *class_columns,
            metrics.ratio_or_zero(n_correct, n_predicted).alias("class_precision"),
            (n_correct / n_actual).alias("class_recall"),
            metrics.class_f1(n_correct, n_actual, n_predicted).alias("class_f1"),
            F.col("f1").alias("weighted_f1"),
        )
    )


def sweep_thresholds(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and ``f1`` per group for every ``threshold_pct`` from 1 to 99.

    Rows are pre-aggregated by probability rounded up to a whole percentage, so only these
    counts (at most 202 per group) are exploded across the thresholds.
    """
    probability = F.col("probability")
    rounded_pct = F.floor(probability * 100 + 0.5)
    ceiling_pct = rounded_pct + (probability > rounded_pct / 100).cast("int")
    prediction = metrics.predicted_outcome(F.col("ceiling_pct"), F.col("threshold_pct"))
    return (
        count_rows(scores, *by, "final_status", ceiling_pct.alias("ceiling_pct"))
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy(*by, "threshold_pct")
        .agg(
            *metrics.confusion_counts(
                F.col("final_status"), prediction, F.col("n_rows")
            )
        )
        .withColumn("f1", metrics.weighted_f1())
    )


def compute_calibration(
    scores: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed success rates per group and ``probability_bin``.

    Bins are equal-width and zero-indexed. ``brier`` is the Brier score: the mean squared
    difference between probability and label.
    """
    probability = F.col("probability")
    label = F.col("final_status")
    bin_index = F.least(F.floor(probability * n_bins), F.lit(n_bins - 1)).cast("int")
    return scores.groupBy(*by, bin_index.alias("probability_bin")).agg(
        F.count("*").alias("n_rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg(label).alias("success_rate"),
        F.avg((probability - label) ** 2).alias("brier"),
    )
