"""Exact ROC curve and AUC for rows with a ``final_status`` and a ``probability``.

Both require cumulative sums in score order, and the data may be heavily skewed toward one model.
Scores are therefore split at approximate quantiles into similarly sized buckets (``band``). Sums
are accumulated within each bucket in parallel, then across bucket subtotals. The splits only
affect load balancing, not the result.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fundcast.functions import metrics
from fundcast.operators.relational import get_last_per_key
from fundcast.session import get_shuffle_partitions
from fundcast.settings import THRESHOLD

_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 20_000


def compute_roc_points(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, TPR and FPR per group and distinct score.

    Rows at or above that score are predicted positive.
    """
    return _compute_cumulative_counts(scores, by).select(
        *by,
        F.col("probability").alias("threshold"),
        "tp",
        "fp",
        (F.col("all_successful") - F.col("tp")).alias("fn"),
        (F.col("all_failed") - F.col("fp")).alias("tn"),
        F.try_divide("tp", "all_successful").alias("tpr"),
        F.try_divide("fp", "all_failed").alias("fpr"),
    )


def find_best_threshold(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the ``threshold`` that maximizes the weighted ``f1`` per group.

    Rows strictly above the threshold are predicted positive. The candidates are every distinct
    score (the highest predicts no positives) and one value below the minimum: 0, or the minimum
    minus 1 if the minimum is not positive. F1 is compared at 12 decimal places, and ties go to the
    higher threshold.
    """
    score = F.col("probability")
    tp = F.col("tp")
    fp = F.col("fp")
    positives = F.col("all_successful")
    negatives = F.col("all_failed")
    at_score = score, tp - F.col("n_successful"), fp - F.col("n_failed")
    below_min = F.when(
        tp + fp == positives + negatives, F.when(score > 0, 0.0).otherwise(score - 1)
    )
    stack_expr = F.stack(F.lit(2), *at_score, below_min, tp, fp).alias(
        "threshold", "tp", "fp"
    )
    candidates = (
        _compute_cumulative_counts(scores, by)
        .select(*by, positives, negatives, stack_expr)
        .dropna(subset="threshold")
        .withColumns({"fn": positives - tp, "tn": negatives - fp})
        .select(
            *by,
            "threshold",
            *metrics.CONFUSION_CELLS,
            metrics.weighted_f1().alias("f1"),
        )
    )
    rounded_df = candidates.withColumn("merit", F.round("f1", 12))
    return get_last_per_key(rounded_df, by, ["merit", "threshold"]).drop("merit")


def compute_classification_metrics(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute class counts, mean probability, confusion counts, ``f1`` and exact ``auc`` per group.

    ``auc`` is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting half; it is null unless both classes are present. Pair counts are multiplied as
    doubles because they can overflow a 64-bit integer.
    """
    n_successful = F.col("n_successful")
    n_failed = F.col("n_failed")
    n_rows = F.col("n_rows")
    prediction = metrics.predicted_outcome(F.col("probability"), threshold)
    bucket_window = Window.partitionBy(*by, "band").orderBy("probability")
    score_counts = _count_outcomes_by_score(scores, by).withColumns(
        {
            "pairs_won": n_successful
            * (_exclusive_running_sum("n_failed", bucket_window) + n_failed / 2),
            "probability_sum": F.col("probability") * (n_successful + n_failed),
            "fp": n_failed * prediction,
            "tp": n_successful * prediction,
        }
    )
    sum_columns = (
        "n_successful",
        "n_failed",
        "pairs_won",
        "probability_sum",
        "fp",
        "tp",
    )
    sum_exprs = [metrics.total(F.col(name)).alias(name) for name in sum_columns]

    failed_in_lower_buckets = _exclusive_running_sum(
        "n_failed", Window.partitionBy(*by).orderBy("band")
    )
    concordant_across_buckets = n_successful.cast("double") * failed_in_lower_buckets
    group_totals = (
        score_counts.groupBy(*by, "band")
        .agg(*sum_exprs)
        .withColumn("pairs_won", F.col("pairs_won") + concordant_across_buckets)
        .groupBy(*by)
        .agg(*sum_exprs)
    )
    return group_totals.withColumns(
        {
            "n_rows": n_successful + n_failed,
            "tn": n_failed - F.col("fp"),
            "fn": n_successful - F.col("tp"),
        }
    ).select(
        *by,
        n_rows,
        n_successful,
        n_failed,
        F.try_divide(n_successful, n_rows).alias("success_rate"),
        F.try_divide("probability_sum", n_rows).alias("mean_probability"),
        *metrics.CONFUSION_CELLS,
        metrics.weighted_f1().alias("f1"),
        F.try_divide("pairs_won", n_successful.cast("double") * n_failed).alias("auc"),
    )


def _compute_cumulative_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``tp`` and ``fp`` at or above each distinct score, plus class totals per group."""
    score_counts = _count_outcomes_by_score(scores, by)
    group_window = Window.partitionBy(*by)
    descending_window = group_window.orderBy(F.desc("band"))
    bucket_offsets = (
        score_counts.groupBy(*by, "band")
        .agg(
            F.sum("n_successful").alias("n_successful"),
            F.sum("n_failed").alias("n_failed"),
        )
        .select(
            F.struct(*by, "band").alias("cell"),
            _exclusive_running_sum("n_successful", descending_window).alias("tp_above"),
            _exclusive_running_sum("n_failed", descending_window).alias("fp_above"),
            F.sum("n_successful").over(group_window).alias("all_successful"),
            F.sum("n_failed").over(group_window).alias("all_failed"),
        )
    )
    bucket_window = Window.partitionBy("cell").orderBy(F.desc("probability"))
    tp = F.col("tp_above") + F.sum("n_successful").over(bucket_window)
    fp = F.col("fp_above") + F.sum("n_failed").over(bucket_window)
    return (
        score_counts.withColumn("cell", F.struct(*by, "band"))
        .join(bucket_offsets, "cell")
        .withColumns({"tp": tp, "fp": fp})
    )


def _exclusive_running_sum(name: str, window: WindowSpec) -> Column:
    running_sum = F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_sum - F.col(name)


def _count_outcomes_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count successes and failures per group and distinct score, and add its bucket as ``band``.

    Tied scores are aggregated into one row, so ties cannot skew a bucket.
    """
    n_buckets = min(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(scores), _MAX_BUCKETS
    )
    ranks = [i / n_buckets for i in range(1, n_buckets)]
    quantiles = scores.approxQuantile("probability", ranks, 0.5 / n_buckets) or [0.5]
    splits = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    counts = scores.groupBy(*by, "probability").agg(
        F.count_if(F.col("final_status") == 1).alias("n_successful"),
        F.count_if(F.col("final_status") == 0).alias("n_failed"),
    )
    return Bucketizer(
        splits=splits, inputCol="probability", outputCol="band"
    ).transform(counts)
