"""Tests for evaluation metrics against reference implementations and Spark ML evaluators."""

import math
import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.operators import evaluation, roc
from fundcast.operators.drift import compute_feature_drift
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.samples import learnable, prepared, score, table


def generate_scores() -> list[tuple[int, float]]:
    """Generate (outcome, probability) pairs: a third at the threshold, some at whole percentages."""
    rng = random.Random(3)
    probabilities = [0.3] * 200 + [pct / 100 for pct in range(101)]
    probabilities += [rng.random() for _ in range(300)]
    return [
        (int(rng.random() < probability), probability) for probability in probabilities
    ]


LABELED_SCORES = generate_scores()


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        score(n, probability, outcome)
        for n, (outcome, probability) in enumerate(LABELED_SCORES)
    ]
    return table(spark, schemas.SCORES, rows)


@pytest.mark.parametrize("n_partitions", ["1", "64"])
def test_roc_curve_and_auc_are_independent_of_partition_count(
    scores, configure, n_partitions
):
    configure({"spark.sql.shuffle.partitions": n_partitions})

    def count_at_or_above(threshold: float, label: int) -> int:
        return sum(outcome == label and p >= threshold for outcome, p in LABELED_SCORES)

    curve = [
        (p, count_at_or_above(p, 1), count_at_or_above(p, 0))
        for p in {p for _, p in LABELED_SCORES}
    ]
    assert_same_rows(
        roc.compute_roc_points(scores).select("threshold", "tp", "fp"), curve
    )
    assert roc.compute_classification_metrics(scores).first().auc == pytest.approx(
        by_hand.auc(LABELED_SCORES), abs=1e-12
    )


def test_auc_and_f1_match_spark_ml(scores):
    predictions = scores.selectExpr(
        "final_status", "double(probability > 0.3D) AS prediction"
    )
    f1_evaluator = MulticlassClassificationEvaluator(
        labelCol="final_status", metricName="f1"
    )
    auc_evaluator = BinaryClassificationEvaluator(
        labelCol="final_status", rawPredictionCol="probability", numBins=0
    )
    metrics = roc.compute_classification_metrics(scores).first()
    assert metrics.f1 == pytest.approx(f1_evaluator.evaluate(predictions), abs=1e-12)
    assert metrics.auc == pytest.approx(auc_evaluator.evaluate(scores), abs=1e-12)


def test_auc_is_half_for_constant_scores_and_null_for_single_class(scores):
    assert (
        roc.compute_classification_metrics(scores.withColumn("probability", F.lit(0.7)))
        .first()
        .auc
        == 0.5
    )
    assert (
        roc.compute_classification_metrics(scores.filter("final_status = 1"))
        .first()
        .auc
        is None
    )


def test_score_equal_to_threshold_is_predicted_negative(scores):
    assert_same_rows(
        evaluation.sweep_thresholds(scores).select("threshold_pct", "f1"),
        [
            (pct, by_hand.weighted_f1(LABELED_SCORES, pct / 100))
            for pct in range(1, 100)
        ],
    )


def test_best_threshold_maximizes_f1_and_matches_confusion_summary(scores):
    max_f1 = max(
        by_hand.weighted_f1(LABELED_SCORES, threshold)
        for _, threshold in LABELED_SCORES
    )
    best = roc.find_best_threshold(scores).first()
    assert best.f1 == pytest.approx(max_f1, abs=1e-12)
    assert (
        evaluation.confusion_summary(scores, threshold=best.threshold).first()[1:]
        == best[1:]
    )


def test_best_threshold_predicts_majority_class_for_constant_scores(spark):
    models = {1: (0.4, [0, 0, 1]), 2: (0.4, [0, 1, 1]), 3: (0.0, [1]), 4: (0.4, [0, 1])}
    rows = [
        score(1, probability, outcome, model_id=model_id)
        for model_id, (probability, outcomes) in models.items()
        for outcome in outcomes
    ]
    assert_same_rows(
        roc.find_best_threshold(table(spark, schemas.SCORES, rows), ["model_id"]),
        [
            (1, 0.4, 2, 0, 1, 0, 8 / 15),
            (2, 0.0, 0, 1, 0, 2, 8 / 15),
            (3, -1.0, 0, 0, 0, 1, 1.0),
            (4, 0.4, 1, 0, 1, 0, 1 / 3),
        ],
    )


def test_calibration_assigns_probability_one_to_last_bin(spark):
    df = table(
        spark, schemas.SCORES, [score(1, 1.0, 1), score(2, 0.9, 0), score(3, 0.0, 0)]
    )
    expected = [(0, 1, 0.0, 0.0, 0.0), (9, 2, 0.95, 0.5, 0.405)]
    assert_same_rows(evaluation.compute_calibration(df), expected)


def test_drift_is_reported_only_for_shifted_feature(spark):
    baseline = table(spark, schemas.PREPARED, learnable(300))
    drift = compute_feature_drift(
        baseline, baseline.withColumn("goal", F.col("goal") * 8)
    )
    psi_by_feature = {row.feature: row.stability_index for row in drift.collect()}
    assert psi_by_feature.pop("goal") > 1
    assert list(psi_by_feature.values()) == [0.0] * 5


def test_drift_detects_shift_from_most_frequent_value(spark):
    rows = [
        prepared(days_campaign=days)
        for days in [10.0, 45.0, 60.0, -1.0, *[30.0] * 6] * 10
    ]
    baseline = table(spark, schemas.PREPARED, rows)
    drift = compute_feature_drift(baseline, baseline.replace(30.0, 17.0)).filter(
        "feature = 'days_campaign'"
    )
    assert_same_rows(drift, [("days_campaign", 6, 0.6, 1.2 * math.log(0.601 / 0.001))])


def test_baseline_sample_shows_no_drift_despite_rare_categories(spark):
    rows = learnable(9000)
    for i in range(0, len(rows), 49):
        rows[i]["country2"] = f"junk {i}"
    baseline, sample = (
        table(spark, schemas.PREPARED, subset) for subset in (rows, rows[::30])
    )
    assert (
        max(
            row.stability_index
            for row in compute_feature_drift(baseline, sample).collect()
        )
        < 0.1
    )
    empty_baseline_drift = compute_feature_drift(baseline.limit(0), sample)
    assert {row.stability_index for row in empty_baseline_drift.collect()} == {None}
