"""Retraining job: promote a candidate only if it beats the deployed model on the holdout set."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fundcast.jobs.maintain import read_prepared
from fundcast.jobs.score import EvaluationReport, ServedModel
from fundcast.ml import classifier, storage, tuning
from fundcast.operators.splits import hash_holdout
from fundcast.settings import THRESHOLD, TUNED_REG_PARAM
from fundcast.sources.workspace import scratch_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetrainingReport:
    """Each model's skipped test row count and its metrics on the rows both models scored."""

    stored: EvaluationReport
    retrained: EvaluationReport
    promoted: bool


def run_retraining(
    spark: SparkSession,
    table_path: str,
    model_path: str,
    stop_words: Collection[str],
    reg_param: float = TUNED_REG_PARAM,
) -> RetrainingReport:
    """Fit a candidate on the training split and promote it if its F1 beats the deployed model's.

    The hash split is stable per campaign, so no model promoted by this job was trained on a test
    row. F1 is compared to 12 decimals, using each model's own threshold. The deployed model is
    kept on a tie or if no row can be scored by both models.
    """
    storage.check_model_location(spark, model_path, inputs=[table_path])
    deployed_model = ServedModel.load(spark, model_path, stop_words)
    train_df, test_df = hash_holdout(read_prepared(spark, table_path))
    candidate_model = classifier.fit_model(
        train_df, stop_words, classifier.logistic_classifier(reg_param)
    )

    deployed_preds_df = deployed_model.predict(test_df).select(
        *test_df.columns, F.col("probability").alias("stored")
    )
    paired_preds_df = classifier.predict(candidate_model, deployed_preds_df).select(
        "final_status", "probability", "stored"
    )
    with scratch_table(paired_preds_df) as scores_df:
        candidate_metrics = tuning.evaluate_scores(scores_df, THRESHOLD)
        deployed_scores_df = scores_df.withColumn("probability", F.col("stored"))
        deployed_metrics = tuning.evaluate_scores(
            deployed_scores_df, deployed_model.threshold
        )

    report = RetrainingReport(
        stored=EvaluationReport(
            test_df.count() - deployed_preds_df.count(), deployed_metrics
        ),
        retrained=EvaluationReport(
            classifier.feature_stage(candidate_model).labels.count_unknown(test_df),
            candidate_metrics,
        ),
        promoted=candidate_metrics.f1 is not None
        and round(candidate_metrics.f1, 12) > round(deployed_metrics.f1, 12),
    )
    if report.promoted:
        storage.save_model(spark, candidate_model, model_path)
    log.info("retrained for %s: %s", model_path, report)
    return report
