"""Queries that apply a stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.jobs.score import run_scoring
from fundcast.jobs.train import run_final_fit
from fundcast.ml.weights import (
    MARGIN_PARTS,
    evaluate_weights,
    score_with_weights,
    count_skip_reasons,
)
from fundcast.operators.drift import compute_feature_drift
from fundcast.operators.preparation import prepare_pending
from fundcast.plans import sql
from fundcast.sources.catalog import load, load_corpus, load_stop_words, table_path
from fundcast.sources.workspace import new_scratch_path


def _load_prepared_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_pending(load(spark, data_dir, "campaigns_pending"))


def _run_scoring_job(
    spark: SparkSession, data_dir: str, model_path: str, stop_words: list[str]
) -> DataFrame:
    input_path = table_path(data_dir, "campaigns_pending")
    output_path = new_scratch_path(spark, "predictions")
    run_scoring(spark, input_path, model_path, output_path, stop_words, "parquet")
    return spark.read.schema(schemas.PREDICTIONS).parquet(output_path)


def score_pending_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on pending campaigns with the stored weights and return predictions."""
    weights_path = table_path(data_dir, "model_weights")
    return _run_scoring_job(
        spark, data_dir, weights_path, load_stop_words(spark, data_dir)
    )


SCORE_PENDING_CAMPAIGNS_SQL = f"""
    SELECT project_id, probability, prediction FROM {sql.SCORED_PENDING} WHERE NOT skipped"""


def explain_pending_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each scored pending campaign's log-odds into feature group contributions."""
    weights_df = load(spark, data_dir, "model_weights")
    stop_words = load_stop_words(spark, data_dir)
    scored_df = score_with_weights(
        _load_prepared_pending(spark, data_dir), weights_df, stop_words
    )
    return scored_df.filter(~F.col("skipped")).select(
        "project_id", *MARGIN_PARTS, "probability"
    )


EXPLAIN_PENDING_PREDICTIONS_SQL = f"""
    SELECT project_id, text_margin, number_margin, category_margin, intercept, probability
    FROM {sql.SCORED_PENDING} WHERE NOT skipped"""


def train_and_predict_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuned classifier on all labelled rows, save it and score the pending campaigns."""
    stop_words = load_stop_words(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    run_final_fit(
        spark, table_path(data_dir, "campaigns_prepared"), model_path, stop_words
    )
    return _run_scoring_job(spark, data_dir, model_path, stop_words)


def skipped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending campaigns that the stored model skips, by null or unseen category."""
    return count_skip_reasons(
        _load_prepared_pending(spark, data_dir), load(spark, data_dir, "model_weights")
    )


SKIPPED_CATEGORIES_SQL = f"""
    SELECT reason, CASE reason WHEN 'unseen_currency' THEN currency2 ELSE country2 END AS label,
           count(*) AS n_rows, count(*) / (SELECT count(*) FROM campaigns_pending) AS row_share
    FROM (SELECT *, {sql.SKIP_REASON} AS reason FROM {sql.PREPARED_PENDING})
    WHERE reason IS NOT NULL GROUP BY reason, label"""


def pending_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each feature between the training data and the pending campaigns."""
    reference_df = load(spark, data_dir, "campaigns_prepared")
    return compute_feature_drift(reference_df, _load_prepared_pending(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored model on labelled rows: AUC, weighted F1, confusion and skip counts."""
    prepared_df, stop_words = load_corpus(spark, data_dir)
    return evaluate_weights(
        prepared_df, load(spark, data_dir, "model_weights"), stop_words
    )


EVALUATION_REPORT_SQL = f"""
    WITH scored AS MATERIALIZED {sql.scored("campaigns_prepared")}
    SELECT n_scored, (SELECT count(*) FROM scored WHERE skipped) AS n_skipped,
           tn, fp, fn, tp, {sql.F1} AS f1, auc
    FROM (SELECT count(*) AS n_scored, {sql.confusion_counts()}, {sql.AUC} AS auc
          FROM {sql.with_mid_rank("scored WHERE NOT skipped")})"""
