"""Queries that evaluate models using the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import comparison, evaluation, roc
from fundcast.plans import sql
from fundcast.sources.catalog import load

_MODEL_KEY = ("model_id",)


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(load(spark, data_dir, "campaign_scores"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted outcome for each model."""
    return evaluation.compute_confusion_matrix(
        _load_valid_scores(spark, data_dir), _MODEL_KEY
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT model_id, final_status, prediction, count(*) AS n_rows
    FROM {sql.VALID_SCORES} GROUP BY ALL"""


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weighted F1, along with per-class precision, recall and F1."""
    return evaluation.compute_class_metrics(
        _load_valid_scores(spark, data_dir), _MODEL_KEY
    )


WEIGHTED_F1_SQL = f"""
    WITH classes AS (
        SELECT model_id, final_status, count(*) AS n_actual,
               (SELECT count(*) FROM {sql.VALID_SCORES} other
                WHERE other.model_id = own.model_id AND other.prediction = own.final_status)
                   AS n_predicted,
               count(*) FILTER (prediction = final_status) AS n_hits
        FROM {sql.VALID_SCORES} own GROUP BY model_id, final_status)
    SELECT *, n_hits / greatest(n_predicted, 1) AS class_precision,
           n_hits / n_actual AS class_recall, 2 * n_hits / (n_actual + n_predicted) AS class_f1,
           sum(class_f1 * n_actual) OVER model / sum(n_actual) OVER model AS weighted_f1
    FROM classes WINDOW model AS (PARTITION BY model_id)"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and weighted F1 at thresholds from 0.01 to 0.99."""
    return evaluation.sweep_thresholds(_load_valid_scores(spark, data_dir), _MODEL_KEY)


THRESHOLD_SWEEP_SQL = f"""
    SELECT *, {sql.F1} AS f1 FROM (
        SELECT model_id, threshold_pct, {sql.confusion_counts("probability > threshold_pct / 100")}
        FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM {sql.VALID_SCORES})
        GROUP BY ALL)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    metrics_df = roc.compute_classification_metrics(
        _load_valid_scores(spark, data_dir), _MODEL_KEY
    )
    return metrics_df.select("model_id", "n_successful", "n_failed", "auc")


ROC_AUC_SQL = f"""
    SELECT model_id, count(*) FILTER (final_status = 1) AS n_successful,
           count(*) FILTER (final_status = 0) AS n_failed, {sql.AUC} AS auc
    FROM {sql.with_mid_rank(sql.VALID_SCORES, "model_id")} GROUP BY ALL"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return roc.compute_roc_points(_load_valid_scores(spark, data_dir), _MODEL_KEY).drop(
        "fn", "tn"
    )


ROC_CURVE_SQL = f"""
    SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model_id), 0) AS tpr,
           fp / nullif(max(fp) OVER (PARTITION BY model_id), 0) AS fpr
    FROM (SELECT DISTINCT model_id, probability AS threshold,
                 (sum(final_status) OVER downwards)::BIGINT AS tp,
                 (sum(1 - final_status) OVER downwards)::BIGINT AS fp
          FROM {sql.VALID_SCORES}
          WINDOW downwards AS (PARTITION BY model_id ORDER BY probability DESC))"""


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best threshold by weighted F1. Scores above it predict success."""
    return roc.find_best_threshold(_load_valid_scores(spark, data_dir), _MODEL_KEY)


BEST_THRESHOLDS_SQL = f"""
    WITH scores AS {sql.VALID_SCORES},
    candidates AS (
        SELECT model_id, probability AS threshold FROM scores
        UNION SELECT model_id, if(min(probability) > 0, 0, -1) FROM scores GROUP BY model_id)
    SELECT *, {sql.F1} AS f1 FROM (
        SELECT model_id, threshold, {sql.confusion_counts("probability > threshold")}
        FROM candidates JOIN scores USING (model_id) GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY model_id ORDER BY round(f1, 12) DESC, threshold DESC) = 1"""


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's probabilities with observed success rates in ten bins from 0 to 1."""
    return evaluation.compute_calibration(
        _load_valid_scores(spark, data_dir), _MODEL_KEY
    )


PROBABILITY_CALIBRATION_SQL = f"""
    SELECT model_id, least(floor(probability * 10), 9)::INT AS probability_bin, count(*) AS n_rows,
           avg(probability) AS mean_probability, avg(final_status) AS success_rate,
           avg((probability - final_status) ** 2) AS brier
    FROM {sql.VALID_SCORES} GROUP BY ALL"""


def metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weighted F1 and AUC per country to find where it underperforms."""
    group_cols = ["model_id", "country2"]
    metrics_df = roc.compute_classification_metrics(
        _load_valid_scores(spark, data_dir), group_cols
    )
    return metrics_df.select(
        *group_cols, "n_rows", "success_rate", "mean_probability", "f1", "auc"
    )


METRICS_BY_COUNTRY_SQL = f"""
    SELECT model_id, country2, n_rows, success_rate, mean_probability, {sql.F1} AS f1, auc FROM (
        SELECT model_id, country2, count(*) AS n_rows, avg(final_status) AS success_rate,
               avg(probability) AS mean_probability, {sql.confusion_counts()}, {sql.AUC} AS auc
        FROM {sql.with_mid_rank(sql.VALID_SCORES, "model_id, country2")} GROUP BY ALL)"""


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a completed grid search's candidates by logged F1 and flag the best hyperparameters."""
    scores = load(spark, data_dir, "campaign_scores")
    runs = load(spark, data_dir, "model_runs")
    return comparison.rank_candidates(scores, runs)


SELECT_BEST_CANDIDATE_SQL = f"""
    SELECT *, f1 IS NOT NULL AND row_number() OVER (
        ORDER BY round(f1, 12) DESC NULLS LAST, reg_param, vocab_size, model_id) = 1 AS is_best
    FROM (SELECT model_id, reg_param, vocab_size, tn + fp + fn + tp AS n_rows, {sql.F1} AS f1
          FROM (SELECT model_id, reg_param, vocab_size, {sql.confusion_counts()}
                FROM model_runs LEFT JOIN {sql.VALID_SCORES} USING (model_id)
                WHERE stage = 'candidate' GROUP BY ALL))"""


def compare_live_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live models pairwise on the campaigns scored by both."""
    live_runs = load(spark, data_dir, "model_runs").filter(F.col("stage") == "live")
    return comparison.compare_models_pairwise(
        load(spark, data_dir, "campaign_scores"), live_runs
    )


COMPARE_LIVE_MODELS_SQL = f"""
    WITH verdicts AS (
        SELECT model_id, project_id, prediction = final_status AS hit
        FROM {sql.VALID_SCORES} JOIN model_runs USING (model_id) WHERE stage = 'live'
        QUALIFY row_number() OVER (
            PARTITION BY model_id, project_id ORDER BY scored_at DESC, score_id DESC) = 1)
    SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n_campaigns,
           count(*) FILTER (a.hit AND b.hit) AS both_right,
           count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
           count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
           count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
    FROM verdicts a JOIN verdicts b ON a.project_id = b.project_id AND a.model_id < b.model_id
    GROUP BY ALL"""


def evaluate_with_late_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's first prediction per campaign against the feed's late-arriving labels."""
    scores = load(spark, data_dir, "campaign_scores")
    return comparison.evaluate_first_scores(
        scores, load(spark, data_dir, "campaign_updates")
    )


EVALUATE_WITH_LATE_OUTCOMES_SQL = f"""
    WITH first_scores AS (
        SELECT model_id, project_id, probability FROM campaign_scores
        WHERE project_id IS NOT NULL AND probability BETWEEN 0 AND 1
        QUALIFY row_number() OVER (
            PARTITION BY model_id, project_id ORDER BY scored_at, score_id) = 1),
    outcomes AS (
        SELECT project_id, {sql.number("final_status")} AS final_status FROM {sql.LATEST_UPDATES})
    SELECT *, {sql.F1} AS f1 FROM (
        SELECT model_id, count(*) AS n_campaigns,
               count(*) FILTER ((final_status IN (0, 1)) IS NOT TRUE) AS n_unresolved,
               {sql.confusion_counts()}
        FROM first_scores LEFT JOIN outcomes USING (project_id) GROUP BY model_id)"""
