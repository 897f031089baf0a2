"""Queries that replay a stored table through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from fundcast.plans import sql
from fundcast.sources.catalog import load, load_stop_words
from fundcast.sources.workspace import new_scratch_path
from fundcast.streaming import campaigns, monitors
from fundcast.streaming.arrivals import replay
from fundcast.streaming.terms import count_arriving_terms


def stream_prepare_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare a stream of raw campaigns and append them to the prepared table."""
    with replay(load(spark, data_dir, "campaigns_raw")) as source:
        return campaigns.prepare_campaign_stream(
            spark, source, new_scratch_path(spark, "prepared")
        )


STREAM_PREPARE_CAMPAIGNS_SQL = sql.prepared("campaigns_raw")


def stream_score_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of pending campaigns with the stored model, flagging rows it cannot score."""
    weights_df = load(spark, data_dir, "model_weights")
    stop_words = load_stop_words(spark, data_dir)
    output_path = new_scratch_path(spark, "predictions")
    with replay(load(spark, data_dir, "campaigns_pending")) as source:
        return campaigns.score_campaign_stream(
            spark, source, output_path, weights_df, stop_words
        )


STREAM_SCORE_PENDING_SQL = f"""
    SELECT project_id, skipped, probability, prediction FROM {sql.SCORED_PENDING}"""


def stream_latest_campaign_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into a typed table of each campaign's latest state."""
    with replay(load(spark, data_dir, "campaign_updates")) as source:
        return campaigns.upsert_campaign_states(
            spark, source, new_scratch_path(spark, "states")
        )


STREAM_LATEST_CAMPAIGN_STATE_SQL = f"""
    SELECT project_id, update_id, exported_at, {sql.number("goal")} AS goal,
           {sql.number("deadline")} AS deadline, {sql.number("backers_count")} AS backers_count,
           {sql.number("final_status")} AS final_status
    FROM {sql.LATEST_UPDATES}"""


def stream_daily_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily counts of shifted rows and unparseable values in the update feed."""
    with replay(load(spark, data_dir, "campaign_updates")) as source:
        return monitors.monitor_data_quality(
            spark, source, new_scratch_path(spark, "daily-quality")
        )


STREAM_DAILY_DATA_QUALITY_SQL = f"""
    SELECT exported_at::DATE AS export_date, count(*) AS n_updates,
           count(*) FILTER (country = 'False') AS n_false_country,
           count(*) FILTER ({sql.CURRENCY} IS NULL) AS n_bad_currency,
           count(*) FILTER ({sql.number("goal")} IS NULL) AS n_bad_goal,
           count(*) FILTER {sql.MISSING_TEXT} AS n_missing_text,
           count(*) FILTER ({sql.number("final_status")} IN (0, 1)) AS n_labelled
    FROM (SELECT DISTINCT * FROM campaign_updates) GROUP BY ALL"""


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model's daily confusion matrix and weighted F1 as scores are logged."""
    with replay(load(spark, data_dir, "campaign_scores")) as source:
        return monitors.monitor_model_quality(
            spark, source, new_scratch_path(spark, "daily-confusion")
        )


STREAM_DAILY_CONFUSION_SQL = f"""
    SELECT *, {sql.F1} AS f1 FROM (
        SELECT model_id, scored_at::DATE AS score_date, {sql.confusion_counts()}
        FROM (SELECT DISTINCT * FROM {sql.VALID_SCORES}) GROUP BY ALL)"""


def stream_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update term counts from a stream of prepared campaigns and return the vocabulary with IDF."""
    stop_words = load_stop_words(spark, data_dir)
    output_path = new_scratch_path(spark, "term-counts")
    with replay(load(spark, data_dir, "campaigns_prepared")) as source:
        return count_arriving_terms(spark, source, output_path, stop_words)


STREAM_TERM_STATISTICS_SQL = f"WITH {sql.documents()} SELECT * FROM vocabulary"
