"""Queries that prepare, validate, repair and maintain campaign tables."""

from pyspark.sql import DataFrame, SparkSession

from fundcast import schemas
from fundcast.jobs.maintain import PreparedStore
from fundcast.jobs.prepare import run_pending_preparation, run_preparation
from fundcast.jobs.validate import run_validation
from fundcast.operators.preparation import cast_numbers, fill_missing
from fundcast.operators.realignment import realign
from fundcast.operators.relational import except_distinct
from fundcast.operators.validation import audit_cleaning
from fundcast.plans import sql
from fundcast.sources.catalog import load, table_path
from fundcast.sources.workspace import new_scratch_path


def prepare_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the raw export and return its output table."""
    output_path = new_scratch_path(spark, "prepared")
    run_preparation(
        spark, table_path(data_dir, "campaigns_raw"), output_path, "parquet"
    )
    return spark.read.schema(schemas.PREPARED).parquet(output_path)


PREPARE_CAMPAIGNS_SQL = sql.prepared("campaigns_raw")


def prepare_pending_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare unlabelled campaigns for scoring, using the same rules as the training data."""
    output_path = new_scratch_path(spark, "prepared-pending")
    run_pending_preparation(
        spark, table_path(data_dir, "campaigns_pending"), output_path, "parquet"
    )
    return spark.read.parquet(output_path)


PREPARE_PENDING_CAMPAIGNS_SQL = sql.prepared("campaigns_pending", labelled=False)


def cast_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw export's seven numeric columns; unparseable values become null."""
    return cast_numbers(load(spark, data_dir, "campaigns_raw"))


CAST_CAMPAIGNS_SQL = f"SELECT * FROM {sql.TYPED}"


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the score log with the sentinel value for each column's type."""
    scores_df = load(spark, data_dir, "campaign_scores").drop("scored_at")
    return fill_missing(
        scores_df, ["project_id", "country2", "probability", "final_status"]
    )


FILL_MISSING_VALUES_SQL = """
    SELECT score_id, model_id, coalesce(project_id, 'unknown') AS project_id,
           coalesce(country2, 'unknown') AS country2, coalesce(probability, -1) AS probability,
           coalesce(final_status, -1) AS final_status
    FROM campaign_scores"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that each preparation rule drops, repairs or fills."""
    return audit_cleaning(load(spark, data_dir, "campaigns_raw"))


CLEANING_AUDIT_SQL = f"""
    SELECT count(*) AS n_raw, count(*) FILTER (kept) AS n_kept,
           count(*) FILTER (kept IS NOT TRUE) AS n_dropped,
           count(*) FILTER (kept AND country = 'False') AS n_country_repaired,
           count(*) FILTER (kept AND {sql.COUNTRY} IS NULL) AS n_country_null,
           count(*) FILTER (kept AND {sql.CURRENCY} IS NULL) AS n_currency_filled,
           count(*) FILTER (kept AND goal IS NULL) AS n_goal_filled,
           count(*) FILTER (kept AND {sql.MISSING_TEXT}) AS n_text_filled,
           count(*) FILTER (kept AND (deadline IS NULL OR launched_at IS NULL)) AS n_days_missing,
           count(*) FILTER (kept AND (created_at IS NULL OR launched_at IS NULL)) AS n_hours_missing
    FROM (SELECT *, final_status IN (0, 1) AS kept FROM {sql.TYPED})"""


def validate_raw_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job on the raw export and return quarantined rows with their reasons."""
    output_dir = new_scratch_path(spark, "validated")
    input_path = table_path(data_dir, "campaigns_raw")
    quarantine_path = f"{output_dir}/quarantine"
    run_validation(
        spark, input_path, f"{output_dir}/accepted", quarantine_path, "parquet"
    )
    return spark.read.parquet(quarantine_path)


VALIDATE_RAW_CAMPAIGNS_SQL = f"""
    SELECT *, concat_ws(',',
        CASE WHEN coalesce(project_id, '') = '' THEN 'missing_id' END,
        CASE WHEN {sql.MISSING_TEXT} THEN 'missing_text' END,
        CASE WHEN {sql.number("goal")} IS NULL THEN 'bad_goal' END,
        CASE WHEN coalesce(country, 'False') = 'False' THEN 'bad_country' END,
        CASE WHEN {sql.CURRENCY} IS NULL THEN 'bad_currency' END,
        CASE WHEN {sql.number("deadline")} IS NULL OR {sql.number("created_at")} IS NULL
               OR {sql.number("launched_at")} IS NULL THEN 'bad_time' END,
        CASE WHEN ({sql.number("final_status")} IN (0, 1)) IS NOT TRUE THEN 'bad_outcome' END
    ) AS reasons
    FROM campaigns_raw WHERE reasons <> ''"""


def realign_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign shifted fields and merge split rows in the raw export, tagging each repair."""
    return realign(load(spark, data_dir, "campaigns_raw"))


def new_or_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows of the update feed that are not in the raw export."""
    updates_df = load(spark, data_dir, "campaign_updates").select(*schemas.RAW_COLUMNS)
    return except_distinct(updates_df, load(spark, data_dir, "campaigns_raw"))


NEW_OR_CHANGED_ROWS_SQL = """
    SELECT * EXCLUDE (update_id, exported_at) FROM campaign_updates
    EXCEPT SELECT * FROM campaigns_raw"""


def upsert_prepared_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the prepared export, upsert the update feed into it and return the merged table."""
    store = PreparedStore(spark, new_scratch_path(spark, "prepared-store"))
    store.load_new_files(table_path(data_dir, "campaigns_raw"), "parquet")
    store.merge_updates(load(spark, data_dir, "campaign_updates"))
    return store.read()


UPSERT_PREPARED_CAMPAIGNS_SQL = f"""
    SELECT * FROM ({PREPARE_CAMPAIGNS_SQL}) ANTI JOIN campaign_updates USING (project_id)
    UNION ALL {sql.prepared(sql.LATEST_UPDATES)}"""
