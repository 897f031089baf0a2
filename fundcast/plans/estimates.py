"""Approximate queries that accept a stated error bound in exchange for a single cheap scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.cleaning import MISSING_NUMBER
from fundcast.operators import sketches
from fundcast.operators.evaluation import filter_valid_scores
from fundcast.operators.relational import stack_columns
from fundcast.schemas import NUMERIC_FEATURES, RAW_COLUMNS
from fundcast.sources.catalog import load, load_corpus


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column in the update feed."""
    return sketches.estimate_distinct(
        load(spark, data_dir, "campaign_updates"), RAW_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which campaigns, countries, currencies and goals appear in at least 1% of updates."""
    updates = load(spark, data_dir, "campaign_updates")
    columns = ["project_id", "country", "currency", "goal"]
    return sketches.estimate_frequent_values(updates, columns, share=0.01)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the skewed numeric features for each campaign outcome."""
    prepared = load(spark, data_dir, "campaigns_prepared")
    unpivoted_df = stack_columns(
        prepared, NUMERIC_FEATURES, "double", keep=["final_status"]
    )
    return sketches.estimate_quantiles(
        unpivoted_df.filter(F.col("column_value") != MISSING_NUMBER),
        by=["final_status", "column_name"],
        value="column_value",
        percentages=[1, 5, 25, 50, 75, 95, 99],
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5000 most frequent terms without counting every distinct term."""
    return sketches.estimate_vocabulary(*load_corpus(spark, data_dir), size=5000)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC without sorting the score log."""
    scores = filter_valid_scores(load(spark, data_dir, "campaign_scores"))
    return sketches.estimate_auc(scores, ["model_id"])
