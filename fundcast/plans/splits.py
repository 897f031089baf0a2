"""Queries that split the prepared table into training and test sets."""

from pyspark.sql import DataFrame, SparkSession

from fundcast.operators import splits
from fundcast.plans import sql
from fundcast.sources.catalog import load


def _load_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "campaigns_prepared").select(
        "project_id", "final_status"
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a seeded 90% training sample, stratified by outcome."""
    return splits.sample_by_class(load(spark, data_dir, "campaigns_prepared"))


def stratified_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split campaigns by id hash, deterministically across clusters, engines and reruns."""
    return splits.hash_split(_load_labelled_ids(spark, data_dir))


STRATIFIED_HASH_SPLIT_SQL = f"""
    SELECT project_id, final_status, {sql.SIDE} AS side FROM campaigns_prepared"""


def exact_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split campaigns randomly, assigning exactly 90% of each class to the training set."""
    return splits.exact_split(_load_labelled_ids(spark, data_dir))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash-based test set and a seeded 70/30 train/validation split of the rest."""
    return splits.split_fit_validation(
        splits.hash_split(_load_labelled_ids(spark, data_dir))
    )


def holdout_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct prepared rows that are not in the hash-based training set.

    Identical rows hash to the same split, so no anti join against the training set is needed.
    """
    _, test_df = splits.hash_holdout(load(spark, data_dir, "campaigns_prepared"))
    return test_df.distinct()


HOLDOUT_EXCEPT_SQL = f"""
    SELECT * FROM campaigns_prepared
    EXCEPT SELECT * FROM campaigns_prepared WHERE {sql.SIDE} = 'train'"""


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class proportions between the hash-based training and test sets."""
    return splits.compute_class_balance(
        splits.hash_split(_load_labelled_ids(spark, data_dir))
    )


SPLIT_BALANCE_SQL = f"""
    SELECT side, final_status, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY side) AS share_of_side,
           count(*) / sum(count(*)) OVER (PARTITION BY final_status) AS share_of_class
    FROM ({STRATIFIED_HASH_SPLIT_SQL}) GROUP BY side, final_status"""
