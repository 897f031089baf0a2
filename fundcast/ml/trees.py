"""Gradient-boosted trees as an alternative to the logistic regression classifier."""

from collections.abc import Collection

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from fundcast import settings
from fundcast.ml.boosting import fit_sparse
from fundcast.ml.classifier import Candidate, fit_on_vectors, stored_vectors
from fundcast.ml.features import CampaignFeatures
from fundcast.schemas import CATEGORY_FEATURES
from fundcast.sources.workspace import enable_checkpoints

TREE_VOCAB_SIZE = 5000

# Spark's built-in trainer stores rows densely: four bytes per feature, including zeros.
_BYTES_PER_SLOT = 4
_PARTITION_BYTES = 256 * 1024 * 1024


def boosted_trees_classifier(n_trees: int = 10, depth: int = 4) -> GBTClassifier:
    """Create a ``GBTClassifier`` that requires at least ten rows per leaf."""
    return GBTClassifier(
        labelCol="final_status",
        maxIter=n_trees,
        maxDepth=depth,
        stepSize=0.3,
        minInstancesPerNode=10,
        checkpointInterval=5,
        seed=settings.SEED,
    )


def fit_boosted_trees(
    train_df: DataFrame,
    stop_words: Collection[str],
    gbt: GBTClassifier,
    vocab_size: int = TREE_VOCAB_SIZE,
) -> PipelineModel:
    """Fit the feature model and then the boosted trees on prepared, labelled campaigns.

    Training cost scales with the number of non-zero feature values. With row or feature
    subsampling, this falls back to Spark's built-in trainer, which scales with rows times features.
    """
    feature_model = CampaignFeatures(stopWords=stop_words, vocabSize=vocab_size).fit(
        train_df
    )
    if gbt.getSubsamplingRate() == 1 and gbt.getFeatureSubsetStrategy() in (
        "all",
        "auto",
    ):
        with stored_vectors(train_df, feature_model) as vectors_df:
            return PipelineModel(
                [feature_model, fit_sparse(vectors_df, feature_model.n_slots(), gbt)]
            )

    n_rows = train_df.dropna(subset=list(CATEGORY_FEATURES)).count()
    spark = train_df.sparkSession
    enable_checkpoints(spark)
    dense_bytes = n_rows * feature_model.n_slots() * _BYTES_PER_SLOT
    n_partitions = max(
        dense_bytes // _PARTITION_BYTES, spark.sparkContext.defaultParallelism
    )
    with stored_vectors(train_df, feature_model) as vectors_df:
        return fit_on_vectors(
            vectors_df.repartition(n_partitions), feature_model, Candidate(gbt)
        ).model
