"""Training and scoring for the campaign classifier.

A model is a two-stage ``PipelineModel``: the feature stage followed by any Spark ML probabilistic
classifier.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, VectorSlicer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast import settings
from fundcast.functions import vectors
from fundcast.ml.features import CampaignFeatures, CampaignFeaturesModel
from fundcast.operators.evaluation import with_prediction
from fundcast.session import parallel_map
from fundcast.sources.workspace import scratch_table

log = logging.getLogger(__name__)

# High enough that the solver stops on convergence rather than on the iteration count.
_NO_ITERATION_LIMIT = 1_000_000

# treeAggregate depth for gradients: even a million tasks reduce to a hundred partial results.
_AGGREGATION_DEPTH = 3


class Candidate(NamedTuple):
    """A classifier to fit, with an optional mask of the feature slots it may use."""

    classifier: ProbabilisticClassifier
    mask: np.ndarray | None = None


class Fit(NamedTuple):
    """A fitted model and its objective history, if the classifier records one."""

    model: PipelineModel
    objective_history: list[float]


def logistic_classifier(reg_param: float = 0.0) -> LogisticRegression:
    """Create a logistic regression with an intercept and an L1 penalty on standardised features."""
    return LogisticRegression(
        labelCol="final_status",
        family="binomial",
        regParam=reg_param,
        elasticNetParam=1.0,
        maxIter=settings.MAX_ITERATIONS,
        tol=settings.TOLERANCE,
        threshold=settings.THRESHOLD,
        aggregationDepth=_AGGREGATION_DEPTH,
    )


def converging_classifier(
    reg_param: float = 0.0, tolerance: float = settings.TOLERANCE
) -> LogisticRegression:
    """Create a logistic classifier that iterates until its objective converges."""
    return (
        logistic_classifier(reg_param).setMaxIter(_NO_ITERATION_LIMIT).setTol(tolerance)
    )


def fit_model(
    train: DataFrame,
    stop_words: Collection[str],
    classifier: ProbabilisticClassifier,
    vocab_size: int = settings.VOCAB_SIZE,
) -> PipelineModel:
    """Fit the feature stage and then the classifier on prepared, labelled campaigns."""
    features = CampaignFeatures(stopWords=stop_words, vocabSize=vocab_size).fit(train)
    return fit_candidates(train, features, [Candidate(classifier)])[0].model


def fit_candidates(
    train: DataFrame, features: CampaignFeaturesModel, candidates: Sequence[Candidate]
) -> list[Fit]:
    """Fit several classifiers in parallel on a shared feature stage, reading the texts once."""
    with stored_vectors(train, features) as train_vectors:
        fit_candidate = partial(fit_on_vectors, train_vectors, features)
        return parallel_map(train.sparkSession, fit_candidate, candidates)


@contextmanager
def stored_vectors(
    train: DataFrame, features: CampaignFeaturesModel
) -> Iterator[DataFrame]:
    """Materialize the training set's ``final_status`` and ``features`` as a scratch table.

    Classifiers iterate over this table, so losing an executor does not trigger re-tokenization.
    """
    if not features.labels.sizes:
        raise ValueError(
            "there is no training row with a country to fit a classifier on"
        )
    with scratch_table(
        features.transform(train).select("final_status", "features")
    ) as df:
        yield df


def fit_on_vectors(
    stored: DataFrame, features: CampaignFeaturesModel, candidate: Candidate
) -> Fit:
    """Fit a candidate on the vectors produced by ``features``.

    Masked slots are zeroed in every row and get no weight. The model is therefore equivalent to one
    trained without those slots, but can still score full-length vectors.
    """
    if candidate.mask is not None and not candidate.mask.all():
        mask = Vectors.dense(candidate.mask)
        masker = ElementwiseProduct(
            scalingVec=mask, inputCol="whole", outputCol="features"
        )
        stored = masker.transform(stored.withColumnRenamed("features", "whole"))

    fitted = candidate.classifier.copy().fit(stored)
    history = []
    if getattr(fitted, "hasSummary", False):
        history = fitted.summary.objectiveHistory
        # Clear the summary: it references the scratch table and holds the session, which Spark 4.1
        # cannot serialize into a task once the caller has used an Observation in that session.
        fitted._java_obj.setSummary(stored.sparkSession._jvm.scala.Option.empty())
    return Fit(PipelineModel([features, fitted]), history)


def fit_with_reduced_vocab(
    stored: DataFrame,
    features: CampaignFeaturesModel,
    classifier: ProbabilisticClassifier,
    vocab_size: int,
) -> PipelineModel:
    """Fit a model on only the first ``vocab_size`` terms, reusing the vectors from ``features``."""
    slots = np.flatnonzero(features.mask(vocab_size=vocab_size)).tolist()
    if len(slots) < features.n_slots():
        slicer = VectorSlicer(indices=slots, inputCol="whole", outputCol="features")
        stored = slicer.transform(stored.withColumnRenamed("features", "whole"))
        stored = stored.select(
            "final_status", vectors.with_size_metadata("features", len(slots))
        )
    return fit_on_vectors(
        stored, features.truncated(vocab_size), Candidate(classifier)
    ).model


def predict(
    model: PipelineModel, prepared: DataFrame, with_margin: bool = False
) -> DataFrame:
    """Add ``probability`` and ``prediction``. Rows with unknown categories are skipped.

    ``with_margin`` also adds ``margin``, the raw score (the log-odds for a logistic model).
    """
    df = feature_stage(model).transform(prepared)
    margin_col = "margin" if with_margin else ""
    scored = _with_probability(
        df, classifier_stage(model), "features", "probability", margin_col
    )
    return with_prediction(scored.drop("features"), model_threshold(model))


def predict_with_each(
    models: Sequence[PipelineModel], labelled: DataFrame
) -> DataFrame:
    """Score every row with every model in a single scan.

    Returns ``final_status``, ``model`` (the index into ``models``) and ``probability``. The models'
    feature stages must come from the same fit so that they all skip the same rows.
    """
    df, features_cols = labelled, {}
    for i, features in enumerate(dict.fromkeys(map(feature_stage, models))):
        features_cols[features] = f"_features_{i}"
        df = features.transform(df, {features.featuresCol: features_cols[features]})

    probability_cols = [f"_probability_{i}" for i in range(len(models))]
    for model, probability_col in zip(models, probability_cols):
        features_col = features_cols[feature_stage(model)]
        df = _with_probability(
            df, classifier_stage(model), features_col, probability_col
        )
    model_scores = F.posexplode(F.array(*probability_cols)).alias(
        "model", "probability"
    )
    return df.select("final_status", model_scores)


def report_skipped(features: CampaignFeaturesModel, prepared: DataFrame) -> int:
    """Log and return the number of rows the feature stage skips, without reading any text."""
    n_skipped = features.labels.count_unknown(prepared)
    log.info("skipped %d rows with a null or unseen country or currency", n_skipped)
    return n_skipped


def feature_stage(model: PipelineModel) -> CampaignFeaturesModel:
    return _stage_of_type(model, CampaignFeaturesModel)


def classifier_stage(model: PipelineModel) -> ProbabilisticClassificationModel:
    return _stage_of_type(model, ProbabilisticClassificationModel)


def model_settings(model: PipelineModel) -> tuple[float, int]:
    """Return the L1 penalty and vocabulary size that a logistic model was fitted with."""
    return classifier_stage(model).getRegParam(), feature_stage(model).getVocabSize()


def with_threshold(model: PipelineModel, threshold: float) -> PipelineModel:
    """Return a copy of a logistic model with the given decision threshold."""
    fitted = classifier_stage(model)
    return PipelineModel(
        [feature_stage(model), fitted.copy({fitted.threshold: threshold})]
    )


def model_threshold(model: PipelineModel) -> float:
    """Return the decision threshold: the probability above which the model predicts success."""
    fitted = classifier_stage(model)
    has_threshold = fitted.hasParam("threshold") and fitted.isSet("threshold")
    return fitted.getOrDefault("threshold") if has_threshold else settings.THRESHOLD


def _with_probability(
    df: DataFrame,
    fitted: ProbabilisticClassificationModel,
    features_col: str,
    probability_col: str,
    margin_col: str = "",
) -> DataFrame:
    """Add the positive-class probability and, if ``margin_col`` is set, the raw margin."""
    column_params = {
        fitted.featuresCol: features_col,
        fitted.probabilityCol: probability_col,
        fitted.rawPredictionCol: margin_col,
        fitted.predictionCol: "",
    }
    scores = {
        name: vectors.stored_values(F.col(name))[1]
        for name in (margin_col, probability_col)
        if name
    }
    return fitted.transform(df, column_params).withColumns(scores)


def _stage_of_type(model: PipelineModel, stage_type: type):
    for stage in model.stages:
        if isinstance(stage, stage_type):
            return stage
    raise ValueError(f"the model has no {stage_type.__name__} stage")
