"""Classifier diagnostics: feature statistics, convergence and the regularisation path."""

from collections.abc import Collection, Sequence
from functools import partial

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast import settings
from fundcast.functions import vectors
from fundcast.functions.metrics import sigmoid
from fundcast.ml.classifier import (
    Candidate,
    classifier_stage,
    converging_classifier,
    fit_candidates,
    fit_on_vectors,
    logistic_classifier,
    stored_vectors,
)
from fundcast.ml.features import CampaignFeatures, CampaignFeaturesModel
from fundcast.schemas import NUMERIC_FEATURES
from fundcast.session import parallel_map
from fundcast.sources.tables import create_small_dataframe


def slot_statistics(features: CampaignFeaturesModel, prepared: DataFrame) -> DataFrame:
    """Return the name, non-zero count, mean and sample standard deviation of each feature slot.

    Only non-zero values are aggregated. Zeros are merged in afterwards as a second group with zero
    mean and variance, which also avoids cancellation from subtracting large sums of squares.
    """
    n_rows = features.labels.look_up(prepared).count()
    nonzero_stats = (
        features.transform(prepared)
        .select(F.inline(vectors.stored_entries(F.col(features.getFeaturesCol()))))
        .filter(F.col("value") != 0.0)
        .groupBy("slot")
        .agg(
            F.count("*").alias("n_nonzero"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
        )
    )
    slot_names = features.slots()
    n_nonzero = F.col("n_nonzero")
    mean = F.col("mean")
    density = n_nonzero / max(n_rows, 1)
    squared_deviations = n_nonzero * (F.col("variance") + mean * mean * (1 - density))
    return (
        slot_names.join(nonzero_stats, "slot", "left")
        .fillna(0)
        .select(
            *slot_names.columns,
            n_nonzero,
            (mean * density).alias("mean_value"),
            F.sqrt(squared_deviations / max(n_rows - 1, 1)).alias("stddev_value"),
        )
    )


def loss_history(
    prepared: DataFrame,
    stop_words: Collection[str],
    reg_param: float = settings.TUNED_REG_PARAM,
) -> DataFrame:
    """Return the penalised mean log loss per iteration. Iteration 0 is the intercept-only model."""
    features = CampaignFeatures(stopWords=stop_words).fit(prepared)
    [fit_result] = fit_candidates(
        prepared, features, [Candidate(logistic_classifier(reg_param))]
    )
    history = list(enumerate(fit_result.objective_history))
    return create_small_dataframe(
        prepared.sparkSession, history, "iteration int, objective double"
    )


def penalty_path(
    prepared: DataFrame,
    stop_words: Collection[str],
    reg_params: Sequence[float] = settings.GRID_REG_PARAMS,
) -> DataFrame:
    """Return the objective, mean log loss and non-zero weight count at convergence per L1 penalty.

    The objective is ``log_loss + reg_param * sum(abs(weight) * stddev)``, where ``stddev`` is the
    standard deviation of the corresponding feature.
    """
    features = CampaignFeatures(stopWords=stop_words).fit(prepared)
    candidates = [
        Candidate(converging_classifier(reg_param)) for reg_param in reg_params
    ]
    with stored_vectors(prepared, features) as train_vectors:
        fit_candidate = partial(fit_on_vectors, train_vectors, features)
        fit_results = parallel_map(prepared.sparkSession, fit_candidate, candidates)
        n_rows, stddevs = train_vectors.agg(
            F.count("*"), Summarizer.std(F.col("features"))
        ).first()

    rows = []
    for reg_param, fit_result in zip(reg_params, fit_results):
        weights = classifier_stage(fit_result.model).coefficients.toArray()
        objective = fit_result.objective_history[-1]
        log_loss = objective - reg_param * float(np.abs(weights) @ stddevs.toArray())
        rows.append((reg_param, n_rows, objective, log_loss, np.count_nonzero(weights)))
    return create_small_dataframe(
        prepared.sparkSession,
        rows,
        "reg_param double, n_rows bigint, objective double, log_loss double, n_nonzero int",
    )


def fit_numeric_log_odds(
    prepared: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Fit the maximum-likelihood intercept and coefficients (log-odds of success per unit).

    Spark's solver stops once the loss no longer changes in double precision, leaving the weights
    accurate to about six digits. One additional Newton step doubles the number of accurate digits.
    """
    assembled = VectorAssembler(
        inputCols=list(columns), outputCol="features"
    ).transform(prepared)
    fitted = converging_classifier(tolerance=0.0).fit(assembled)
    weights = np.array([fitted.intercept, *fitted.coefficients.toArray()])
    if np.isfinite(weights).all():
        weights += _newton_step(prepared, columns, weights)

    n_rows = prepared.count()
    return create_small_dataframe(
        prepared.sparkSession,
        [
            (feature, weight, n_rows)
            for feature, weight in zip(["intercept", *columns], weights)
        ],
        "feature string, weight double, n_rows bigint",
    )


def _newton_step(
    prepared: DataFrame, columns: Sequence[str], weights: np.ndarray
) -> np.ndarray:
    """Compute the update to near-optimal weights from the log-likelihood's gradient and Hessian."""
    values = [F.lit(1.0), *(F.col(name).cast("double") for name in columns)]
    probability = sigmoid(
        sum(value * weight for value, weight in zip(values, weights.tolist()))
    )
    residual = F.col("final_status") - probability
    variance = probability * (1 - probability)
    gradient, hessian = prepared.agg(
        F.array([F.sum(residual * a) for a in values]),
        F.array([F.array([F.sum(variance * a * b) for b in values]) for a in values]),
    ).first()

    # Column scales differ by many orders of magnitude, so precondition to a unit diagonal.
    scale = np.sqrt(np.diag(hessian)).clip(min=1e-100)
    return np.linalg.pinv(hessian / np.outer(scale, scale)) @ (gradient / scale) / scale
