"""Hyperparameter tuning, model evaluation and cross-validation."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, fields
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fundcast import settings
from fundcast.ml.classifier import (
    Candidate,
    fit_candidates,
    logistic_classifier,
    model_threshold,
    predict_with_each,
)
from fundcast.ml.features import FEATURE_GROUPS, CampaignFeatures, CampaignFeaturesModel
from fundcast.ml.parts import PartCounts, counted_parts
from fundcast.operators.evaluation import confusion_summary
from fundcast.operators.roc import compute_classification_metrics
from fundcast.operators.splits import FIT, VALIDATION, assign_hash_folds, filter_split
from fundcast.session import parallel_map
from fundcast.sources.tables import create_small_dataframe
from fundcast.sources.workspace import scratch_table


@dataclass(frozen=True)
class HyperparameterGrid:
    """L1 penalties and vocabulary sizes to combine in a grid search."""

    reg_params: Sequence[float] = settings.GRID_REG_PARAMS
    vocab_sizes: Sequence[int] = settings.GRID_VOCAB_SIZES


@dataclass(frozen=True)
class Trial:
    """A hyperparameter combination and its validation result."""

    reg_param: float
    vocab_size: int
    n_validation: int = 0
    f1: float | None = None


@dataclass(frozen=True)
class ModelMetrics:
    """Evaluation metrics over the test rows that a model was able to score."""

    n_test: int = 0
    tn: int = 0
    fp: int = 0
    fn: int = 0
    tp: int = 0
    f1: float | None = None
    auc: float | None = None


def run_grid_search(
    split_df: DataFrame,
    feature_model: CampaignFeaturesModel,
    grid: HyperparameterGrid = HyperparameterGrid(),
) -> list[Trial]:
    """Train each grid combination on the ``fit`` split and evaluate it on ``validation``.

    ``feature_model`` must be fitted on the ``fit`` split only. ``TrainValidationSplit`` would refit
    the features for every combination, but a smaller vocabulary is a prefix of a larger one, so all
    models are trained on one table of vectors and evaluated in one scan of the validation rows.
    """
    fit_df = filter_split(split_df, FIT)
    validation_df = filter_split(split_df, VALIDATION)
    feature_model = feature_model.truncated(max(grid.vocab_sizes))
    param_grid = list(product(grid.reg_params, grid.vocab_sizes))
    candidates = [
        Candidate(
            logistic_classifier(reg_param), feature_model.mask(vocab_size=vocab_size)
        )
        for reg_param, vocab_size in param_grid
    ]
    models = [
        result.model for result in fit_candidates(fit_df, feature_model, candidates)
    ]

    summary_df = confusion_summary(predict_with_each(models, validation_df), ["model"])
    metrics_by_model = {row.model: (row.n_rows, row.f1) for row in summary_df.collect()}
    return [
        Trial(*params, *metrics_by_model.get(i, ()))
        for i, params in enumerate(param_grid)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest F1, taking the first on ties."""
    return max(trials, key=lambda trial: trial.f1 or 0.0)


def evaluate_models(
    models: Sequence[PipelineModel], test_df: DataFrame
) -> list[ModelMetrics]:
    """Evaluate models that share a feature model and threshold in one scan of the test set.

    Scores are materialized first because computing the exact AUC reads them twice.
    """
    with scratch_table(predict_with_each(models, test_df)) as scores_df:
        report_df = compute_classification_metrics(
            scores_df, ["model"], model_threshold(models[0])
        )
        metrics_by_model = {
            row.model: _metrics_from_report(row) for row in report_df.collect()
        }
    return [metrics_by_model.get(i, ModelMetrics()) for i in range(len(models))]


def evaluate_scores(scores_df: DataFrame, threshold: float) -> ModelMetrics:
    """Compute metrics from materialized scores with ``final_status`` and ``probability``."""
    return _metrics_from_report(
        compute_classification_metrics(scores_df, threshold=threshold).first()
    )


def _metrics_from_report(report: Row) -> ModelMetrics:
    return ModelMetrics(
        report.n_rows, *(report[field.name] for field in fields(ModelMetrics)[1:])
    )


def cross_validate(
    prepared: DataFrame,
    stop_words: Collection[str],
    reg_param: float = settings.TUNED_REG_PARAM,
    n_folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation on deterministic folds and return F1 and AUC per fold.

    Both the features and the classifier are fitted on the training folds only. Metrics are null
    for a fold with no usable training or test rows.
    """
    spark = prepared.sparkSession
    folds_df = assign_hash_folds(prepared, n_folds)

    def evaluate_fold(counts: PartCounts, fold: int) -> tuple:
        train_folds = set(range(n_folds)) - {fold}
        is_held_out = F.col("fold") == fold
        feature_model = counts.fit(train_folds)
        metrics = ModelMetrics()
        if feature_model.labels.sizes:
            candidate = Candidate(logistic_classifier(reg_param))
            [result] = fit_candidates(
                folds_df.filter(~is_held_out), feature_model, [candidate]
            )
            [metrics] = evaluate_models([result.model], folds_df.filter(is_held_out))
        return fold, counts.n_rows(train_folds), metrics.n_test, metrics.f1, metrics.auc

    with counted_parts(folds_df, "fold", stop_words) as counts:
        fold_metrics = parallel_map(
            spark, partial(evaluate_fold, counts), range(n_folds)
        )
    schema = "fold int, n_train bigint, n_test bigint, f1 double, auc double"
    return create_small_dataframe(spark, fold_metrics, schema)


def compare_feature_groups(
    train_df: DataFrame,
    test_df: DataFrame,
    stop_words: Collection[str],
    reg_param: float = settings.TUNED_REG_PARAM,
) -> DataFrame:
    """Return F1 and AUC for classifiers trained on each feature group and on ``all`` groups."""
    feature_model = CampaignFeatures(stopWords=stop_words).fit(train_df)
    masks = {group: feature_model.mask([group]) for group in FEATURE_GROUPS} | {
        "all": None
    }
    candidates = [
        Candidate(logistic_classifier(reg_param), mask) for mask in masks.values()
    ]
    models = [
        result.model for result in fit_candidates(train_df, feature_model, candidates)
    ]
    group_metrics = evaluate_models(models, test_df)
    n_train = feature_model.labels.look_up(train_df).count()
    return create_small_dataframe(
        train_df.sparkSession,
        [
            (group, n_train, metrics.n_test, metrics.f1, metrics.auc)
            for group, metrics in zip(masks, group_metrics)
        ],
        "feature_group string, n_train bigint, n_test bigint, f1 double, auc double",
    )
