"""Training job: split the data, run a grid search, compare to a baseline, save the tuned model."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.jobs.maintain import read_prepared
from fundcast.ml import classifier, storage, tuning
from fundcast.ml.classifier import logistic_classifier
from fundcast.ml.features import CampaignFeaturesModel
from fundcast.ml.parts import counted_parts
from fundcast.operators import splits
from fundcast.operators.relational import except_distinct, find_duplicate_candidates
from fundcast.session import parallel_map, run_concurrently
from fundcast.settings import SEED, TUNED_REG_PARAM, VOCAB_SIZE

log = logging.getLogger(__name__)

_TRAINING_SIDES = (splits.FIT, splits.VALIDATION)


@dataclass(frozen=True)
class ModelReport:
    """A model's hyperparameters and test set metrics."""

    reg_param: float
    vocab_size: int
    quality: tuning.ModelMetrics


@dataclass(frozen=True)
class TrainingReport:
    """Training row count, both models' results on the same test set, and all grid search trials."""

    n_train: int
    baseline: ModelReport
    tuned: ModelReport
    trials: list[tuning.Trial]


def run_training(
    spark: SparkSession,
    table: str,
    model_path: str,
    stop_words: Collection[str],
    grid: tuning.HyperparameterGrid = tuning.HyperparameterGrid(),
    seed: int = SEED,
) -> TrainingReport:
    """Train on a prepared table and save the tuned model, replacing any previous one.

    A stratified split assigns 90% of each class to training. The test set is deduplicated and
    excludes rows that also appear in training, to prevent leakage. The grid search uses only the
    training set, and the best hyperparameters are then refitted on all of it. A row's split is
    determined by its storage position, so every fit and metric sees the same split. The previous
    model stays active until the new one has been both saved and evaluated.
    """
    storage.check_model_location(spark, model_path, inputs=[table])
    split_df = splits.random_split(read_prepared(spark, table), seed=seed)
    split_df = splits.split_fit_validation(split_df, seed=seed)
    train_df = split_df.filter(F.col("side") != splits.TEST)
    vocab_size = max(VOCAB_SIZE, *grid.vocab_sizes)
    with counted_parts(train_df, "side", stop_words) as counts:
        n_train = counts.n_rows(_TRAINING_SIDES)
        trials, features = run_concurrently(
            spark,
            lambda: tuning.run_grid_search(
                split_df, counts.fit([splits.FIT], vocab_size), grid
            ),
            lambda: counts.fit(_TRAINING_SIDES, vocab_size),
        )

    baseline, tuned = _fit_baseline_and_best(
        train_df, features, tuning.select_best_trial(trials)
    )
    holdout_df = splits.filter_split(split_df, splits.TEST)
    test_df = except_distinct(
        holdout_df,
        find_duplicate_candidates(train_df, holdout_df, ["project_id", "goal"]),
    )
    with storage.next_version(spark, model_path) as version_dir:
        (baseline_metrics, tuned_metrics), _ = run_concurrently(
            spark,
            lambda: tuning.evaluate_models([baseline, tuned], test_df),
            lambda: tuned.write().session(spark).save(version_dir),
        )

    report = TrainingReport(
        n_train=n_train,
        baseline=ModelReport(*classifier.model_settings(baseline), baseline_metrics),
        tuned=ModelReport(*classifier.model_settings(tuned), tuned_metrics),
        trials=trials,
    )
    log.info("baseline model: %s", report.baseline)
    log.info("tuned model, saved to %s: %s", model_path, report.tuned)
    return report


def run_final_fit(
    spark: SparkSession,
    table: str,
    model_path: str,
    stop_words: Collection[str],
    reg_param: float = TUNED_REG_PARAM,
    vocab_size: int = VOCAB_SIZE,
) -> None:
    """Fit on a full prepared table with fixed hyperparameters, replacing the saved model."""
    storage.check_model_location(spark, model_path, inputs=[table])
    prepared_df = read_prepared(spark, table)
    estimator = logistic_classifier(reg_param)
    model = classifier.fit_model(prepared_df, stop_words, estimator, vocab_size)
    storage.save_model(spark, model, model_path)


def _fit_baseline_and_best(
    train_df: DataFrame, features: CampaignFeaturesModel, best_trial: tuning.Trial
) -> list[PipelineModel]:
    """Fit the baseline and tuned models in parallel from a shared table of feature vectors."""
    with classifier.stored_vectors(train_df, features) as vectors:

        def fit_trial(trial: tuning.Trial) -> PipelineModel:
            estimator = logistic_classifier(trial.reg_param)
            return classifier.fit_with_reduced_vocab(
                vectors, features, estimator, trial.vocab_size
            )

        return parallel_map(
            train_df.sparkSession,
            fit_trial,
            [tuning.Trial(0.0, VOCAB_SIZE), best_trial],
        )
