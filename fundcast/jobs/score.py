"""Jobs that score and evaluate with a saved model, and export models for other systems."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.jobs.maintain import read_prepared
from fundcast.ml import classifier, storage, tuning
from fundcast.ml.portable import to_builtin_pipeline
from fundcast.ml.weights import (
    MARGIN_PARTS,
    evaluate_weights,
    export_weights,
    build_weights_scorer,
)
from fundcast.operators.preparation import prepare_pending
from fundcast.settings import THRESHOLD, TUNED_REG_PARAM
from fundcast.sources.exports import read_export
from fundcast.sources.tables import validate_overwrite_path, overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringReport:
    """Counts of rows scored and rows skipped due to a null or unseen country or currency."""

    n_scored: int
    n_skipped: int


@dataclass(frozen=True)
class EvaluationReport:
    """The number of skipped rows and the model's metrics on the scored rows."""

    n_skipped: int
    quality: tuning.ModelMetrics


@dataclass(frozen=True)
class ServedModel:
    """A saved pipeline or weights table, with its decision threshold for predicting success.

    ``predict`` returns the rows that it can score, with margin, probability and prediction.
    """

    predict: Callable[[DataFrame], DataFrame]
    threshold: float

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, stop_words: Collection[str]
    ) -> "ServedModel":
        """Load a model. Only weights tables use ``stop_words``; pipelines store their own."""
        if storage.is_pipeline(spark, path):
            model = storage.load_model(spark, path)
            predict = partial(classifier.predict, model, with_margin=True)
            return cls(predict, classifier.model_threshold(model))

        score = build_weights_scorer(storage.read_weights(spark, path), stop_words)
        score_cols = (
            sum(map(F.col, MARGIN_PARTS)).alias("margin"),
            "probability",
            "prediction",
        )
        return cls(
            lambda df: score(df).filter("NOT skipped").select(*df.columns, *score_cols),
            THRESHOLD,
        )


def load_weights(
    spark: SparkSession, model_path: str, stop_words: Collection[str]
) -> tuple[DataFrame, Collection[str], float]:
    """Load the weights, stop words and threshold of a saved logistic regression model.

    Only weights tables use ``stop_words``; pipelines store their own.
    """
    if not storage.is_pipeline(spark, model_path):
        return storage.read_weights(spark, model_path), stop_words, THRESHOLD
    model = storage.load_model(spark, model_path)
    model_stop_words = classifier.feature_stage(model).getStopWords()
    return (
        export_weights(spark, model),
        model_stop_words,
        classifier.model_threshold(model),
    )


def run_scoring(
    spark: SparkSession,
    export: str,
    model_path: str,
    output_path: str,
    stop_words: Collection[str] = (),
    file_format: str = "csv",
    with_margin: bool = False,
) -> ScoringReport:
    """Score the pending campaigns in an export and overwrite ``output_path`` with the results.

    The model is either a saved pipeline or a weights table; only the latter uses ``stop_words``.
    Set ``with_margin`` to also write the raw ``margin`` for each probability.
    """
    pending_df = prepare_pending(
        read_export(spark, export, file_format, schemas.PENDING)
    )
    scored_df = ServedModel.load(spark, model_path, stop_words).predict(pending_df)
    columns = [*schemas.PREDICTIONS.names, *["margin"] * with_margin]
    overwrite_table(scored_df.select(*columns), output_path, [export, model_path])

    n_scored = spark.read.schema(schemas.PREDICTIONS).parquet(output_path).count()
    report = ScoringReport(n_scored, n_skipped=pending_df.count() - n_scored)
    log.info("scored %s: %s", export, report)
    return report


def run_evaluation(
    spark: SparkSession, table: str, model_path: str, stop_words: Collection[str] = ()
) -> EvaluationReport:
    """Evaluate a saved pipeline, or a weights table with ``stop_words``, on a prepared table."""
    prepared_df = read_prepared(spark, table)
    if storage.is_pipeline(spark, model_path):
        model = storage.load_model(spark, model_path)
        [metrics] = tuning.evaluate_models([model], prepared_df)
        n_skipped = classifier.feature_stage(model).labels.count_unknown(prepared_df)
    else:
        weights_df = storage.read_weights(spark, model_path)
        raw_metrics = (
            evaluate_weights(prepared_df, weights_df, stop_words).first().asDict()
        )
        n_skipped = raw_metrics.pop("n_skipped")
        metrics = tuning.ModelMetrics(n_test=raw_metrics.pop("n_scored"), **raw_metrics)

    report = EvaluationReport(n_skipped, metrics)
    log.info("evaluated %s on %s: %s", model_path, table, report)
    return report


def run_weights_export(
    spark: SparkSession,
    table: str,
    output_path: str,
    stop_words: Collection[str],
    reg_param: float = TUNED_REG_PARAM,
) -> None:
    """Fit to convergence on a full prepared table and overwrite the weights at ``output_path``."""
    validate_overwrite_path(spark, output_path, inputs=[table])
    estimator = classifier.converging_classifier(reg_param)
    model = classifier.fit_model(read_prepared(spark, table), stop_words, estimator)
    overwrite_table(export_weights(spark, model), output_path)


def run_portable_export(spark: SparkSession, model_path: str, output_path: str) -> str:
    """Export a model as built-in Spark stages and return the new version's directory."""
    storage.check_model_location(spark, output_path, inputs=[model_path])
    portable_model = to_builtin_pipeline(spark, storage.load_model(spark, model_path))
    return storage.save_model(spark, portable_model, output_path)
