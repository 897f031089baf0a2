"""Train and save a classifier from an export, tuning its threshold on a validation set."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.ml import classifier, storage, tuning
from fundcast.operators import splits
from fundcast.operators.preparation import prepare_finished
from fundcast.operators.roc import find_best_threshold
from fundcast.settings import SEED, TUNED_REG_PARAM
from fundcast.sources.exports import read_export
from fundcast.sources.workspace import scratch_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ThresholdFit:
    """The saved model and the prepared rows, with each row's split assignment in ``side``."""

    model: PipelineModel
    split: DataFrame

    @property
    def threshold(self) -> float:
        return classifier.model_threshold(self.model)

    def test_quality(self) -> tuning.ModelMetrics:
        return tuning.evaluate_models(
            [self.model], splits.filter_split(self.split, splits.TEST)
        )[0]

    def predictions(self) -> DataFrame:
        """Return all rows with the threshold, margin, probability and prediction.

        Skipped rows have a null margin, probability and prediction.
        """
        scored_df = classifier.predict(self.model, self.split, with_margin=True)
        skipped_df = classifier.feature_stage(self.model).labels.unknown(self.split)
        combined_df = scored_df.unionByName(skipped_df, allowMissingColumns=True)
        return combined_df.withColumn("threshold", F.lit(self.threshold))


def run_threshold_training(
    spark: SparkSession,
    export: str,
    model_path: str,
    stop_words: Collection[str],
    file_format: str = "csv",
    reg_param: float = TUNED_REG_PARAM,
    seed: int = SEED,
) -> ThresholdFit:
    """Fit on 70% of the training rows, tune the threshold on the rest, and save the model.

    The threshold maximises weighted F1 and is clamped to a minimum of 0. The default is kept if no
    validation row can be scored. The hash split's test set is held out from fitting and tuning.
    """
    storage.check_model_location(spark, model_path, inputs=[export])
    prepared_df = prepare_finished(read_export(spark, export, file_format))
    split_df = splits.split_fit_validation(
        splits.hash_split(prepared_df, seed=seed), seed=seed
    )
    estimator = classifier.logistic_classifier(reg_param)
    model = classifier.fit_model(
        splits.filter_split(split_df, splits.FIT), stop_words, estimator
    )

    validation_df = classifier.predict(
        model, splits.filter_split(split_df, splits.VALIDATION)
    )
    with scratch_table(
        validation_df.select("final_status", "probability")
    ) as scores_df:
        if not scores_df.isEmpty():
            model = classifier.with_threshold(
                model, max(find_best_threshold(scores_df).first().threshold, 0.0)
            )

    storage.save_model(spark, model, model_path)
    log.info(
        "saved %s with the threshold %s", model_path, classifier.model_threshold(model)
    )
    return ThresholdFit(model, split_df)
