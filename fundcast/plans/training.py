"""Queries that train, tune and evaluate classifiers."""

from dataclasses import astuple
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.jobs.retrain import run_retraining
from fundcast.jobs.score import run_weights_export
from fundcast.jobs.threshold import run_threshold_training
from fundcast.jobs.train import run_training
from fundcast.jobs.workflow import run_workflow
from fundcast.ml import classifier, diagnostics, storage, tuning
from fundcast.ml.classifier import logistic_classifier
from fundcast.ml.features import CampaignFeatures
from fundcast.ml.portable import to_builtin_pipeline
from fundcast.ml.trees import boosted_trees_classifier, fit_boosted_trees
from fundcast.operators import splits
from fundcast.operators.preparation import prepare_finished
from fundcast.settings import TUNED_REG_PARAM
from fundcast.sources.catalog import load, load_corpus, load_stop_words, table_path
from fundcast.sources.export_lines import materialize_export_files
from fundcast.sources.tables import create_small_dataframe
from fundcast.sources.workspace import new_scratch_path

BACKTEST_START = datetime(2023, 1, 1, tzinfo=timezone.utc)


def _predict_test_rows(
    model: PipelineModel, test_df: DataFrame, *extra_columns: str
) -> DataFrame:
    classifier.report_skipped(classifier.feature_stage(model), test_df)
    scored_df = classifier.predict(model, test_df)
    return scored_df.select(
        "project_id", *extra_columns, "final_status", "probability", "prediction"
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unregularized logistic regression and return its test set predictions."""
    prepared_df, stop_words = load_corpus(spark, data_dir)
    train_df, test_df = splits.hash_holdout(prepared_df)
    return _predict_test_rows(
        classifier.fit_model(train_df, stop_words, logistic_classifier()), test_df
    )


def boosted_trees_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the baseline's features and return test set predictions."""
    prepared_df, stop_words = load_corpus(spark, data_dir)
    train_df, test_df = splits.hash_holdout(prepared_df)
    return _predict_test_rows(
        fit_boosted_trees(train_df, stop_words, boosted_trees_classifier()), test_df
    )


def future_launch_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on campaigns launched before 2023 and score those launched from 2023 onwards."""
    prepared_df = prepare_finished(
        load(spark, data_dir, "campaigns_raw"), keep=["launched_at"]
    )
    is_before_cutoff = F.col("launched_at") < int(BACKTEST_START.timestamp())
    stop_words = load_stop_words(spark, data_dir)
    estimator = logistic_classifier(TUNED_REG_PARAM)
    model = classifier.fit_model(
        prepared_df.filter(is_before_cutoff), stop_words, estimator
    )
    return _predict_test_rows(
        model, prepared_df.filter(~is_before_cutoff), "launched_at"
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model's test set predictions before and after a save/load round trip."""
    prepared_df, stop_words = load_corpus(spark, data_dir)
    train_df, test_df = splits.hash_holdout(prepared_df)
    model = classifier.fit_model(
        train_df, stop_words, logistic_classifier(TUNED_REG_PARAM)
    )

    model_path = new_scratch_path(spark, "model")
    storage.save_model(spark, model, model_path)
    reloaded_model = storage.load_model(spark, model_path)
    reg_param, vocab_size = classifier.model_settings(reloaded_model)

    scored_df = classifier.predict(model, test_df).withColumnRenamed(
        "probability", "before"
    )
    return classifier.predict(reloaded_model, scored_df).select(
        "project_id",
        "final_status",
        F.col("before").alias("probability"),
        F.col("probability").alias("reloaded_probability"),
        "prediction",
        F.lit(reg_param).alias("reg_param"),
        F.lit(vocab_size).alias("vocab_size"),
    )


def portable_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a copy of the model saved using only built-in Spark ML stages."""
    prepared_df, stop_words = load_corpus(spark, data_dir)
    train_df, test_df = splits.hash_holdout(prepared_df)
    model = classifier.fit_model(
        train_df, stop_words, logistic_classifier(TUNED_REG_PARAM)
    )

    model_path = new_scratch_path(spark, "portable-model")
    pipeline_dir = storage.save_model(
        spark, to_builtin_pipeline(spark, model), model_path
    )
    scored_df = PipelineModel.load(pipeline_dir).transform(test_df)
    return scored_df.select(
        "project_id",
        "final_status",
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.col("prediction").cast("int"),
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation F1 for all 12 regularization/vocabulary size pairs, flagging the best."""
    prepared_df, stop_words = load_corpus(spark, data_dir)
    split_df = splits.split_fit_validation(splits.hash_split(prepared_df))
    feature_model = CampaignFeatures(stopWords=stop_words).fit(
        splits.filter_split(split_df, splits.FIT)
    )
    trials = tuning.run_grid_search(split_df, feature_model)
    best_trial = tuning.select_best_trial(trials)
    return create_small_dataframe(
        spark,
        [(*astuple(trial), trial is best_trial) for trial in trials],
        "reg_param double, vocab_size int, n_validation bigint, f1 double, is_best boolean",
    )


def train_and_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return one row of metrics each for the baseline and tuned models."""
    input_path = table_path(data_dir, "campaigns_prepared")
    model_path = new_scratch_path(spark, "model")
    report = run_training(
        spark, input_path, model_path, load_stop_words(spark, data_dir)
    )
    return create_small_dataframe(
        spark,
        [
            (
                name,
                model.reg_param,
                model.vocab_size,
                report.n_train,
                *astuple(model.quality),
            )
            for name, model in {
                "baseline": report.baseline,
                "tuned": report.tuned,
            }.items()
        ],
        "model_name string, reg_param double, vocab_size int, n_train bigint, n_test bigint, "
        "tn bigint, fp bigint, fn bigint, tp bigint, f1 double, auc double",
    )


def prepare_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw export, train and save a tuned model, and return a one-row summary."""
    output_dir = new_scratch_path(spark, "workflow")
    report = run_workflow(
        spark,
        export=table_path(data_dir, "campaigns_raw"),
        table=f"{output_dir}/prepared",
        model_path=f"{output_dir}/model",
        stop_words=load_stop_words(spark, data_dir),
        file_format="parquet",
    )
    row_counts = report.preparation
    tuned = report.training.tuned
    summary = (
        *(row_counts.n_raw, row_counts.n_prepared, row_counts.n_successful),
        *(report.training.n_train, tuned.quality.n_test),
        *(tuned.reg_param, tuned.vocab_size, tuned.quality.f1, tuned.quality.auc),
    )
    return create_small_dataframe(
        spark,
        [summary],
        "n_raw bigint, n_prepared bigint, n_successful bigint, n_train bigint, n_test bigint, "
        "reg_param double, vocab_size int, f1 double, auc double",
    )


def train_with_tuned_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from CSV exports, tuning its threshold on the validation set.

    Return each row's prediction along with its split and margin.
    """
    input_path = materialize_export_files(load(spark, data_dir, "export_lines"))
    stop_words = load_stop_words(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    result = run_threshold_training(spark, input_path, model_path, stop_words, "csv-lf")
    input_columns = "project_id", "final_status", "country2", "currency2"
    output_columns = "side", "margin", "probability", "threshold", "prediction"
    return result.predictions().select(*input_columns, *output_columns)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored and retrained models on one test set and flag the one left in service."""
    input_path = table_path(data_dir, "campaigns_prepared")
    model_path = new_scratch_path(spark, "model")
    storage.save_weights(load(spark, data_dir, "model_weights"), model_path)
    report = run_retraining(
        spark, input_path, model_path, load_stop_words(spark, data_dir)
    )
    stored = report.stored
    retrained = report.retrained
    return create_small_dataframe(
        spark,
        [
            ("stored", stored.n_skipped, *astuple(stored.quality), not report.promoted),
            (
                "retrained",
                retrained.n_skipped,
                *astuple(retrained.quality),
                report.promoted,
            ),
        ],
        "model_name string, n_skipped bigint, n_test bigint, tn bigint, fp bigint, fn bigint, "
        "tp bigint, f1 double, auc double, in_service boolean",
    )


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tuned classifier's F1 and AUC with deterministic five-fold cross-validation."""
    return tuning.cross_validate(*load_corpus(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the text, numeric and categorical feature groups separately and combined."""
    prepared_df, stop_words = load_corpus(spark, data_dir)
    return tuning.compare_feature_groups(*splits.hash_holdout(prepared_df), stop_words)


def export_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sparse classifier to convergence and export a table of weights by feature name."""
    input_path = table_path(data_dir, "campaigns_prepared")
    output_path = new_scratch_path(spark, "weights")
    run_weights_export(spark, input_path, output_path, load_stop_words(spark, data_dir))
    return spark.read.schema(schemas.MODEL_WEIGHTS).parquet(output_path)


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model fit and sparsity across the four L1 penalties in the tuning grid."""
    return diagnostics.penalty_path(*load_corpus(spark, data_dir))


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training objective per iteration to check convergence within 20 iterations."""
    return diagnostics.loss_history(*load_corpus(spark, data_dir))


def numeric_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how campaign duration, preparation time and goal affect the odds of success."""
    return diagnostics.fit_numeric_log_odds(load(spark, data_dir, "campaigns_prepared"))
