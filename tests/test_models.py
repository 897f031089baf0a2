"""Tests for model training, tuning, saving and scoring on a small dataset with a known signal."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.ml import classifier, diagnostics, storage, tuning
from fundcast.ml.classifier import fit_model, logistic_classifier, predict
from fundcast.ml.features import CampaignFeatures
from fundcast.ml.portable import to_builtin_pipeline
from fundcast.ml.trees import boosted_trees_classifier, fit_boosted_trees
from fundcast.ml.weights import MAX_BROADCAST_BYTES, export_weights, score_with_weights
from fundcast.operators import splits
from fundcast.plans import preparation, training
from fundcast.sources.files import Location
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.samples import (
    STOP_WORDS,
    WEIGHTS,
    learnable,
    prepared,
    table,
    write_data_folder,
    write_table,
)

DUPLICATE_ROW = prepared(goal=-1, final_status=0, text="w1 " * 50)
ROWS = [
    *learnable(600),
    prepared(project_id=None, text=""),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
]
NAMES, MATRIX, OUTCOMES = by_hand.build_feature_matrix(ROWS, STOP_WORDS)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    stop_words = [{"word": word} for word in STOP_WORDS]
    folder = tmp_path_factory.mktemp("learnable")
    return write_data_folder(folder, campaigns_prepared=ROWS, stop_words=stop_words)


@pytest.fixture(scope="module")
def campaigns(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/campaigns_prepared.parquet")


@pytest.fixture(scope="module")
def model(campaigns):
    return fit_model(campaigns, STOP_WORDS, logistic_classifier(0.001))


def collect_predictions(model, df) -> list[tuple[int, float]]:
    return predict(model, df).select("final_status", "probability").collect()


def test_predictions_match_values_computed_from_coefficients(campaigns, model):
    lr_model = classifier.classifier_stage(model)
    margins = MATRIX @ lr_model.coefficients.toArray() + lr_model.intercept
    probabilities = by_hand.sigmoid(margins)
    assert_same_rows(
        predict(model, campaigns, with_margin=True).select(
            "margin", "probability", "prediction"
        ),
        zip(
            margins.tolist(),
            probabilities.tolist(),
            (probabilities > 0.3).astype(int).tolist(),
        ),
    )


def test_stages_work_in_standard_pipeline_after_job_runs(
    spark, odd_dir, campaigns, model
):
    preparation.prepare_campaigns(spark, odd_dir)
    stages = [CampaignFeatures(stopWords=STOP_WORDS), logistic_classifier(0.001)]
    predictions_df = Pipeline(stages=stages).fit(campaigns).transform(campaigns)
    assert_same_rows(
        predictions_df.select("project_id", F.col("prediction").cast("int")),
        predict(model, campaigns).select("project_id", "prediction"),
    )


def test_portable_model_uses_builtin_stages_and_matches_original(
    spark, campaigns, model, tmp_path
):
    model_dir = storage.save_model(
        spark, to_builtin_pipeline(spark, model), str(tmp_path / "model")
    )
    loaded_model = PipelineModel.load(model_dir)
    assert all(
        type(stage).__module__.startswith("pyspark.ml.")
        for stage in loaded_model.stages
    )
    rows = loaded_model.transform(campaigns).collect()
    portable_predictions = [
        (row.final_status, float(row.probability[1])) for row in rows
    ]
    assert_same_rows(portable_predictions, collect_predictions(model, campaigns))


@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_exported_weights_reproduce_model_probabilities(
    spark, campaigns, model, max_bytes
):
    result_df = score_with_weights(
        campaigns, export_weights(spark, model), STOP_WORDS, max_bytes
    )
    scored_df = result_df.filter("NOT skipped").select("final_status", "probability")
    assert_same_rows(scored_df, collect_predictions(model, campaigns))


@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_unmatched_weights_do_not_affect_scores(spark, max_bytes):
    rows = [
        prepared(text="THE solar Lamp, lamp two words unknown"),
        prepared(country2="FR"),
    ]
    weights_df = table(spark, schemas.MODEL_WEIGHTS, WEIGHTS)
    result_df = score_with_weights(
        table(spark, schemas.PREPARED, rows), weights_df, ["the"], max_bytes
    )
    margin = 0.2 * 1.5 - 2 * 0.1 * 0.5 - 5000e-4 - 30 * 0.01 + 0.25 + 0.1 - 0.4
    assert_same_rows(
        result_df.select("skipped", "probability", "prediction"),
        [(False, 1 / (1 + math.exp(-margin)), 1), (True, None, None)],
    )


def test_exported_weights_minimize_l1_objective(spark, data_dir):
    rows = training.export_model_weights(spark, data_dir).collect()
    weight_map = {(row.kind, row.feature): row.weight for row in rows}
    assert all((row.idf is None) == (row.kind != "term") for row in rows)

    weights = np.array([weight_map.pop(name) for name in NAMES])
    loss = by_hand.log_loss(
        MATRIX @ weights + weight_map.pop(("intercept", "intercept")), OUTCOMES
    )
    objective = loss + 0.001 * np.abs(weights) @ MATRIX.std(axis=0, ddof=1)
    assert objective == pytest.approx(
        by_hand.minimize_l1_objective(MATRIX, OUTCOMES, 0.001), rel=1e-4
    )
    assert sorted((kind, weight) for (kind, _), weight in weight_map.items()) == [
        ("country", 0.0),
        ("currency", 0.0),
    ]


def test_regularization_path_minimizes_objective_for_each_reg_param(spark, data_dir):
    path = sorted(training.regularization_path(spark, data_dir).collect())
    for point in path:
        optimum = by_hand.minimize_l1_objective(MATRIX, OUTCOMES, point.reg_param)
        assert (point.n_rows, point.objective) == (
            len(OUTCOMES),
            pytest.approx(optimum, rel=1e-4),
        )
    assert (
        path[0].n_nonzero
        > path[1].n_nonzero
        > path[2].n_nonzero
        > path[3].n_nonzero
        == 0
    )
    assert path[0].log_loss < path[0].objective
    assert path[3].log_loss == pytest.approx(by_hand.entropy(OUTCOMES))


def test_training_objective_starts_at_label_entropy_and_decreases(spark, data_dir):
    iterations, objectives = zip(
        *sorted(training.training_loss_history(spark, data_dir).collect())
    )
    assert iterations == tuple(range(len(iterations))) and len(iterations) <= 21
    assert objectives[0] == pytest.approx(by_hand.entropy(OUTCOMES))
    assert list(objectives) == sorted(objectives, reverse=True)
    assert objectives[-1] < 0.95 * objectives[0]


@pytest.mark.parametrize("folder", ["data_dir", "sample_dir"])
def test_numeric_weights_match_maximum_likelihood_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = spark.read.parquet(f"{data_dir}/campaigns_prepared.parquet")
    values = np.array(df.select("final_status", *schemas.NUMERIC_FEATURES).collect())
    expected = by_hand.fit_maximum_likelihood(values[:, 1:], values[:, 0])

    weight_rows = training.numeric_feature_model(spark, data_dir).collect()
    assert [row.feature for row in weight_rows] == [
        "intercept",
        *schemas.NUMERIC_FEATURES,
    ]
    np.testing.assert_allclose([row.weight for row in weight_rows], expected, rtol=1e-8)


def test_grid_search_matches_independent_fits(campaigns):
    split_df = splits.split_fit_validation(splits.hash_split(campaigns))
    fit_df = splits.filter_split(split_df, splits.FIT)
    features = CampaignFeatures(stopWords=STOP_WORDS).fit(fit_df)
    trials = tuning.run_grid_search(
        split_df, features, tuning.HyperparameterGrid([0.01], [1, 1000])
    )
    for trial in trials:
        ref_model = fit_model(
            fit_df, STOP_WORDS, logistic_classifier(0.01), trial.vocab_size
        )
        predictions = collect_predictions(
            ref_model, splits.filter_split(split_df, splits.VALIDATION)
        )
        assert trial.n_validation == len(predictions)
        assert trial.f1 == pytest.approx(by_hand.weighted_f1(predictions))
    assert tuning.select_best_trial(trials).vocab_size == 1000


def test_select_best_trial_returns_first_on_tie():
    trials = [
        tuning.Trial(1.0, 5),
        tuning.Trial(0.1, 5, 9, 0.7),
        tuning.Trial(0.01, 5, 9, 0.7),
    ]
    assert tuning.select_best_trial(trials) is trials[1]


def test_cross_validation_scores_fold_with_model_trained_on_other_folds(campaigns):
    result = sorted(tuning.cross_validate(campaigns, STOP_WORDS, n_folds=3).collect())
    folds_df = splits.assign_hash_folds(campaigns, 3)
    train_df = folds_df.filter("fold != 1")
    ref_model = fit_model(train_df, STOP_WORDS, logistic_classifier(0.001))
    predictions = collect_predictions(ref_model, folds_df.filter("fold = 1"))
    metrics = by_hand.weighted_f1(predictions), by_hand.auc(predictions)
    assert tuple(result[1]) == pytest.approx(
        (1, train_df.count(), len(predictions), *metrics)
    )


def test_folds_without_training_or_test_rows_have_no_metrics(spark):
    single_campaign_df = table(
        spark, schemas.PREPARED, [prepared(), prepared(final_status=0)]
    )
    result_df = tuning.cross_validate(single_campaign_df, STOP_WORDS, n_folds=2).drop(
        "fold"
    )
    assert_same_rows(result_df, [(0, 0, None, None), (2, 0, None, None)])


def test_boosted_trees_vocab_includes_rare_terms(campaigns):
    rare_terms_df = campaigns.withColumn("text", F.concat_ws(" ", "text", "project_id"))
    gbt_model = fit_boosted_trees(
        rare_terms_df, STOP_WORDS, boosted_trees_classifier(n_trees=1, depth=2)
    )
    full_features = CampaignFeatures(stopWords=STOP_WORDS).fit(rare_terms_df)
    assert classifier.feature_stage(gbt_model).getTerms() == full_features.getTerms()


def test_portable_model_handles_high_cardinality_and_long_labels(spark, tmp_path):
    countries = [*map(str, range(20_000)), "x" * 5000]
    rows = [
        prepared(country2=label, final_status=n % 2)
        for n, label in enumerate(countries)
    ]
    df = spark.read.parquet(write_table(tmp_path / "junk", schemas.PREPARED, rows))
    fitted_model = fit_model(df, STOP_WORDS, logistic_classifier().setMaxIter(1))
    predictions_df = to_builtin_pipeline(spark, fitted_model).transform(df)
    actual_df = predictions_df.select(
        "final_status", vector_to_array(F.col("probability"))[1]
    )
    assert_same_rows(actual_df, collect_predictions(fitted_model, df))


def test_reduced_vocab_fit_on_stored_vectors_matches_independent_fit(campaigns, model):
    features = classifier.feature_stage(model)
    estimator = logistic_classifier(0.01)
    with classifier.stored_vectors(campaigns, features) as vectors:
        reduced_model = classifier.fit_with_reduced_vocab(
            vectors, features, estimator, vocab_size=3
        )
    ref_model = fit_model(campaigns, STOP_WORDS, estimator, vocab_size=3)
    assert_same_rows(
        collect_predictions(reduced_model, campaigns),
        collect_predictions(ref_model, campaigns),
    )


def test_interrupted_save_preserves_previous_model(spark, model, tmp_path, stop_at):
    path = str(tmp_path / "model")
    new_model = classifier.with_threshold(model, 0.6)
    storage.save_model(spark, model, path)
    stop_at(Location, "write_text")
    with pytest.raises(InterruptedError):
        storage.save_model(spark, new_model, path)
    assert classifier.model_threshold(storage.load_model(spark, path)) == 0.3

    storage.save_model(spark, new_model, path)
    assert classifier.model_threshold(storage.load_model(spark, path)) == 0.6


@pytest.mark.parametrize("outcome", [0, 1])
def test_single_class_model_always_predicts_that_class(campaigns, outcome):
    df = campaigns.filter(F.col("final_status") == outcome)
    fitted_model = fit_model(df, STOP_WORDS, logistic_classifier())
    assert set(collect_predictions(fitted_model, df)) == {(outcome, float(outcome))}


def test_fit_raises_when_all_countries_are_null(campaigns):
    with pytest.raises(ValueError, match="no training row"):
        diagnostics.loss_history(campaigns.filter("country2 IS NULL"), STOP_WORDS)
