"""Tests for the output rows and holdout metrics of model training queries."""

from collections import Counter
from itertools import product
from statistics import mean

import pytest

from fundcast import settings
from fundcast.operators.preparation import prepare_pending
from fundcast.operators.splits import hash_holdout
from fundcast.plans import exports, scoring, training
from fundcast.sources.catalog import load
from tests import by_hand


def filter_scorable_rows(train_df, df) -> list:
    """Return rows whose country and currency appear in training rows with a non-null country."""
    train_rows = [row for row in train_df.collect() if row.country2 is not None]
    countries = {row.country2 for row in train_rows}
    currencies = {row.currency2 for row in train_rows}
    return [
        r for r in df.collect() if r.country2 in countries and r.currency2 in currencies
    ]


@pytest.fixture(scope="module")
def campaigns(spark, sample_dir):
    return load(spark, sample_dir, "campaigns_prepared")


@pytest.fixture(scope="module")
def held_out(campaigns) -> Counter:
    return Counter(
        (row.project_id, row.final_status)
        for row in filter_scorable_rows(*hash_holdout(campaigns))
    )


def assert_better_than_chance(rows, min_auc: float = 0.55) -> None:
    assert all(0 <= row.probability <= 1 for row in rows)
    assert all(row.prediction == (row.probability > 0.3) for row in rows)
    assert by_hand.auc((row.final_status, row.probability) for row in rows) > min_auc


@pytest.mark.parametrize(
    "query",
    [
        training.baseline_predictions,
        training.boosted_trees_predictions,
        training.portable_model_predictions,
    ],
)
def test_predicts_every_scorable_holdout_row(spark, sample_dir, held_out, query):
    rows = query(spark, sample_dir).collect()
    assert Counter((row.project_id, row.final_status) for row in rows) == held_out
    assert_better_than_chance(rows)


def test_boosted_trees_exceed_min_auc_on_large_sample(spark, large_sample_dir):
    rows = training.boosted_trees_predictions(spark, large_sample_dir).collect()
    assert_better_than_chance(rows, 0.65)


def test_tuned_threshold_maximizes_validation_f1(spark, large_sample_dir):
    rows = training.train_with_tuned_threshold(spark, large_sample_dir).collect()
    fit_rows = [row for row in rows if row.side == "fit" and row.country2 is not None]
    countries = {row.country2 for row in fit_rows}
    currencies = {row.currency2 for row in fit_rows}
    [threshold] = {row.threshold for row in rows}
    assert (
        len(rows) == exports.prepare_campaigns_from_csv(spark, large_sample_dir).count()
    )
    for row in rows:
        if row.country2 in countries and row.currency2 in currencies:
            assert row.probability == pytest.approx(by_hand.sigmoid(row.margin))
            assert row.prediction == (row.probability > threshold)
        else:
            assert (row.margin, row.probability, row.prediction) == (None, None, None)

    def get_labeled_scores(*split_names: str) -> list[tuple[int, float]]:
        scored_rows = (
            row for row in rows if row.side in split_names and row.margin is not None
        )
        return [(row.final_status, row.probability) for row in scored_rows]

    validation_scores = get_labeled_scores("validation")
    best_f1 = max(
        by_hand.weighted_f1(validation_scores, candidate)
        for _, candidate in validation_scores
    )
    assert by_hand.weighted_f1(validation_scores, threshold) == pytest.approx(
        best_f1, abs=1e-12
    )
    assert by_hand.auc(get_labeled_scores("validation", "test")) > 0.57


def test_model_with_higher_f1_is_selected_for_serving(spark, large_sample_dir):
    retrained, stored = sorted(
        training.retrain_and_promote(spark, large_sample_dir).collect()
    )
    assert retrained.n_test == stored.n_test and retrained.auc > 0.62
    assert retrained.in_service == (retrained.f1 > stored.f1) != stored.in_service


def test_reloaded_model_preserves_params_and_probabilities(spark, large_sample_dir):
    rows = training.model_save_reload(spark, large_sample_dir).collect()
    campaigns = load(spark, large_sample_dir, "campaigns_prepared").drop("text")
    assert len(rows) == len(filter_scorable_rows(*hash_holdout(campaigns)))
    assert all(row.probability == row.reloaded_probability for row in rows)
    assert {(row.reg_param, row.vocab_size) for row in rows} == {(0.001, 20000)}
    assert_better_than_chance(rows, 0.62)


def test_backtest_predicts_only_launches_from_cutoff_onward(spark, large_sample_dir):
    rows = training.future_launch_backtest(spark, large_sample_dir).collect()
    assert min(row.launched_at for row in rows) >= 1_672_531_200
    assert_better_than_chance(rows, 0.6)


def test_grid_search_selects_one_best_model_on_shared_validation_set(
    spark, large_sample_dir
):
    rows = sorted(training.grid_search(spark, large_sample_dir).collect())
    campaigns = load(spark, large_sample_dir, "campaigns_prepared")
    param_grid = product(settings.GRID_REG_PARAMS, settings.GRID_VOCAB_SIZES)
    assert [(row.reg_param, row.vocab_size) for row in rows] == list(param_grid)
    [n_validation] = {row.n_validation for row in rows}
    assert n_validation == pytest.approx(0.9 * 0.3 * campaigns.count(), rel=0.1)
    assert [row.f1 for row in rows if row.is_best] == [max(row.f1 for row in rows)]
    assert max(row.f1 for row in rows) > 0.6


def test_baseline_and_tuned_models_are_evaluated_on_same_rows(spark, large_sample_dir):
    baseline, tuned = sorted(training.train_and_tune(spark, large_sample_dir).collect())
    n_rows = load(spark, large_sample_dir, "campaigns_prepared").count()
    assert baseline[:3] == ("baseline", 0.0, 20000)
    assert baseline.n_train == tuned.n_train == pytest.approx(0.9 * n_rows, rel=0.01)
    assert baseline.n_test == tuned.n_test < n_rows - tuned.n_train
    for row in (baseline, tuned):
        confusion_matrix = Counter(
            {(0, 0): row.tn, (0, 1): row.fp, (1, 0): row.fn, (1, 1): row.tp}
        )
        assert confusion_matrix.total() == row.n_test
        assert row.f1 == pytest.approx(by_hand.weighted_f1(confusion_matrix.elements()))
    assert tuned.auc > max(baseline.auc, 0.62) and baseline.auc > 0.55


def test_prepare_then_train_handles_edge_case_rows(spark, odd_dir):
    [row] = training.prepare_then_train(spark, odd_dir).collect()
    assert (row.n_raw, row.n_prepared, row.n_successful) == (18, 14, 12)
    assert row.n_train + row.n_test <= row.n_prepared
    assert row.reg_param in settings.GRID_REG_PARAMS
    assert row.vocab_size in settings.GRID_VOCAB_SIZES


def test_every_cross_validation_fold_beats_chance(spark, large_sample_dir):
    rows = sorted(training.cross_validate_model(spark, large_sample_dir).collect())
    campaigns = load(spark, large_sample_dir, "campaigns_prepared")
    assert [row.fold for row in rows] == [0, 1, 2, 3, 4]
    assert sum(row.n_train for row in rows) == 4 * campaigns.count()
    assert min(row.auc for row in rows) > 0.62


def test_text_and_numeric_features_outperform_categorical_features(
    spark, large_sample_dir
):
    rows = training.feature_group_ablation(spark, large_sample_dir).collect()
    auc_by_group = {row.feature_group: row.auc for row in rows}
    assert len({(row.n_train, row.n_test) for row in rows}) == 1
    assert auc_by_group["all"] > 0.62
    assert min(auc_by_group["text"], auc_by_group["numbers"]) > max(
        auc_by_group["categories"], 0.58
    )


def test_pending_campaigns_get_plausible_probabilities(spark, large_sample_dir):
    train_df = load(spark, large_sample_dir, "campaigns_prepared").drop("text")
    pending_df = prepare_pending(load(spark, large_sample_dir, "campaigns_pending"))
    rows = scoring.train_and_predict_pending(spark, large_sample_dir).collect()

    expected_ids = Counter(
        row.project_id for row in filter_scorable_rows(train_df, pending_df)
    )
    assert Counter(row.project_id for row in rows) == expected_ids
    success_rate = train_df.filter("final_status = 1").count() / train_df.count()
    assert mean(row.probability for row in rows) == pytest.approx(
        success_rate, abs=0.08
    )
