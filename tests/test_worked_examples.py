"""Operator tests on small inputs with hand-computed expected results."""

import math

import pytest

from fundcast import schemas
from fundcast.ml.diagnostics import slot_statistics
from fundcast.ml.features import CampaignFeatures
from fundcast.ml.weights import count_skip_reasons
from fundcast.operators import comparison, profiling, splits, terms, validation
from fundcast.operators.categories import LabelIndex, count_labels, one_hot_encode
from fundcast.operators.evaluation import compute_class_metrics
from fundcast.sources.tables import read_stop_words, create_small_dataframe
from tests.comparing import assert_same_rows
from tests.samples import WEIGHTS, prepared, raw, score, table, update, write_table


@pytest.fixture(scope="module")
def campaigns(spark):
    rows = [
        prepared(goal=10, text="lamp lamp the sun"),
        prepared(goal=30, final_status=0, text="lamp"),
        prepared(
            project_id="pj2", goal=-1, country2="GB", currency2="GBP", text="sun moon"
        ),
        prepared(project_id=None, goal=30, final_status=0, country2=None, text="the"),
    ]
    return table(spark, schemas.PREPARED, rows)


def test_schema_and_numeric_profiles(campaigns):
    assert_same_rows(
        profiling.describe_schema(campaigns.select("goal", "text")),
        [("goal", 1, "int", 2, 4), ("text", 2, "string", 2, 4)],
    )
    assert_same_rows(
        profiling.describe_numbers(campaigns, ["goal"], marker=-1),
        [("goal", 1, 3, 70 / 3, math.sqrt(400 / 3), 10, 30)],
    )


def test_top_values_and_code_pairs(spark, campaigns):
    assert_same_rows(
        profiling.get_top_values(campaigns, {"goal": 1, "country2": 2}),
        [("goal", 1, "30", 2), ("country2", 1, "US", 2), ("country2", 2, None, 1)],
    )
    shifted_df = table(
        spark, schemas.RAW, [raw(country="False", currency="GB")] * 2 + [raw()]
    )
    assert_same_rows(
        profiling.get_top_code_pairs(shifted_df, 1),
        [("raw", 1, "False", "GB", 2), ("repaired", 1, "GB", None, 2)],
    )


def test_duplicate_keys_and_success_rates(campaigns):
    duplicated_df = campaigns.union(campaigns.filter("goal = 30"))
    assert_same_rows(
        profiling.find_duplicate_keys(duplicated_df, "project_id"), [("pj1", 3, 2)]
    )
    assert_same_rows(
        profiling.compute_success_rates(campaigns, ["country2"]),
        [("US", 2, 1, 0.5, 20.0), ("GB", 1, 1, 1.0, None), (None, 1, 0, 0.0, 30.0)],
    )


def test_cleaning_audit_counts_repairs_only_for_retained_rows(spark):
    rows = [
        raw(country="False", currency="US", goal="x"),
        raw(country=None, name=None, created_at=None, goal=None),
        raw(final_status="2", goal=None),
    ]
    audit_df = validation.audit_cleaning(table(spark, schemas.RAW, rows))
    assert_same_rows(audit_df, [(3, 2, 1, 1, 1, 1, 2, 1, 0, 1)])


def test_compares_csv_read_modes_per_file(spark):
    lines = [(1, 14, "1"), (1, 3, None), (1, 15, "7"), (1, 16, "0")]
    lines_df = create_small_dataframe(
        spark, lines, "file_id long, n_fields int, final_status string"
    )
    records_df = create_small_dataframe(
        spark, [(1, "1")] * 3, "file_id long, final_status string"
    )
    assert_same_rows(
        validation.compare_csv_read_modes(
            spark.range(2).toDF("file_id"), lines_df, records_df
        ),
        [(0, 0, 0, 0, 0, 0, 0), (1, 4, 1, 2, 3, 2, 3)],
    )


def test_term_counts_coverage_and_success_rates(campaigns):
    vocabulary = terms.fit_vocabulary(campaigns, ["the"], size=2)
    assert_same_rows(
        terms.build_document_term_matrix(campaigns, vocabulary).select(
            "goal", "term", "term_index", "tf"
        ),
        [(10, "lamp", 0, 2), (10, "sun", 1, 1), (30, "lamp", 0, 1), (-1, "sun", 1, 1)],
    )
    assert_same_rows(
        terms.compute_vocabulary_coverage(
            terms.tokenize(campaigns, ["the"]), vocabulary, [1, 9]
        ),
        [(1, 1, 6, 3, 2, 3 / 6), (9, 2, 6, 5, 1, 5 / 6)],
    )
    assert_same_rows(
        terms.compute_term_success_rates(campaigns, ["the"], size=2),
        [("lamp", 2, 1, 0.5, 1.0), ("sun", 2, 2, 1.0, 2.0)],
    )


def test_supports_large_stop_word_lists(spark, campaigns, tmp_path):
    word_rows = [{"word": word} for word in ("THE", "sun", *map(str, range(150_000)))]
    stop_words = read_stop_words(
        spark, write_table(tmp_path / "words", schemas.STOP_WORDS, word_rows)
    )
    assert_same_rows(
        terms.compute_term_statistics(campaigns, stop_words),
        [("lamp", 3, 2), ("moon", 1, 1)],
    )


def test_one_hot_vectors_and_feature_statistics(campaigns):
    encoded_df = one_hot_encode(
        campaigns, LabelIndex.from_counts(count_labels(campaigns))
    )
    assert_same_rows(
        encoded_df.select("goal", "country_index", "country_vector"),
        [(10, 0, [1.0]), (30, 0, [1.0]), (-1, 1, [0.0])],
    )
    feature_stats_df = slot_statistics(
        CampaignFeatures(stopWords=["the"]).fit(campaigns), campaigns
    )
    idf = math.log(5 / 3)
    assert_same_rows(
        feature_stats_df.filter("feature IN ('lamp', 'US')"),
        [
            (0, "term", "lamp", 2, idf, idf),
            (6, "country", "US", 2, 2 / 3, math.sqrt(1 / 3)),
        ],
    )


def test_counts_skip_reasons(spark, campaigns):
    assert_same_rows(
        count_skip_reasons(
            campaigns.replace("US", "FR"), table(spark, schemas.MODEL_WEIGHTS, WEIGHTS)
        ),
        [
            ("unseen_country", "FR", 2, 0.5),
            ("unseen_currency", "GBP", 1, 0.25),
            ("null_country", None, 1, 0.25),
        ],
    )


def test_class_balance_and_metrics(spark):
    rows = [("train", 0, 0.1), ("train", 0, 0.5), ("train", 1, 0.9), ("test", 1, 0.8)]
    scores_df = create_small_dataframe(
        spark, rows, "side string, final_status int, probability double"
    )
    assert_same_rows(
        splits.compute_class_balance(scores_df),
        [
            ("train", 0, 2, 2 / 3, 1.0),
            ("train", 1, 1, 1 / 3, 0.5),
            ("test", 1, 1, 1.0, 0.5),
        ],
    )
    assert_same_rows(
        compute_class_metrics(scores_df),
        [
            (0, 2, 1, 1, 1.0, 0.5, 2 / 3, 11 / 15),
            (1, 2, 3, 2, 2 / 3, 1.0, 0.8, 11 / 15),
        ],
    )


def test_model_ranking_pairwise_comparison_and_evaluation(spark):
    rows = [
        score(1, 0.1, 1, project_id="a"),
        score(2, 0.9, 1, project_id="a"),
        score(3, 0.9, 0, project_id="b"),
        score(4, 0.9, 1, project_id="a", model_id=2),
        score(5, 0.1, 0, project_id="b", model_id=2),
    ]
    scores_df = table(spark, schemas.SCORES, rows)
    runs_df = create_small_dataframe(
        spark, [(n, "candidate", 0.1, 5) for n in (1, 2, 3)], schemas.MODEL_RUNS
    )
    assert_same_rows(
        comparison.rank_candidates(scores_df, runs_df).drop("reg_param", "vocab_size"),
        [(1, 3, 1 / 3, False), (2, 2, 1.0, True), (3, 0, None, False)],
    )
    assert_same_rows(
        comparison.compare_models_pairwise(scores_df, runs_df), [(1, 2, 2, 1, 0, 1, 0)]
    )
    updates = [
        update(2, 1, project_id="a", final_status="0"),
        update(1, 2, project_id="a"),
    ]
    assert_same_rows(
        comparison.evaluate_first_scores(
            scores_df, table(spark, schemas.UPDATES, updates)
        ),
        [(1, 2, 1, 0, 0, 1, 0, 0.0), (2, 2, 1, 0, 0, 0, 1, 1.0)],
    )
