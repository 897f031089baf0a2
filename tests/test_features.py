"""Tests for the feature stages against a Python reference and built-in Spark ML stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.ml.features import CampaignFeatures, CampaignFeaturesModel
from fundcast.operators.categories import (
    MAX_FREQUENT_LABELS,
    LabelIndex,
    count_labels,
    index_labels_by_frequency,
)
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.samples import EDGE_CASE_PREPARED, STOP_WORDS, prepared, table


@pytest.fixture(scope="module")
def campaigns(spark):
    return table(spark, schemas.PREPARED, EDGE_CASE_PREPARED)


@pytest.fixture(scope="module")
def features(campaigns):
    return CampaignFeatures(stopWords=STOP_WORDS).fit(campaigns)


def collect_dense_matrix(df, column: str = "features") -> np.ndarray:
    return np.array([vector.toArray() for (vector,) in df.select(column).collect()])


def test_feature_slots_and_values_match_reference(campaigns, features):
    names, matrix, _ = by_hand.build_feature_matrix(EDGE_CASE_PREPARED, STOP_WORDS)
    assert_same_rows(
        features.slots(), [(slot, *name) for slot, name in enumerate(names)]
    )
    np.testing.assert_allclose(
        collect_dense_matrix(features.transform(campaigns)), matrix, rtol=1e-12
    )


def test_tfidf_and_label_indexes_match_spark_ml(campaigns, features):
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+"),
        StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=STOP_WORDS),
        CountVectorizer(inputCol="terms", outputCol="counts"),
        IDF(inputCol="counts", outputCol="tfidf"),
        StringIndexer(inputCol="country2", outputCol="index", handleInvalid="skip"),
    ]
    builtin_model = Pipeline(stages=stages).fit(campaigns)
    expected_df = builtin_model.transform(campaigns)
    vocabulary = builtin_model.stages[2].vocabulary

    assert sorted(vocabulary) == sorted(features.getTerms())
    slots = [features.getTerms().index(term) for term in vocabulary]
    weights = collect_dense_matrix(features.transform(campaigns))[:, slots]
    np.testing.assert_allclose(
        weights, collect_dense_matrix(expected_df, "tfidf"), rtol=1e-12
    )
    assert_same_rows(
        features.labels.look_up(campaigns).select("country2", "country_index"),
        expected_df.select("country2", F.col("index").cast("int")),
    )


def test_vocab_truncation_breaks_ties_independently_of_partitioning(spark, features):
    reordered_df = table(spark, schemas.PREPARED, EDGE_CASE_PREPARED[::-1]).repartition(
        5
    )
    refitted = CampaignFeatures(stopWords=STOP_WORDS, vocabSize=5).fit(reordered_df)
    truncated = features.truncated(5)
    assert (
        refitted.getTerms() == truncated.getTerms() == ["word", "x", "w0", "w1", "w2"]
    )
    assert refitted.getIdf() == truncated.getIdf()
    with pytest.raises(ValueError, match="first 5 terms"):
        truncated.truncated(6)


def test_transform_skips_rows_with_unseen_labels_but_not_unseen_terms(spark, features):
    unseen_label_rows = [
        prepared(country2=None),
        prepared(country2="FR"),
        prepared(currency2="NOK"),
    ]
    df = table(
        spark, schemas.PREPARED, [*unseen_label_rows, prepared(text="unheard of")]
    )
    [vector] = collect_dense_matrix(features.transform(df))
    assert vector[vector != 0].tolist() == [30.0, 24.0, 5000.0, 1.0, 1.0]
    assert features.labels.count_unknown(df) == 3


def test_empty_vocab_and_constant_categories_yield_only_numeric_features(spark):
    df = table(spark, schemas.PREPARED, [prepared(text="the ...")])
    features = CampaignFeatures(stopWords=STOP_WORDS).fit(df)
    assert collect_dense_matrix(features.transform(df)).tolist() == [
        [30.0, 24.0, 5000.0]
    ]


def test_rare_and_oversized_labels_get_correct_indexes_via_join(spark):
    rows = [*EDGE_CASE_PREPARED, *[prepared(country2="long " * 300)] * 3]
    df = table(spark, schemas.PREPARED, rows)
    label_index = LabelIndex.from_counts(count_labels(df), max_frequent=2)
    assert sorted(row.label for row in label_index.frequent.collect()) == [
        "US",
        "USD",
        "unknown",
    ]

    countries = [row["country2"] for row in rows if row["country2"] is not None]
    ranking = by_hand.sort_by_frequency(countries)
    assert_same_rows(
        label_index.look_up(df).select("country2", "country_index"),
        [(country, ranking.index(country)) for country in countries],
    )


def test_labels_are_ranked_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        prepared(country2=f"c{n * n % 101}", currency2=f"k{n % 9}") for n in range(300)
    ]
    ranked_df = index_labels_by_frequency(
        count_labels(table(spark, schemas.PREPARED, rows))
    ).drop("n_rows")
    assert_same_rows(
        ranked_df,
        [
            (column, label, index)
            for column in schemas.CATEGORY_FEATURES
            for index, label in enumerate(
                by_hand.sort_by_frequency(row[column] for row in rows)
            )
        ],
    )


def test_save_load_round_trip_with_labels_above_broadcast_limit(spark, tmp_path):
    rare_labels = [f"junk{i:05}" for i in range(MAX_FREQUENT_LABELS + 50)]
    train_rows = [
        prepared(country2=country, text="")
        for country in [*rare_labels, *["US"] * 5000]
    ]
    fitted = CampaignFeatures().fit(table(spark, schemas.PREPARED, train_rows))
    fitted.save(str(tmp_path / "features"))
    loaded = CampaignFeaturesModel.load(str(tmp_path / "features"))

    test_rows = [
        prepared(country2=country)
        for country in ("US", rare_labels[-2], rare_labels[-1], "unseen")
    ]
    encoded = loaded.transform(table(spark, schemas.PREPARED, test_rows)).collect()
    assert loaded.n_slots() == 3 + len(rare_labels)
    assert {row.country2: row.features.indices[3:].tolist() for row in encoded} == {
        "US": [3],
        rare_labels[-2]: [loaded.n_slots() - 1],
        rare_labels[-1]: [],
    }
