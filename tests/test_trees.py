"""Tests for gradient boosting on sparse vectors, using Spark's GBTClassifier as the reference."""

import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from fundcast import schemas
from fundcast.ml import boosting, storage
from fundcast.ml.bins import find_split_points
from fundcast.ml.classifier import classifier_stage, fit_model, predict
from fundcast.ml.trees import boosted_trees_classifier, fit_boosted_trees
from tests.comparing import assert_same_rows
from tests.samples import STOP_WORDS, learnable, table

COLUMNS = ["final_status", "features"]


@pytest.fixture(scope="module")
def campaigns(spark):
    return table(spark, schemas.PREPARED, learnable(600))


@pytest.fixture(scope="module")
def mixed(spark):
    """Dense and sparse vectors with signed, skewed, near-constant, constant and zero features."""
    rng, rows = random.Random(3), []
    for i in range(500):
        signed = rng.choice([0, rng.gauss(0, 2)])
        skewed = rng.choice([-1, -1, 0, rng.expovariate(0.01)])
        values = [signed, skewed, 1e9 + rng.random(), rng.randrange(-2, 3), 7, 0]
        is_success = signed + (skewed < 0) - values[3] + rng.gauss(0, 1) > 0
        sparse_vector = Vectors.sparse(
            6, {index: value for index, value in enumerate(values) if value}
        )
        rows.append(
            (int(is_success), sparse_vector if i % 2 else Vectors.dense(values))
        )
    return spark.createDataFrame(rows, COLUMNS)


def test_fits_trees_without_densifying_vectors(spark, campaigns, monkeypatch, tmp_path):
    gbt = boosted_trees_classifier(n_trees=3)
    expected = predict(fit_model(campaigns, STOP_WORDS, gbt), campaigns).collect()
    monkeypatch.setattr(
        GBTClassifier, "_fit", lambda *_: pytest.fail("rows were made dense")
    )
    storage.save_model(
        spark, fit_boosted_trees(campaigns, STOP_WORDS, gbt), str(tmp_path)
    )
    assert_same_rows(
        predict(storage.load_model(spark, str(tmp_path)), campaigns), expected
    )


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"maxBins": 4, "stepSize": 1.0},
        {"minInfoGain": 0.05, "minWeightFractionPerNode": 0.1},
        {"maxDepth": 0},
    ],
)
def test_sparse_boosting_matches_spark_gbt(mixed, monkeypatch, changes):
    monkeypatch.setattr(boosting, "_MAX_SUMMED_BINS", 320)
    gbt = boosted_trees_classifier(n_trees=2, depth=3).setParams(**changes)
    sparse_model = boosting.fit_sparse(mixed, 6, gbt)
    reference_model = gbt.fit(mixed)
    assert_same_rows(
        *(
            [
                (n, row.probability[1])
                for n, row in enumerate(model.transform(mixed).collect())
            ]
            for model in (sparse_model, reference_model)
        )
    )
    expected_importances = reference_model.featureImportances.toArray()
    assert sparse_model.featureImportances.toArray() == pytest.approx(
        expected_importances
    )


def test_trees_are_independent_of_partitioning(mixed):
    gbt = boosted_trees_classifier(n_trees=2, depth=2)
    single_partition_model, multi_partition_model = (
        boosting.fit_sparse(mixed.repartition(n), 6, gbt) for n in (1, 7)
    )
    assert (
        single_partition_model.toDebugString.splitlines()[1:]
        == multi_partition_model.toDebugString.splitlines()[1:]
    )


def test_split_points_are_computed_from_all_rows(spark):
    rows = [(0, Vectors.dense(i, i == 5, 1)) for i in range(20_000)]
    split_points = find_split_points(
        spark.createDataFrame(rows, COLUMNS), len(rows), max_bins=4
    )
    assert split_points == {0: [4999.5, 9999.5, 14999.5], 1: [0.5]}


@pytest.mark.parametrize(
    "label, value", [(2, 1.0), (None, 1.0), (1, "-inf"), (1, "nan")]
)
def test_boosting_rejects_invalid_labels_and_non_finite_features(spark, label, value):
    rows = [(0, Vectors.dense(0.0)), (label, Vectors.dense(float(value)))]
    with pytest.raises(ValueError, match="trees need"):
        boosting.fit_sparse(
            spark.createDataFrame(rows, COLUMNS), 1, boosted_trees_classifier()
        )


def test_boosting_supports_row_subsampling(campaigns):
    gbt = boosted_trees_classifier(n_trees=1, depth=2)
    full_model, subsampled_model = (
        classifier_stage(
            fit_boosted_trees(campaigns, STOP_WORDS, gbt.setSubsamplingRate(rate))
        )
        for rate in (1.0, 0.5)
    )
    assert (
        full_model.toDebugString.splitlines()[1:]
        != subsampled_model.toDebugString.splitlines()[1:]
    )
