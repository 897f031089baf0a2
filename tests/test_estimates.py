"""Tests that estimates stay within their error bounds, even when sketch capacity is exceeded."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.operators import roc, sketches
from fundcast.plans import estimates
from fundcast.schemas import RAW_COLUMNS
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.samples import (
    EDGE_CASE_PREPARED,
    EDGE_CASE_SCORES,
    EDGE_CASE_UPDATES,
    STOP_WORDS,
)

N_ROWS = 200_000


@pytest.fixture(scope="module")
def long_tail(spark):
    """Return unique ids with a power-law ``rank``: the frequency of n decays as about 1/n**1.5."""
    return spark.range(N_ROWS, numPartitions=20).withColumn(
        "rank", F.floor(F.rand(1) ** -2)
    )


def assert_close_rank(sorted_values: np.ndarray, value: float, pct: int) -> None:
    min_rank = sorted_values.searchsorted(value, "left") + 1
    max_rank = sorted_values.searchsorted(value, "right")
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance <= len(sorted_values) * pct / 100 <= max_rank + tolerance
    )


def test_distinct_count_is_exact_at_low_cardinality(spark, odd_dir):
    columns = {
        name: [row[name] for row in EDGE_CASE_UPDATES if row[name] is not None]
        for name in RAW_COLUMNS
    }
    assert_same_rows(
        estimates.approx_distinct_profile(spark, odd_dir),
        [(name, len(values), len(set(values))) for name, values in columns.items()],
    )


def test_distinct_count_is_zero_for_empty_columns(spark, empty_dir):
    profile = estimates.approx_distinct_profile(spark, empty_dir)
    assert_same_rows(profile, [(name, 0, 0) for name in RAW_COLUMNS])


def test_duplicates_do_not_change_distinct_estimate(long_tail):
    baseline = sketches.estimate_distinct(long_tail, ["id"]).first()
    duplicated = sketches.estimate_distinct(
        long_tail.union(long_tail).repartition(3), ["id"]
    ).first()
    assert baseline.approx_distinct == pytest.approx(N_ROWS, rel=0.05)
    assert (duplicated.n_values, duplicated.approx_distinct) == (
        2 * N_ROWS,
        baseline.approx_distinct,
    )


def test_frequent_values_include_empty_string_but_not_null(spark, odd_dir):
    columns = ["project_id", "country", "currency", "goal"]
    counts = Counter((name, row[name]) for row in EDGE_CASE_UPDATES for name in columns)
    assert_same_rows(
        estimates.approx_frequent_values(spark, odd_dir),
        [
            (name, value, n_rows)
            for (name, value), n_rows in counts.items()
            if value is not None
        ],
    )


def test_frequent_values_are_detected_at_high_cardinality(long_tail):
    value = (
        F.when(F.col("id") % 2 == 0, F.col("rank"))
        .otherwise(-F.col("id"))
        .cast("string")
    )
    df = long_tail.select(value.alias("value"))
    exact = Counter(df.toArrow()["value"].to_pylist())
    estimated = sketches.estimate_frequent_values(df, ["value"], share=0.01).collect()

    frequent = {value for value, n_rows in exact.items() if n_rows >= 0.01 * N_ROWS}
    assert len(frequent) > 3
    assert frequent <= {row.column_value for row in estimated}
    for row in estimated:
        assert exact[row.column_value] >= 0.005 * N_ROWS
        assert abs(row.approx_rows - exact[row.column_value]) <= 0.001 * N_ROWS


def test_small_vocabulary_counts_are_exact(spark, odd_dir):
    exact = Counter(
        term
        for row in EDGE_CASE_PREPARED
        for term in by_hand.terms(row["text"], STOP_WORDS)
    )
    assert_same_rows(estimates.approx_vocabulary(spark, odd_dir), exact.items())


@pytest.mark.parametrize("size", [10, 2000])
def test_estimated_vocabulary_has_requested_size_and_includes_frequent_terms(
    long_tail, size
):
    documents = long_tail.select(
        F.format_string("the W%d u%d", "rank", "id").alias("text")
    )
    texts = documents.toArrow()["text"].to_pylist()
    exact = Counter(term for text in texts for term in text.lower().split()[1:])
    tolerance = 0.001 * exact.total()

    estimated = dict(
        sketches.estimate_vocabulary(documents, ["the"], size, error=0.001).collect()
    )
    assert len(estimated) == size and estimated.keys() <= exact.keys()
    assert all(
        abs(estimate - exact[term]) <= tolerance for term, estimate in estimated.items()
    )
    max_excluded_count = max(
        count for term, count in exact.items() if term not in estimated
    )
    assert max_excluded_count <= min(exact[term] for term in estimated) + 2 * tolerance


def test_quantiles_exclude_missing_value_sentinel(spark, odd_dir):
    rows = estimates.approx_feature_quantiles(spark, odd_dir).collect()
    assert len(rows) == 2 * 3 * 7
    for outcome, name, pct, n_values, value in rows:
        values = [
            row[name] for row in EDGE_CASE_PREPARED if row["final_status"] == outcome
        ]
        sorted_values = np.sort([value for value in values if value != -1])
        assert n_values == len(sorted_values)
        assert_close_rank(sorted_values, value, pct)


def test_quantiles_of_skewed_data_stay_within_rank_error(long_tail):
    df = long_tail.select((F.rand(2) ** -3).alias("value"))
    sorted_values = np.sort(df.toArrow()["value"].to_numpy())
    for row in sketches.estimate_quantiles(df, [], "value", [1, 25, 50, 99]).collect():
        assert row.n_values == N_ROWS
        assert_close_rank(sorted_values, row.approx_value, row.pct)


def test_auc_estimate_uses_only_valid_scores(spark, odd_dir):
    valid_by_model = {}
    for row in EDGE_CASE_SCORES:
        outcome = row["final_status"]
        probability = row["probability"]
        if outcome in (0, 1) and probability is not None and 0 <= probability <= 1:
            valid_by_model.setdefault(row["model_id"], []).append(
                (outcome, probability)
            )

    assert {
        row[0]: row[1:] for row in estimates.approx_roc_auc(spark, odd_dir).collect()
    } == {
        model_id: (
            len(labeled_scores),
            pytest.approx(by_hand.auc(labeled_scores), abs=0.005),
        )
        for model_id, labeled_scores in valid_by_model.items()
    }


def test_auc_estimate_is_accurate_for_clustered_or_tied_scores(long_tail):
    true_prob = F.col("chance")
    is_clustered = F.col("id") % 2 == 0
    probability = F.when(is_clustered, 0.4 + true_prob / 1e9).otherwise(
        F.floor(true_prob * 3) / 3
    )
    scores = long_tail.withColumn("chance", F.rand(3)).select(
        is_clustered.alias("crowded"),
        (F.rand(4000) < true_prob).cast("int").alias("final_status"),
        probability.alias("probability"),
    )
    exact = dict(
        roc.compute_classification_metrics(scores, ["crowded"])
        .select("crowded", "auc")
        .collect()
    )
    estimated = dict(
        sketches.estimate_auc(scores, ["crowded"]).drop("n_rows").collect()
    )
    assert estimated == pytest.approx(exact, abs=0.005)
