"""Tests for top-k inner product search against brute-force scoring of all query-item pairs."""

import math

import numpy as np
import pytest

from fundcast.llm.inner_products import top_inner_products
from fundcast.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows


def vectors(spark, rows, element_type: str = "long"):
    return create_small_dataframe(
        spark, list(rows), f"vec_id long, embedding array<{element_type}>"
    )


@pytest.mark.parametrize("spread", [1, 40], ids=["many ties", "uneven lengths"])
def test_blocked_search_with_pruning_matches_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-2, 3, (1500, 12)) * rng.integers(1, spread + 1, (1500, 1))
    matrix[::3], matrix[50] = matrix[0], 0
    expected = []
    for query_id in range(0, len(matrix), 25):
        scores = (matrix @ matrix[query_id]).tolist()
        top_ids = sorted(
            set(range(len(matrix))) - {query_id}, key=lambda n: (-scores[n], n)
        )[:5]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]

    items_df = vectors(spark, enumerate(matrix.tolist()))
    result_df = top_inner_products(
        items_df.filter("vec_id % 25 = 0"), items_df, 5, block_values=600 * spread
    )
    assert_same_rows(result_df, expected)


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
    ]
    valid_rows = [(5, [1.0, 0.5]), (5, [1.0, 0.5]), (6, [-2.0]), (6, [3.0]), (7, [])]
    items_df = vectors(spark, invalid_rows + valid_rows, "double").selectExpr(
        "*", "1 AS score", "2 AS place"
    )
    assert_same_rows(
        top_inner_products(
            items_df.filter("vec_id < 6"), items_df, 5, skip_own_id=False
        ),
        [(5, 1, 5, 1.25), (5, 2, 7, 0.0), (5, 3, 6, -2.0)],
    )


def test_returns_empty_result_without_items(spark):
    assert top_inner_products(
        vectors(spark, [(1, [1])]), vectors(spark, []), 5
    ).isEmpty()
