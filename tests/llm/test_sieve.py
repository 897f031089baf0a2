"""Tests that the Bloom-filtered join matches a plain join."""

import pytest

from fundcast.llm import sieve
from fundcast.llm.columns import row_key
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents

MATCHING_ROWS = [
    (None, None),
    (None, "no id"),
    (7, "twice"),
    *((n, "even") for n in range(0, 200, 2)),
]
ROWS = [
    *MATCHING_ROWS,
    (7, "twice"),
    (7, "other"),
    (None, ""),
    *((n, "odd") for n in range(1, 200, 2)),
]


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "n_words, found",
    [(sieve.FILTER_WORDS, MATCHING_ROWS), (3, MATCHING_ROWS), (3, [])],
    ids=["roomy", "crowded", "empty"],
)
def test_bloom_filtered_join_matches_plain_join(
    spark, monkeypatch, how, n_words, found
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", n_words)
    docs = documents(spark, ROWS).select(row_key().alias("key"), "doc_id", "text")
    annotations = documents(spark, found).select(row_key().alias("key"), "source")
    joined = sieve.join_sparse_annotations(docs, annotations, how)
    assert_same_rows(
        joined.drop("key"), docs.join(annotations, "key", how).drop("key").collect()
    )
