"""Tests for source mixing: iterative budget allocation and sampling accuracy."""

from collections import Counter

import pytest

from fundcast.llm.mixing import cyclic_weights, mix_sources, plan_mix
from fundcast.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    generate_text,
    words,
)

WEIGHTS = {"B": 5.0, "a": 2.0, "b": 1.0, "c": 5.0, "large": 2.0, "é": 1.0, None: 5.0}
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n, 1 + n % 300), "large") for n in range(600)),
    *[(700, generate_text("copy", 20), "é")] * 150,
    (800, "", "B"),
]


def allocate_source_budgets(sizes: Counter) -> dict:
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        scale = (sizes.total() - sum(capped.values())) / sum(
            WEIGHTS[source] for source in uncapped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * WEIGHTS[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {source: scale * WEIGHTS[source] for source in uncapped}
        capped |= newly_capped


def create_weights_df(spark, weights: list[tuple]):
    return create_small_dataframe(spark, weights, "source string, weight double")


@pytest.mark.usefixtures("spread_out")
def test_assigns_weights_to_sources_round_robin(spark):
    assert dict(cyclic_weights(documents(spark, ROWS), [5, 2, 1]).collect()) == WEIGHTS


@pytest.mark.usefixtures("spread_out")
def test_sample_approximates_source_targets_regardless_of_partitioning(spark):
    weights_df = create_weights_df(spark, list(WEIGHTS.items()))
    plan = plan_mix(documents(spark, ROWS), weights_df).collect()
    doc_sizes = [(doc_id, source, len(words(text))) for doc_id, text, source in ROWS]
    assert_same_rows([row[:3] for row in plan], doc_sizes)

    sizes = Counter()
    for _, source, size in doc_sizes:
        sizes[source] += size
    for source, target in allocate_source_budgets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row[3:5] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            r.size for r in source_rows
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )
        assert not any(row.copies for row in source_rows if not row.size)

    mixed_df = mix_sources(documents(spark, ROWS[::-1]).repartition(5), weights_df)
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert_same_rows(check_and_collect(mixed_df, "doc_id", "source"), expected)


def test_excludes_sources_with_zero_or_missing_weight_even_when_others_are_capped(
    spark,
):
    rows = [(1, "a b", "wanted"), (2, "c d", "unlisted"), (3, "e f", "unwanted")]
    weights_df = create_weights_df(
        spark, [("wanted", 0.1), ("unwanted", 0.0), ("absent", 9.0)]
    )
    plan_df = plan_mix(documents(spark, rows), weights_df, total_share=2, max_repeats=4)
    expected = [(1, 8.0, 4), (2, 0.0, 0), (3, 0.0, 0)]
    assert_same_rows(plan_df.select("doc_id", "target", "copies"), expected)
