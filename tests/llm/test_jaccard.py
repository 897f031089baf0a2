"""Tests for the Jaccard join and near-duplicate groups against an all-pairs comparison."""

import math
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fundcast.llm.batches import counts_to_offsets
from fundcast.llm.components import connected_components
from fundcast.llm.jaccard import (
    SKETCHED_SHARE,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
    sketch_lengths,
)
from fundcast.llm.signature_tree import SignatureTree
from fundcast.llm.staging import scratch_tables
from fundcast.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    replace_words,
    generate_text,
    shingles,
    words,
)

NUMBERS = [str(number) for number in range(30)]
ROWS = [
    *EDGE_CASE_ROWS,
    # Near-duplicates above and below the threshold, too many to fit in one block.
    *((n, replace_words(generate_text("base", 100), n, n % 4)) for n in range(24)),
    # Exactly 17 of 20 shingles in common (at the threshold), and 16 of 20 (below it).
    (100, " ".join(NUMBERS[:23])),
    (101, " ".join(NUMBERS[:20])),
    (102, " ".join(NUMBERS[4:23])),
    (110, "Short  TEXT"),
    (111, "short\ntext"),
    (112, "É"),
    (113, "é"),
    (114, "a a a a"),
    (115, "a a a a a a a a a"),
    (116, "a a a"),
    (120, replace_words(generate_text("long", 40_000), 0, 200)),
]
SHINGLE_SETS = [
    shingles([word.encode().lower() for word in words(row[1])], 4) for row in ROWS
]


def find_similar_pairs(sets: list[set], threshold: Fraction) -> set[tuple[int, int]]:
    return {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left and len(left & right) >= threshold * len(left | right)
    }


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        merged = components[left] | components[right]
        for node in merged:
            components[node] = merged
    return components


PAIRS = find_similar_pairs(SHINGLE_SETS, Fraction(85, 100))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_signature_tree_finds_all_similar_pairs(sets, threshold):
    sizes = list(map(len, sets))
    tokens = np.array([token for token_set in sets for token in token_set])
    pairs = find_similar_pairs(sets, threshold)

    edges = SignatureTree(tokens, counts_to_offsets(sizes), sizes, threshold).links()
    assert sorted((min(a, b), max(a, b)) for a, b, _ in edges) == sorted(pairs)
    assert all(overlap == len(sets[a] & sets[b]) for a, b, overlap in edges)
    component_ids = SignatureTree(
        tokens, counts_to_offsets(sizes), sizes, threshold
    ).leaders()
    assert component_ids == [
        min(group) for group in find_connected_components(len(sets), pairs)
    ]


@given(st.sets(st.integers(0, 59), min_size=1), st.sets(st.integers(0, 59)))
def test_sketch_overlap_meets_lower_bound_at_threshold(left, toggled_tokens):
    right = (left ^ toggled_tokens) | {max(left)}
    threshold = Fraction(len(left & right), len(left | right))
    lengths = sketch_lengths(np.array([len(left), len(right)]), threshold)
    overlap = set(sorted(left)[: lengths[0]]) & set(sorted(right)[: lengths[1]])
    assert len(overlap) >= SKETCHED_SHARE * math.ceil(
        threshold * max(len(left), len(right))
    )


def test_groups_match_brute_force_across_blocks(spark):
    expected = [
        (
            row[0],
            len(doc_shingles),
            min({ROWS[n][0] for n in group} - {None}, default=None),
            len(group),
        )
        for row, doc_shingles, group in zip(
            ROWS, SHINGLE_SETS, find_connected_components(len(ROWS), PAIRS)
        )
    ]
    assert_same_rows(
        near_duplicate_groups(documents(spark, ROWS), 4, 0.85, block_sets=3), expected
    )


def test_join_emits_each_similar_pair_of_distinct_sets_once(spark):
    indexed_rows = [(index, row[1]) for index, row in enumerate(ROWS)]
    join_result = jaccard_join(documents(spark, indexed_rows), 4, 0.85, block_sets=5)
    set_ids = {row.doc_id: row.set_id for row in join_result.members.collect()}
    expected = {
        (
            *sorted((set_ids[a], set_ids[b])),
            len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
            / len(SHINGLE_SETS[a] | SHINGLE_SETS[b]),
        )
        for a, b in PAIRS
        if SHINGLE_SETS[a] != SHINGLE_SETS[b]
    }
    assert_same_rows(join_result.links, expected)
    assert all(
        set_ids[a] == set_ids[b] for a, b in PAIRS if SHINGLE_SETS[a] == SHINGLE_SETS[b]
    )


def test_deduplication_keeps_lowest_doc_id_per_group(spark):
    text = generate_text("kept", 200)
    rows = [*EDGE_CASE_ROWS, (7, replace_words(text, 0, 1)), (5, text), (6, text)]
    actual = check_and_collect(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    expected_edge_cases = {row[:2] for row in EDGE_CASE_ROWS} - {
        (None, generate_text("no id", 70))
    }
    assert_same_rows(actual, [(5, text), *expected_edge_cases])


def test_shingle_arrays_are_shuffled_only_to_build_tiles(spark, shuffled_bytes):
    # Many pairs, and one group that is too large for a block.
    texts = [f"{generate_text(n // 2, 400)} {n}" for n in range(60)]
    texts += [f"{generate_text('group', 40)} {n}" for n in range(12)]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), 4, 0.85, block_sets=4
    )
    assert (
        sorted(row.component_size for row in groups_df.collect())
        == [2] * 60 + [12] * 12
    )

    # Each array is shuffled twice: to join with its tile assignments, then to partition by tile.
    n_bytes = 8 * sum(len(shingles(words(text), 4)) for text in texts)
    assert shuffled_bytes(groups_df, holding="array<bigint>") < 2.3 * n_bytes


def test_groups_edge_case_rows_when_most_partitions_are_empty(
    spark, configure, spread_out
):
    configure({"spark.sql.shuffle.partitions": "7"})
    text = generate_text("odd", 100)
    near_duplicates = [
        (None, text),
        (5, f"{text} a"),
        (5, f"{text} a"),
        (5, f"{text} b c"),
    ]
    singletons = [
        (None, None),
        (5, None),
        (6, ""),
        (7, f"{text} {generate_text('longer', 30)}"),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, [*near_duplicates, *singletons]), 4, 0.85
    )
    expected = [
        *((n, 5, 4) for n, _ in near_duplicates),
        *((n, n, 1) for n, _ in singletons),
    ]
    assert_same_rows(groups_df.drop("n_shingles"), expected)


def test_long_chain_forms_one_connected_component(spark):
    edges = [(n, n + 1) for n in range(30)] + [(41, 40), (40, 41), (50, 50)]
    with scratch_tables(spark) as materialize:
        edges_df = create_small_dataframe(spark, edges, "left long, right long")
        labels = dict(connected_components(edges_df, materialize).collect())
    assert set(labels) == {*range(31), 40, 41}
    assert {labels[n] for n in range(31)} == {labels[0]} != {labels[40]} == {labels[41]}
