"""Tests for substring deduplication against an in-memory index of all sliding windows."""

import random

import pytest

from fundcast.llm.passages import remove_repeated_passages
from fundcast.llm.postings import PARTITION_SIZE_SETTING
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    generate_text,
    words,
)


def reference_deduplicate_passages(rows: list[tuple], width: int) -> list[tuple]:
    def get_windows(text: str | None) -> list[tuple]:
        tokens = words(text)
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        for window in get_windows(text) if doc_id is not None else ():
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)

    results = []
    for doc_id, text, *_ in rows:
        removed_positions = {
            pos
            for start, window in enumerate(get_windows(text))
            if doc_id is not None and min_doc_ids[window] < doc_id
            for pos in range(start, start + width)
        }
        remaining_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        ends = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        results.append(
            (
                doc_id,
                " ".join(remaining_words),
                len(words(text)),
                list(zip(starts, ends)),
            )
        )
    return results


def assert_matches_reference(spark, rows: list[tuple], width: int) -> None:
    result_df = remove_repeated_passages(documents(spark, rows).repartition(3), width)
    actual = check_and_collect(result_df, "doc_id", "text", "n_words", "removed")
    actual = [(doc_id, " ".join(words(text)), *rest) for doc_id, text, *rest in actual]
    assert_same_rows(actual, reference_deduplicate_passages(rows, width))


def test_removes_duplicate_passages_from_all_but_first_document(spark):
    passage = generate_text("passage", 50)
    rows = [
        *EDGE_CASE_ROWS,
        (2, f"{generate_text(2, 10)} {passage} {generate_text(3, 5)} {passage}"),
        (3, passage.replace(" ", "\r\n")),
        (4, f"{passage} {passage} one {passage}"),
        (5, passage.upper()),
        (6, " ".join(words(passage)[:49])),
        (905, f"{generate_text('long', 30_000)} {generate_text('second version', 55)}"),
    ]
    assert_matches_reference(spark, rows, 50)


@pytest.mark.usefixtures("spread_out")
def test_aggregates_frequent_windows_incrementally_across_batches(spark, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
            PARTITION_SIZE_SETTING: "60",
        }
    )
    rng = random.Random(1)
    rows = [(rng.randrange(40), " ".join(rng.choices("abc", k=20))) for _ in range(40)]
    assert_matches_reference(spark, rows, 6)


def test_preserves_null_texts_and_whitespace_outside_removed_spans(spark):
    rows = [(1, "b c"), (2, " a\n\nb\tc  d\n"), (3, None)]
    texts = check_and_collect(
        remove_repeated_passages(documents(spark, rows), 2), "doc_id", "text"
    )
    assert_same_rows(texts, [(1, "b c"), (2, " a\n\n  d\n"), (3, None)])
