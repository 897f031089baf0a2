"""Tests for benchmark decontamination against brute-force shingle containment."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from fundcast.llm import decontamination, queries
from fundcast.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    replace_words,
    generate_text,
    shingles,
)

BASE_ITEMS = [
    (n, generate_text(f"item {n}", size))
    for n, size in enumerate([5, 9, 14, 30, 60, 200])
]
ITEMS = [*BASE_ITEMS, BASE_ITEMS[0], (10, None), (11, "?!"), (12, "Yes, it is")]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            10 * n + trial,
            f"{generate_text(n, 7**trial)} {replace_words(text, trial, trial * n // 3)} end",
        )
        for n, text in BASE_ITEMS
        for trial in range(5)
    ),
    (100, f"{generate_text('long', 40_000)} {BASE_ITEMS[0][1]}"),
    (
        101,
        BASE_ITEMS[3][1].replace("a", "A").replace(" ", ",\n") + " " + BASE_ITEMS[2][1],
    ),
    *[(102, generate_text("item 2", 12))] * 2,
    (102, generate_text("item 2", 11)),
    (None, "yes it is"),
    (103, "yes it is so, he said"),
]


def shingle_set(text: str | None, width: int = 5) -> set:
    return shingles(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()), width)


def find_contamination(text: str | None) -> list[tuple[int, float]]:
    doc_shingles = set().union(*(shingle_set(text, width) for width in range(1, 6)))
    item_shingles = {n: shingle_set(item) for n, item in ITEMS}
    containment = {
        n: len(doc_shingles & item) / len(item)
        for n, item in item_shingles.items()
        if item
    }
    return sorted(pair for pair in containment.items() if pair[1] >= 0.8)


def create_items_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_detected_items_match_brute_force_containment(spark):
    result_df = find_benchmark_items(
        documents(spark, ROWS), create_items_df(spark, ITEMS)
    )
    expected = [(row[0], row[1], find_contamination(row[1])) for row in ROWS]
    assert_same_rows(check_and_collect(result_df, "doc_id", "text", "leaks"), expected)
    assert (102, generate_text("item 2", 12), [(2, 0.8)]) in expected


def test_short_items_are_found_inside_longer_documents(spark, tmp_path):
    items = ["Xylo", "red fox", "Yes, it is", "one two three four", "?!"]
    cases = {
        f"xylo {generate_text(1, 50)}": "0",
        f"{generate_text(2, 5000)} RED, fox {generate_text(3, 5000)}": "1",
        f"{generate_text(4, 50)} yes it is one two three four": "2,3",
        "a red fox": "1",
        "red fox": "1",
        "xylophone fox red one two three and four yes it": "",
        "": "",
    }
    for table, key, texts in [
        ("documents", "doc_id", [*cases]),
        ("benchmark", "item_id", items),
    ]:
        arrow_table = pa.table({key: range(len(texts)), "text": texts})
        pq.write_table(arrow_table, tmp_path / f"{table}.parquet")
    data_dir = str(tmp_path)
    result_df = queries.benchmark_leaks(spark, data_dir)
    assert dict(result_df.select("doc_id", "items").collect()) == dict(
        enumerate(cases.values())
    )
    assert_matches_sql(
        result_df, queries.BENCHMARK_LEAKS_SQL, data_dir, ("documents", "benchmark")
    )


@pytest.mark.usefixtures("spread_out")
def test_drops_contaminated_rows_when_benchmark_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 0)
    clean_df = drop_contaminated(documents(spark, ROWS), create_items_df(spark, ITEMS))
    expected = [row[:2] for row in ROWS if not find_contamination(row[1])]
    assert_same_rows(check_and_collect(clean_df, "doc_id", "text"), expected)


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), create_items_df(spark, [])
        ).count()
        == 1
    )
