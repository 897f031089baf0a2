"""Tests for removing boilerplate lines that appear on many sites."""

import pytest
from pyspark.sql import functions as F

from fundcast.llm.boilerplate import remove_boilerplate_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, check_and_collect, documents


@pytest.mark.usefixtures("spread_out")
def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    many_lines = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        (1, "menu\nown\n\nlocal\nmenu", "a"),
        (1, "local\nlocal\n\ntwo sites", "a"),
        *[(2, " menu\r\n\ntwo sites", "b")] * 2,
        (3, "menu", "c"),
        (None, "two sites\n\nmenu\nMenu", None),
        (4, f"{many_lines}\n\nmenu", "c"),
    ]
    result_df = remove_boilerplate_lines(
        documents(spark, rows + EDGE_CASE_ROWS), min_sites=3
    )
    assert_same_rows(
        check_and_collect(result_df, "doc_id", "text", "n_lines", "removed_lines"),
        [
            (1, "own\n\nlocal", 5, [0, 4]),
            (1, "local\nlocal\n\ntwo sites", 4, []),
            *[(2, "\ntwo sites", 3, [0])] * 2,
            (3, "", 1, [0]),
            (None, "two sites\n\nMenu", 4, [2]),
            (4, f"{many_lines}\n", 20_002, [20_001]),
            *(
                (n, text, text.count("\n") + 1 if text else 0, [])
                for n, text, _ in EDGE_CASE_ROWS
            ),
        ],
    )


def test_uses_exact_site_counts_near_threshold(spark):
    site_counts = [500, *range(1995, 2005), 3000]
    rows = [
        (n, "\n".join(f"on {k} sites" for k in site_counts if n < k))
        for n in range(3000)
    ]
    result_df = remove_boilerplate_lines(
        documents(spark, rows), 2000, site=F.col("doc_id")
    )
    remaining_lines = result_df.filter("doc_id = 0").first().text.split("\n")
    assert remaining_lines == [f"on {k} sites" for k in site_counts if k < 2000]
