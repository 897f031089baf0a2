"""Tests for tables with only empty texts and column names that collide with operator outputs."""

import pytest
from pyspark.sql import functions as F

from fundcast.llm.boilerplate import remove_boilerplate_lines
from fundcast.llm.decontamination import find_benchmark_items
from fundcast.llm.jaccard import drop_near_duplicates
from fundcast.llm.licenses import scan_licenses
from fundcast.llm.passages import remove_repeated_passages
from fundcast.llm.personal_data import sanitise
from fundcast.llm.quality import QualityModel, score_quality
from fundcast.llm.staging import with_deterministic_order, scratch_tables
from tests.comparing import assert_same_rows
from tests.llm.corpus import check_and_collect, documents

CASES = {
    "jaccard": (drop_near_duplicates, {"n_shingles": "old", "leader": "old"}),
    "licenses": (scan_licenses, {"licenses": []}),
    "passages": (remove_repeated_passages, {"n_words": 0, "removed": []}),
    "lines": (remove_boilerplate_lines, {"n_lines": 0, "removed_lines": []}),
    "leaks": (
        lambda df: find_benchmark_items(df, df.withColumnRenamed("doc_id", "item_id")),
        {"leaks": []},
    ),
    "personal data": (sanitise, {"spans": [], "found": "old"}),
    "quality": (lambda df: score_quality(df, QualityModel()), {"score": 0.5}),
}


@pytest.mark.parametrize("operator, expected", CASES.values(), ids=CASES)
def test_overwrites_output_columns_and_preserves_other_columns(
    spark, operator, expected
):
    existing_columns = dict.fromkeys(expected, F.lit("old"))
    input_df = documents(spark, [(1, ""), (None, "")]).withColumns(existing_columns)
    result_df = operator(input_df)
    assert result_df.columns == input_df.columns
    actual = check_and_collect(result_df, "doc_id", "text", *expected)
    assert_same_rows(actual, [(doc_id, "", *expected.values()) for doc_id in (1, None)])


def test_deterministic_order_materializes_only_shuffled_input(spark):
    unshuffled_df = spark.range(9).filter("id > 2")
    with scratch_tables(spark) as materialize:
        assert with_deterministic_order(unshuffled_df, materialize) is unshuffled_df
        assert with_deterministic_order(
            unshuffled_df.repartition(2), materialize
        ).inputFiles()
