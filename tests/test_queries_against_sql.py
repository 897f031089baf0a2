"""Tests that each named query matches its DuckDB reference SQL, where one is defined."""

import sys

import pytest

from fundcast.plans import get_named_queries
from tests.comparing import assert_matches_sql

QUERIES = get_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

# Queries that return rows even for empty input, and jobs that must still write readable output.
EMPTY_INPUT_QUERIES = [
    "cleaning_audit",
    "describe_numeric",
    "evaluation_report",
    "null_profile",
    "schema_profile",
    "vocabulary_coverage",
    "feature_scaling_stats",
    "prepare_campaigns_from_csv",
    "validate_raw_campaigns",
    "stream_prepare_campaigns",
    "stream_score_pending",
    "stream_term_statistics",
    "upsert_prepared_campaigns",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), STATEMENTS[name], sample_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_rows(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), STATEMENTS[name], empty_dir)
