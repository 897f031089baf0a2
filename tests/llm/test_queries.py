"""Tests for the corpus queries and pipeline on sample and empty tables."""

import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundcast.llm import queries
from tests import by_hand
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, check_and_collect, documents, replace_words
from tests.llm.test_token_files import library_ids

TABLES = ("documents", "labels", "benchmark", "embeddings")
WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(queries) if name.endswith("_SQL")
]
WITH_SQL = [name for name in WITH_SQL if not name.startswith("_")]

# The pipeline covers empty input for the remaining operators.
EMPTY_TABLE_QUERIES = [
    corpus_pipeline.run,
    queries.license_notices,
    queries.repeated_passages,
    queries.nearest_vectors,
    queries.boilerplate_lines,
    queries.personal_data_spans,
]


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_describes_token_files(result, rows: list[tuple]) -> None:
    actual = sorted(result.collect(), key=lambda row: row.start)
    expected = []
    for doc_id, text in rows:
        id_bytes = b"".join(
            token_id.to_bytes(4, "little") for token_id in [*library_ids(text), 0]
        )
        expected.append((doc_id, len(id_bytes) // 4, zlib.crc32(id_bytes)))
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, small_sample_dir, name):
    result = getattr(queries, name)(spark, small_sample_dir)
    assert_matches_sql(
        result, getattr(queries, f"{name.upper()}_SQL"), small_sample_dir, TABLES
    )


@pytest.mark.parametrize("query", EMPTY_TABLE_QUERIES)
def test_empty_tables_return_no_rows(spark, small_sample_dir, tmp_path, query):
    for table in TABLES:
        schema = pq.read_schema(Path(small_sample_dir, f"{table}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_quality_model_has_high_auc_and_accuracy_on_holdout(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    scored = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )

    holdout = [
        (labels[row.doc_id], row)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert by_hand.auc((label, row.score) for label, row in holdout) > 0.97
    assert sum(label == row.predicted for label, row in holdout) > 0.97 * len(holdout)


def test_each_stage_processes_previous_stage_output(spark, small_sample_dir, tmp_path):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(small_sample_dir, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(small_sample_dir, "labels")
    }
    good_ids, junk_ids = (
        [n for n in sorted(labels) if labels[n] == label] for label in (1, 0)
    )
    longest = max((texts[n] for n in good_ids), key=len)
    benchmark_text = read_table_rows(small_sample_dir, "benchmark")[0]["text"]
    injected_rows = [
        (500, replace_words(longest, 0, 1)),
        (501, f"{longest[:900]} {benchmark_text}"),
    ]
    sample_rows = [(n, text, "ab"[n % 2]) for n, text in texts.items()]

    docs, output_ids = (
        documents(spark, [*sample_rows, *injected_rows, *EDGE_CASE_ROWS]),
        {},
    )
    *selection_stages, (_, write_stage) = corpus_pipeline.STAGES
    for name, stage in selection_stages:
        stage(spark, docs, small_sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        output_ids[name] = [n for (n,) in check_and_collect(docs, "doc_id")]

    assert len(set(good_ids) - set(output_ids["quality"])) <= 1 and not set(
        junk_ids
    ) & set(output_ids["quality"])
    assert 500 in set(output_ids["quality"]) - set(output_ids["near_duplicates"])
    assert 501 in set(output_ids["near_duplicates"]) - set(
        output_ids["decontamination"]
    )
    assert set(output_ids["mixing"]) < set(output_ids["decontamination"])
    assert len(set(output_ids["mixing"])) < len(output_ids["mixing"])
    mixed_rows = check_and_collect(docs, "doc_id", "text")
    assert_describes_token_files(write_stage(spark, docs, small_sample_dir), mixed_rows)
