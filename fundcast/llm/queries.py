"""Corpus operators exposed as queries: functions of ``(spark, data_dir)`` over full tables.

The data directory holds these tables as ``<name>.parquet``: ``documents`` (doc_id, text, source),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
Queries that can be expressed in SQL have a DuckDB reference statement; the tests compare the two.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm import (
    boilerplate,
    decontamination,
    inner_products,
    jaccard,
    licenses,
    mixing,
    passages,
    personal_data,
    quality,
    token_files,
)
from fundcast.llm.columns import TERM, WORD, matches
from fundcast.sources.catalog import table_path
from fundcast.sources.workspace import new_scratch_path

# Weights assigned to sources round-robin, the tokenizer file, and the end-of-document token id.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD}')"


def _shingles_sql(table: str, key: str, words_sql: str, shingle_size: int) -> str:
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {key}) AS size FROM (
            SELECT DISTINCT {key}, unnest([
                array_to_string(words[n : n + {shingle_size - 1}], ' ')
                FOR n IN generate_series(1, greatest(len(words) - {shingle_size - 1}, sign(len(words))))
            ]) AS shingle FROM (SELECT {key}, {words_sql} AS words FROM {table})))"""


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard.near_duplicate_groups(
        read(spark, data_dir), shingle_words=4, threshold=0.85
    )


_LOWER_CASE_SQL = f"""(
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents)"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
    WITH RECURSIVE sets AS MATERIALIZED {_shingles_sql(_LOWER_CASE_SQL, "doc_id", _WORDS_SQL, 4)},
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sets a JOIN sets b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS one FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(one) AS component_id,
           count(*) AS component_size
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY ALL"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and their spans, as comma-separated ``license:start:end``."""
    notices = F.col("licenses")
    return licenses.scan_licenses(read(spark, data_dir)).select(
        "doc_id",
        F.size(notices).cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct(notices["license"])), ",").alias(
            "license_ids"
        ),
        F.array_max(notices["containment"]).alias("max_containment"),
        _format_spans(notices, "license").alias("notices"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    return passages.remove_repeated_passages(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2(F.array_join(matches(WORD), " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 50 AS whole
        FROM words WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    covered AS (
        SELECT *,
               bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut
        FROM (SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
              FROM windows))
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), ''))
           AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th vector's top 5 neighbours by inner product, quantising to steps of 1 / 256."""

    def quantise(component: Column) -> Column:
        return F.when(
            F.abs(component) < math.inf, F.floor(256 * component.cast("double"))
        )

    vectors = read(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return inner_products.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
        WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.steps, v.steps)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY -score, vec_id)::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    documents = read(spark, data_dir)
    plan = mixing.plan_mix(documents, mixing.cyclic_weights(documents, SOURCE_WEIGHTS))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    return round_trip_token_files(read(spark, data_dir))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the lines that appear in five or more sources."""
    cleaned = boilerplate.remove_boilerplate_lines(read(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", F.size("removed_lines").alias("n_removed"), "text"
    )


BOILERPLATE_LINES_SQL = r"""
    WITH lines AS (
        SELECT *, trim(line, E' \t\f\r' || chr(11)) AS content FROM (
            SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
            FROM (SELECT *, string_split(text, E'\n') AS lines FROM documents WHERE text <> ''))),
    judged AS (
        SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS cut
        FROM lines)
    SELECT doc_id, count(line) AS n_lines, count(*) FILTER (cut) AS n_removed,
           coalesce(string_agg(line, E'\n' ORDER BY place) FILTER (NOT cut), text[:0]) AS text
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, documents.text"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    items = read(spark, data_dir, "benchmark")
    leaks = F.col("leaks")
    return decontamination.find_benchmark_items(read(spark, data_dir), items).select(
        "doc_id",
        (F.size(leaks) > 0).alias("contaminated"),
        F.size(leaks).cast("long").alias("n_items"),
        F.coalesce(F.array_max(leaks["containment"]), F.lit(0.0)).alias(
            "max_containment"
        ),
        F.array_join(leaks["item_id"].cast("array<string>"), ",").alias("items"),
    )


_TERMS_SQL = f"regexp_extract_all(lower(text), '{TERM}')"
_SPACED_TERMS_SQL = f"' ' || array_to_string({_TERMS_SQL}, ' ') || ' '"

BENCHMARK_LEAKS_SQL = f"""
    WITH leaks AS (
        SELECT doc_id, item_id, count(*) / items.size AS containment
        FROM {_shingles_sql("documents", "doc_id", _TERMS_SQL, 5)}
        JOIN {_shingles_sql("benchmark", "item_id", _TERMS_SQL, 5)} AS items USING (shingle)
        GROUP BY doc_id, item_id, items.size HAVING 5 * count(*) >= 4 * items.size
        UNION
        SELECT doc_id, item_id, 1
        FROM (SELECT doc_id, {_SPACED_TERMS_SQL} AS terms FROM documents)
        JOIN (SELECT item_id, {_SPACED_TERMS_SQL} AS short_item FROM benchmark
              WHERE len({_TERMS_SQL}) BETWEEN 1 AND 4) ON contains(terms, short_item))
    SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
           coalesce(max(containment), 0) AS max_containment,
           coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
    FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, a hash of their spans, and all redactions."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    identifiers = F.filter(
        "spans", lambda span: span.kind != personal_data.REVEALING_TERM
    )
    return personal_data.sanitise(read(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, personal_data.IDENTIFIERS),
        F.sha2(_format_spans(identifiers, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without labels from the held-out third."""
    documents = read(spark, data_dir)
    statistics = quality.compute_text_statistics(documents)
    model = quality.fit_quality_model(
        statistics, trusted_ids(spark, data_dir), measured=True
    )
    return quality.score_quality(statistics, model, measured=True).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high-quality, excluding the held-out third."""
    labels = read(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~_is_held_out()).select("doc_id")


def round_trip_token_files(
    documents: DataFrame, folder: str | None = None
) -> DataFrame:
    """Write token files (to shared scratch by default) and summarise each document read back."""
    spark = documents.sparkSession
    folder = folder or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents, folder, token_files.tokenizer_path(TOKENIZER), END_ID
    )
    written = token_files.read_token_files(spark, folder, as_bytes=True)
    return written.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _format_spans(spans: Column, label_field: str) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span[label_field], span.start, span.end)
    )
    return F.array_join(entries, ",")
