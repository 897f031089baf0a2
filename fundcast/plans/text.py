"""Queries over campaign text: tokens, vocabulary and term weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import terms
from fundcast.operators.splits import hash_holdout
from fundcast.plans import sql
from fundcast.settings import GRID_VOCAB_SIZES
from fundcast.sources.catalog import load_corpus


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's tokens and terms (tokens with stop words removed)."""
    return terms.tokenize(*load_corpus(spark, data_dir)).select(
        "project_id", "tokens", "terms"
    )


TOKENIZE_TEXT_SQL = f"""
    SELECT project_id, tokens, list_filter(tokens, lambda t: NOT list_contains(stop, t)) AS terms
    FROM (SELECT project_id, {sql.TOKENS} AS tokens,
                 (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop
          FROM campaigns_prepared)"""


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20,000 most frequent terms, with indices that do not depend on partitioning."""
    return terms.fit_vocabulary(*load_corpus(spark, data_dir))


BUILD_VOCABULARY_SQL = f"""
    WITH {sql.documents()} SELECT term, term_index, n_occurrences FROM vocabulary"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and inverse document frequency of each vocabulary term."""
    return terms.fit_idf_vocabulary(*load_corpus(spark, data_dir)).select(
        "term", "doc_freq", "idf"
    )


IDF_WEIGHTS_SQL = f"WITH {sql.documents()} SELECT term, doc_freq, idf FROM vocabulary"


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term frequencies per campaign as a sparse document-term matrix in long format."""
    prepared_df, stop_words = load_corpus(spark, data_dir)
    doc_term_df = terms.build_document_term_matrix(
        prepared_df, terms.fit_vocabulary(prepared_df, stop_words)
    )
    return doc_term_df.select("project_id", "term", "term_index", "tf")


TERM_COUNTS_SQL = f"""
    WITH {sql.documents()} SELECT project_id, term, term_index, tf::INT AS tf
    FROM documents JOIN counts USING (document) JOIN vocabulary USING (term)"""


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for each campaign's vocabulary terms in long format."""
    prepared_df, stop_words = load_corpus(spark, data_dir)
    doc_term_df = terms.build_document_term_matrix(
        prepared_df, terms.fit_idf_vocabulary(prepared_df, stop_words)
    )
    return doc_term_df.select(
        "project_id", "term", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


TFIDF_WEIGHTS_SQL = f"""
    WITH {sql.documents()} SELECT project_id, term, tf * idf AS tfidf
    FROM documents JOIN counts USING (document) JOIN vocabulary USING (term)"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure test set term coverage for each vocabulary size in the tuning grid."""
    prepared_df, stop_words = load_corpus(spark, data_dir)
    train_df, test_df = hash_holdout(prepared_df)
    vocab_df = terms.fit_vocabulary(train_df, stop_words, max(GRID_VOCAB_SIZES))
    return terms.compute_vocabulary_coverage(
        terms.tokenize(test_df, stop_words), vocab_df, GRID_VOCAB_SIZES
    )


VOCABULARY_COVERAGE_SQL = f"""
    WITH {sql.documents(fitted_on=sql.IS_TRAINING)},
    held_out AS (SELECT * FROM counts LEFT JOIN vocabulary USING (term) WHERE NOT fitted)
    SELECT *, n_covered / nullif(n_occurrences, 0) AS coverage FROM (
        SELECT vocab_size,
            (SELECT count(*) FROM vocabulary WHERE term_index < vocab_size)::INT AS n_terms,
            (SELECT coalesce(sum(tf), 0) FROM held_out)::BIGINT AS n_occurrences,
            (SELECT coalesce(sum(tf), 0) FROM held_out WHERE term_index < vocab_size)::BIGINT
                AS n_covered,
            (SELECT count(*) FROM documents WHERE NOT fitted)
                - (SELECT count(DISTINCT document) FROM held_out WHERE term_index < vocab_size)
                AS n_uncovered_rows
        FROM (VALUES (5000), (10000), (20000)) sizes(vocab_size))"""


def term_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vocabulary term's campaign success rate and its lift over the overall rate."""
    return terms.compute_term_success_rates(*load_corpus(spark, data_dir))


TERM_SUCCESS_RATES_SQL = f"""
    WITH {sql.documents()}
    SELECT term, count(*) AS n_rows, sum(final_status)::BIGINT AS n_successful,
           avg(final_status) AS success_rate,
           success_rate / (SELECT nullif(avg(final_status), 0) FROM documents) AS lift
    FROM documents JOIN counts USING (document) JOIN vocabulary USING (term) GROUP BY term"""
