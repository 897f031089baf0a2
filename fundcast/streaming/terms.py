"""Incremental term counts for refreshing the vocabulary and IDF without reprocessing old text."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast import schemas
from fundcast.operators.terms import (
    merge_statistics,
    compute_term_statistics,
    build_vocabulary_from_statistics,
)
from fundcast.schemas import BIGINT, STRING
from fundcast.settings import VOCAB_SIZE
from fundcast.sources.versioned import VersionedTable
from fundcast.streaming.arrivals import FileStreamSource

_TERM_COUNTS_SCHEMA = schemas.build_schema(
    term=STRING, n_occurrences=BIGINT, doc_freq=BIGINT
)


def get_term_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the term counts table. All terms are retained, as rare ones may become frequent.

    The row with a null term stores the total document count in ``doc_freq``.
    """
    return VersionedTable(spark, path, _TERM_COUNTS_SCHEMA, merge_statistics)


def get_current_vocabulary(
    spark: SparkSession, path: str, size: int = VOCAB_SIZE
) -> DataFrame:
    """Build the vocabulary, with counts and ``idf``, from the term counts table at ``path``."""
    counts = get_term_counts_table(spark, path).read()
    n_documents = counts.filter(F.isnull("term")).agg(F.sum("doc_freq")).scalar()
    return build_vocabulary_from_statistics(
        counts.filter(F.isnotnull("term")), n_documents, size
    )


def count_arriving_terms(
    spark: SparkSession,
    source: FileStreamSource,
    output_path: str,
    stop_words: Collection[str],
) -> DataFrame:
    """Update term counts at ``output_path`` from prepared campaigns and return the vocabulary."""

    def count_terms(batch_df: DataFrame) -> DataFrame:
        doc_count_df = batch_df.agg(F.count("*").alias("doc_freq"))
        return compute_term_statistics(batch_df, stop_words).unionByName(
            doc_count_df, allowMissingColumns=True
        )

    texts = source.read(spark, schemas.PREPARED).select("text")
    source.add_to(texts, get_term_counts_table(spark, output_path), count_terms)
    return get_current_vocabulary(spark, output_path)
