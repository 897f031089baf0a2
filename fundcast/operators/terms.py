"""Term statistics, vocabularies and the sparse document-term matrix for a ``text`` column.

Document text is never shuffled. Statistics are partially aggregated per term within each task, and
per-row counts are computed against a broadcast vocabulary of bounded size.
"""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.functions import text, vectors
from fundcast.functions.metrics import total
from fundcast.operators.relational import count_rows, get_top_n
from fundcast.settings import VOCAB_SIZE
from fundcast.sources.tables import create_small_dataframe


def tokenize(documents: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add ``tokens`` and ``terms`` (the tokens with stop words removed)."""
    return documents.withColumn("tokens", text.tokens(F.col("text"))).withColumn(
        "terms", text.remove_stop_words(F.col("tokens"), stop_words)
    )


def explode_terms(documents: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return one row per ``term`` occurrence, excluding stop words."""
    occurrences = documents.select(F.explode(text.tokens(F.col("text"))).alias("term"))
    return drop_stop_words(occurrences, stop_words)


def drop_stop_words(df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Drop rows whose ``term`` is a stop word. Spark broadcasts the list if it is small."""
    stop_words_df = create_small_dataframe(
        df.sparkSession, [[word.lower()] for word in stop_words], "word string"
    )
    return df.join(stop_words_df, F.col("term") == F.col("word"), "left_anti")


def compute_term_statistics(
    documents: DataFrame,
    stop_words: Collection[str],
    by: Sequence[str] = (),
    **subsets: Column
) -> DataFrame:
    """Compute ``n_occurrences`` and ``doc_freq`` (rows containing the term) per group and term.

    Each entry in ``subsets`` adds a column with the document frequency among the rows matching its
    condition. Each row is exploded into its tokens followed by its distinct tokens, so a single
    aggregation computes all counts without a row key.
    """
    tokens = F.col("tokens")
    is_distinct = F.col("position") >= F.col("n_tokens")
    exploded_tokens = F.posexplode(F.concat(tokens, F.array_distinct(tokens))).alias(
        "position", "term"
    )
    statistics = (
        documents.withColumns({"tokens": text.tokens(F.col("text")), **subsets})
        .withColumn("n_tokens", F.size(tokens))
        .select(*by, *subsets, "n_tokens", exploded_tokens)
        .groupBy(*by, "term")
        .agg(
            F.count_if(~is_distinct).alias("n_occurrences"),
            F.count_if(is_distinct).alias("doc_freq"),
            *(F.count_if(is_distinct & F.col(name)).alias(name) for name in subsets),
        )
    )
    return drop_stop_words(statistics, stop_words)


def merge_statistics(statistics: DataFrame) -> DataFrame:
    """Sum partial term statistics into totals per term."""
    totals = [F.sum(name).alias(name) for name in ("n_occurrences", "doc_freq")]
    return statistics.groupBy("term").agg(*totals)


def select_top_terms(statistics: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent terms with a zero-based ``term_index``.

    Ties are broken by term, so the selection and order are independent of partitioning. The
    unpartitioned window runs only over the selected terms.
    """
    order = [F.desc("n_occurrences"), F.col("term")]
    top_terms = get_top_n(statistics, order, size)
    return top_terms.withColumn(
        "term_index", F.row_number().over(Window.orderBy(*order)) - 1
    )


def fit_vocabulary(
    documents: DataFrame, stop_words: Collection[str], size: int = VOCAB_SIZE
) -> DataFrame:
    """Return ``term``, ``term_index`` and ``n_occurrences`` for the most frequent terms."""
    tokens = documents.select(F.explode(text.tokens(F.col("text"))).alias("term"))
    counts = drop_stop_words(count_rows(tokens, "term"), stop_words)
    vocabulary = select_top_terms(
        counts.withColumnRenamed("n_rows", "n_occurrences"), size
    )
    return vocabulary.select("term", "term_index", "n_occurrences")


def fit_idf_vocabulary(
    documents: DataFrame, stop_words: Collection[str], size: int = VOCAB_SIZE
) -> DataFrame:
    """Fit a vocabulary with ``doc_freq`` and ``idf``. Rows without terms count as documents."""
    n_documents = count_rows(documents).scalar()
    return build_vocabulary_from_statistics(
        compute_term_statistics(documents, stop_words), n_documents, size
    )


def build_vocabulary_from_statistics(
    statistics: DataFrame, n_documents: Column, size: int
) -> DataFrame:
    """Build a vocabulary with counts and ``idf`` from term statistics over ``n_documents``."""
    idf = text.inverse_document_frequency(F.col("doc_freq"), n_documents)
    vocabulary = select_top_terms(statistics, size)
    return vocabulary.select(
        "term", "term_index", "n_occurrences", "doc_freq", idf.alias("idf")
    )


def collect_vocabulary(vocabulary: DataFrame) -> pa.Table:
    """Collect a ``select_top_terms`` result in index order. Its ``size`` bounds the row count."""
    return vocabulary.toArrow().sort_by("term_index")


def with_term_vector(
    documents: DataFrame,
    output_col: str,
    terms: Sequence[str],
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Add a sparse vector of term counts per row, scaled by ``weights`` if given."""
    counts_col = "_counts" if weights else output_col
    vectorizer = build_count_vectorizer(documents.sparkSession, terms)
    vectorized_df = (
        vectorizer.setInputCol("_tokens")
        .setOutputCol(counts_col)
        .transform(documents.withColumn("_tokens", text.tokens(F.col("text"))))
    )
    if weights:
        scaling_vector = Vectors.dense(weights)
        scaler = ElementwiseProduct(
            scalingVec=scaling_vector, inputCol=counts_col, outputCol=output_col
        )
        vectorized_df = scaler.transform(vectorized_df)
    return vectorized_df.select(
        *documents.columns, vectors.with_size_metadata(output_col, max(len(terms), 1))
    )


def build_document_term_matrix(
    documents: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return one row per document and vocabulary term it contains, with the term count ``tf``.

    The columns of both inputs are included. Duplicate documents are not merged.
    """
    vocabulary_table = collect_vocabulary(vocabulary)
    lookup_df = documents.sparkSession.createDataFrame(vocabulary_table)
    return (
        with_term_vector(documents, "_vector", vocabulary_table["term"].to_pylist())
        .select(*documents.columns, F.inline(vectors.stored_entries(F.col("_vector"))))
        .withColumnsRenamed({"slot": "term_index", "value": "tf"})
        .withColumn("tf", F.col("tf").cast("int"))
        .join(F.broadcast(lookup_df), "term_index")
    )


def compute_vocabulary_coverage(
    documents: DataFrame, vocabulary: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compute coverage of tokenized ``documents``, truncating the vocabulary to each of ``sizes``."""
    terms = collect_vocabulary(vocabulary)["term"].to_pylist()
    counts_df = with_term_vector(documents, "_vector", terms).select(
        F.size("terms").alias("n_occurrences"),
        vectors.stored_entries(F.col("_vector")).alias("entries"),
    )

    def aggregate_coverage(size: int) -> Column:
        covered = F.filter("entries", lambda entry: entry["slot"] < size)
        n_covered = vectors.array_sum(covered["value"]).cast("bigint")
        return F.struct(
            F.lit(size).alias("vocab_size"),
            F.lit(min(size, len(terms))).alias("n_terms"),
            total(F.col("n_occurrences")).alias("n_occurrences"),
            total(n_covered).alias("n_covered"),
            F.count_if(F.size(covered) == 0).alias("n_uncovered_rows"),
        )

    return (
        counts_df.agg(F.array(*map(aggregate_coverage, sizes)).alias("sizes"))
        .select(F.inline("sizes"))
        .withColumn("coverage", F.try_divide("n_covered", "n_occurrences"))
    )


def compute_term_success_rates(
    prepared: DataFrame, stop_words: Collection[str], size: int = VOCAB_SIZE
) -> DataFrame:
    """Compute the campaign success rate per vocabulary term and its lift over the overall rate."""
    is_successful = F.col("final_status") == 1
    overall_rate = prepared.agg(F.avg(is_successful.cast("int"))).scalar()
    success_rate = F.col("n_successful") / F.col("doc_freq")
    statistics = compute_term_statistics(
        prepared, stop_words, n_successful=is_successful
    )
    return select_top_terms(statistics, size).select(
        "term",
        F.col("doc_freq").alias("n_rows"),
        "n_successful",
        success_rate.alias("success_rate"),
        F.try_divide(success_rate, overall_rate).alias("lift"),
    )


def build_count_vectorizer(
    spark: SparkSession, terms: Sequence[str]
) -> CountVectorizerModel:
    """Build a ``CountVectorizerModel`` for the given vocabulary.

    ``from_vocabulary`` makes one JVM call per term, which takes seconds. Terms contain no spaces,
    so they are passed as one space-delimited string. An empty vocabulary becomes a single empty
    term that matches nothing.
    """
    jvm = spark._jvm
    java_terms = jvm.java.util.regex.Pattern.compile(" ").split(" ".join(terms))
    return CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
