"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a data directory as described in
``fundcast.llm.queries``. All stages except the last return rows of ``docs`` with the same schema.
See each stage's operator for how null, empty, very long and duplicate rows are handled. Every
stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from fundcast.llm import decontamination, jaccard, mixing, quality, queries
from fundcast.llm.staging import scratch_tables, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model using the trusted documents and drop the documents it rejects.

    Null text is treated as empty. If there are no positive labels, all rows are kept.
    """
    model = quality.fit_quality_model(docs, queries.trusted_ids(spark, sf_dir))
    return quality.drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Duplicate rows collapse to one. Null and blank texts never match, so they are kept.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    A null source is treated as its own source. Documents with no words are never sampled.
    """
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row as token ids and return its ``(doc_id, start, n_tokens, ids_crc32)``.

    Each copy produced by mixing is a separate document. Rows with a null id sort last.
    """
    return queries.round_trip_token_files(docs, folder)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet.

    Token files are written to ``folder``, a new directory that defaults to one under the shared
    directory.
    """
    docs = queries.read(spark, sf_dir)
    *selection_stages, (_, write_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in selection_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(write_stage(spark, docs, sf_dir, folder))
