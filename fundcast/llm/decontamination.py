"""Benchmark decontamination: find short benchmark items inside long documents.

Each text becomes a set of shingles: n-grams of ``shingle_words`` terms, ignoring case and
punctuation, stored as 64-bit hashes. A document contains an item if the fraction of the item's
shingles found in the document is at least ``threshold``.

Candidates are generated from bottom-k MinHash sketches, the k smallest hashes of a set. Two
sketches collide if both contain the smallest hash that the sets share. An item makes up a smaller
fraction of a longer document, so no single k suits all sizes: documents and items are partitioned
by size, and k is derived from the bounds of each pair of partitions. Candidates are then verified
against their full shingle sets.

An item shorter than ``shingle_words`` is a single shingle and matches wherever its terms appear
consecutively. To support this, a document's set also includes n-grams of each such item's length.

Texts with no terms, including nulls, match nothing. Ids may be null or duplicated: each row is
matched on its own text, and items are deduplicated by id and text. Texts are never truncated. An
empty benchmark matches nothing, and an empty corpus produces empty output. Extra columns pass
through, except for ``leaks``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.columns import (
    TERM,
    bind,
    to_exact_fraction,
    indexes,
    min_count_for_fraction,
    matches,
    pack_rows,
    row_key,
    unpack_rows,
)
from fundcast.llm.sieve import join_sparse_annotations
from fundcast.llm.staging import scratch_tables, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Maximum probability that candidate generation misses an item exactly at the threshold.
MISS_PROBABILITY = 1e-6

# Growth factor between the bounds of consecutive size partitions.
_PARTITION_RATIO = 1.25

# Broadcast the index up to this many hashes (about 100 MB). Larger indexes use a shuffle join.
MAX_BROADCAST_HASHES = 1_000_000


def find_benchmark_items(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``leaks`` to each row: the ``(item_id, containment)`` of matched items, sorted by id."""
    leaks_df = _find_leaks(documents, items, shingle_words, threshold)
    annotated_df = join_sparse_annotations(pack_rows(documents, row_key()), leaks_df)
    return unpack_rows(annotated_df, {"leaks": F.coalesce("leaks", F.array())})


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop documents that contain any of the ``(item_id, text)`` benchmark items."""
    leaks_df = _find_leaks(documents, items, shingle_words, threshold)
    return unpack_rows(
        join_sparse_annotations(pack_rows(documents, row_key()), leaks_df, "left_anti")
    )


def _find_leaks(
    documents: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return ``(key, leaks)`` for each contaminated document."""
    texts_df = documents.select(row_key().alias("key"), "text")
    with scratch_tables(documents.sparkSession) as materialize:
        item_sets_df = materialize(_build_item_shingle_sets(items, width, threshold))
        widths = sorted(
            row.width for row in item_sets_df.select("width").distinct().collect()
        )
        shingles = _shingle_set(widths or [width]).alias("shingles")
        pairs_df = materialize(
            _find_candidate_pairs(
                texts_df.select("key", shingles), item_sets_df, threshold
            )
        )

        candidate_docs_df = join_sparse_annotations(
            texts_df, pairs_df.select("key"), "left_semi"
        )
        candidate_docs_df = materialize(candidate_docs_df.select("key", shingles))
        n_shared = F.size(F.array_intersect("shingles", "item_shingles"))
        containment = (F.col("n_shared") / F.size("item_shingles")).alias("containment")
        return stored(
            candidate_docs_df.join(pairs_df.join(item_sets_df, "item"), "key")
            .withColumn("n_shared", n_shared)
            .filter("n_shared >= n_needed")
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_set(F.struct("item_id", containment))).alias(
                    "leaks"
                )
            )
        )


def _term_hashes() -> Column:
    return F.transform(matches(TERM, F.lower("text")), lambda term: F.xxhash64(term))


def _shingle_hashes(terms: Column, width: int, n_shingles: Column) -> Column:
    """Hash the first ``n_shingles`` shingles of ``width`` terms.

    A shingle truncated by the end of the text has the same hash as the equivalent shorter shingle.
    """
    return F.transform(
        indexes(n_shingles),
        lambda start: F.xxhash64(*(F.get(terms, start + n) for n in range(width))),
    )


def _shingle_set(widths: list[int]) -> Column:
    """Return sorted distinct shingle hashes of ``text``; the first k form its bottom-k sketch."""

    def build_shingles(terms: Column) -> Column:
        return F.concat(
            *(
                _shingle_hashes(terms, width, F.size(terms) - width + 1)
                for width in widths
            )
        )

    return F.sort_array(F.array_distinct(bind(_term_hashes(), build_shingles)))


def _build_item_shingle_sets(
    items: DataFrame, width: int, threshold: float
) -> DataFrame:
    def build_shingles(terms: Column) -> Column:
        n_terms = F.size(terms)
        return _shingle_hashes(
            terms, width, F.greatest(n_terms - width + 1, F.least(n_terms, F.lit(1)))
        )

    item_sets_df = (
        items.select("item_id", "text")
        .distinct()
        .select(
            F.xxhash64("item_id", "text").alias("item"),
            "item_id",
            F.least(F.size(_term_hashes()), F.lit(width)).alias("width"),
            F.sort_array(F.array_distinct(bind(_term_hashes(), build_shingles))).alias(
                "item_shingles"
            ),
        )
    )
    n_needed = min_count_for_fraction(
        to_exact_fraction(threshold), F.size("item_shingles")
    )
    return item_sets_df.withColumn("n_needed", n_needed.cast("int")).filter(
        "n_needed > 0"
    )


def _find_candidate_pairs(
    doc_sets_df: DataFrame, item_sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``(key, item)`` pairs whose sketches collide."""
    # An item's sketch omits fewer than n_needed hashes, so it contains the smallest shared hash.
    item_size = F.size("item_shingles")
    item_sketch = F.slice("item_shingles", 1, item_size - F.col("n_needed") + 1)
    min_overlap = min_count_for_fraction(
        to_exact_fraction(threshold), _partition_bounds(item_size)[0]
    )
    index_df = item_sets_df.select(
        "item", min_overlap.alias("overlap"), F.explode(item_sketch).alias("hash")
    )
    n_hashes, global_min_overlap = index_df.agg(F.count("*"), F.min("overlap")).first()
    if n_hashes <= MAX_BROADCAST_HASHES:
        index_df = F.broadcast(index_df)

    doc_sets_df = doc_sets_df.withColumn(
        "size_bound", _partition_bounds(F.size("shingles"))[1]
    )
    size_bound = F.col("size_bound")
    overlap = F.col("overlap")
    doc_sketch = F.slice(
        "shingles", 1, _sketch_length(size_bound, F.lit(global_min_overlap or 1))
    )
    return (
        doc_sets_df.select(
            "key", "size_bound", F.posexplode(doc_sketch).alias("rank", "hash")
        )
        .join(index_df, "hash")
        .filter(
            (size_bound >= overlap)
            & (F.col("rank") < _sketch_length(size_bound, overlap))
        )
        .select("key", "item")
        .distinct()
    )


def _partition_bounds(size: Column) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the size partition containing ``size``."""
    partition = F.floor(F.log(_PARTITION_RATIO, F.greatest(size, F.lit(1))))
    lower_bound = F.pow(_PARTITION_RATIO, partition)
    return F.floor(lower_bound), F.ceil(lower_bound * _PARTITION_RATIO)


def _sketch_length(size: Column, overlap: Column) -> Column:
    """Return the smallest sketch length k whose miss probability is at most ``MISS_PROBABILITY``.

    The probability of missing all shared hashes is bounded by ``(1 - k / size) ** overlap``.
    """
    return F.ceil(size * (1 - F.pow(MISS_PROBABILITY, 1 / overlap))).cast("int")
