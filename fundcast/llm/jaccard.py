"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with ASCII letters
lowercased. A shorter text is one shingle, and a null or blank text has none and matches nothing.
Shingles and sets are compared by 64-bit hash. Texts are never truncated, the threshold is
inclusive, an empty input returns no rows, and extra columns may have any name.

A corpus does not fit in one tree, so Spark first filters and partitions it without losing matches:

1. Deduplicate identical sets, then filter on bottom-k *sketches*: roughly the smallest third of
   each set's hashes. Similar sets have overlapping sketches, so a set whose sketch is mostly
   unique is pruned.
2. Drop shingles that occur in only one remaining set. They still count toward its size.
3. Apply prefix filtering: two similar sets must share one of their rarest shingles. Each set is
   assigned to the buckets (``area``) of those shingles; the shingles of a group of near duplicates
   mostly map to the same bucket.
4. Split buckets into blocks of bounded size, and join each block or block pair (``tile``) with a
   signature tree.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.batches import (
    Words,
    counts_to_offsets,
    expand_group_indices,
    group_sums,
    mix64,
    find_run_starts,
    make_text_udf,
)
from fundcast.llm.columns import (
    to_exact_fraction,
    min_count_for_fraction,
    pack_rows,
    row_key,
    unpack_rows,
)
from fundcast.llm.components import connected_components
from fundcast.llm.postings import Hasher, Postings, find_repeated_hashes
from fundcast.llm.sieve import join_sparse_annotations
from fundcast.llm.signature_tree import SignatureTree
from fundcast.llm.staging import Materializer, scratch_tables, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate number of sets per block. Every _SHINGLES_PER_LOAD shingles count as one extra set.
BLOCK_SETS = 128
_SHINGLES_PER_LOAD = 8192

# Fraction of the required overlap that appears in both sketches of a similar pair. A larger value
# makes sketches longer and prunes more sets; it does not change the result.
SKETCHED_SHARE = Fraction(1, 4)


class JaccardJoin(NamedTuple):
    """The result of a Jaccard similarity self-join.

    ``members``: doc_id, n_shingles and set_id for every row. Identical sets share a set_id.
    ``links``: left and right set_id (left < right) and jaccard for all similar, distinct sets.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> JaccardJoin:
    """Find all pairs of distinct shingle sets whose Jaccard similarity is at least ``threshold``.

    Identical sets are not expanded into pairs. Every row appears in ``members`` regardless of its
    id; an empty set has a null set_id. If only the groups are needed, ``near_duplicate_groups``
    avoids enumerating the pairs.
    """
    members = stored(_build_set_members(documents, shingle_words))
    with scratch_tables(documents.sparkSession) as materialize:
        search = _CandidateSearch(
            documents, members, shingle_words, threshold, block_sets, materialize
        )
        links = stored(search.links())
    return JaccardJoin(members.select("key.doc_id", "n_shingles", "set_id"), links)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Each
    row is matched on its own text, even if its id is duplicated or null; a component with only null
    ids has a null ``component_id``. Duplicate rows are treated like any other duplicate texts.
    """
    groups = _assign_components(documents, shingle_words, threshold, block_sets)
    component_id = F.col("leader.doc_id").alias("component_id")
    return groups.select("key.doc_id", "n_shingles", component_id, "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Texts without words are all kept, but rows with the same id and text are always deduplicated.
    """
    groups = _assign_components(documents, shingle_words, threshold, block_sets)
    representatives = groups.filter(F.col("key") == F.col("leader")).select("key")
    rows = pack_rows(documents, row_key()).dropDuplicates(["key"])
    return unpack_rows(rows.join(representatives.distinct(), "key", "left_semi"))


def _assign_components(
    documents: DataFrame, width: int, threshold: float, block_sets: int
) -> DataFrame:
    """Return each row's key, n_shingles, representative key (``leader``) and component_size."""
    with scratch_tables(documents.sparkSession) as materialize:
        members = materialize(_build_set_members(documents, width))
        components = _CandidateSearch(
            documents, members, width, threshold, block_sets, materialize
        ).components()
        members = members.join(components, "set_id", "left")
        members = materialize(
            members.withColumn("component", F.coalesce("component", "set_id"))
        )
        min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
        groups = members.dropna(subset="component").groupBy("component")
        groups = materialize(
            groups.agg(min_key.alias("leader"), F.count("*").alias("component_size"))
        )
        return stored(
            members.join(groups, "component", "left").select(
                "key",
                "n_shingles",
                F.coalesce("leader", "key").alias("leader"),
                F.coalesce("component_size", F.lit(1)).alias("component_size"),
            )
        )


def _build_set_members(documents: DataFrame, width: int) -> DataFrame:
    summarize_udf = make_text_udf(
        partial(_summarize_shingle_sets, width),
        "struct<set_id: long, n_shingles: long>",
    )
    summaries = documents.select(
        row_key().alias("key"), summarize_udf("text").alias("set")
    )
    return summaries.select("key", "set.*")


class _CandidateSearch:
    """Finds the shingle sets that may have a match and buckets them for comparison."""

    def __init__(
        self,
        documents: DataFrame,
        members: DataFrame,
        width: int,
        threshold: float,
        block_sets: int,
        keep: Materializer,
    ):
        self._threshold = to_exact_fraction(threshold)
        self._block_sets = block_sets
        self._keep = keep
        candidates = keep(self._candidates(documents, members, width))
        self._sets = keep(self._mostly_shared_sets(documents, candidates, width))
        self._neighbours = keep(self._neighbourhoods())

    def links(self) -> DataFrame:
        """Return ``(left, right, jaccard)`` for every pair of similar sets."""
        tiles = self._block_pairs(self._neighbours.withColumn("settled", F.lit(False)))
        schema = "left long, right long, jaccard double"
        return self._join(tiles, self._sets, _find_all_links, schema).distinct()

    def components(self) -> DataFrame:
        """Return ``(set_id, component)`` for the sets that have at least one match.

        Joins within single blocks already connect a large group of near duplicates. Cross-block
        joins are then needed only for sets outside a bucket's largest component, so the cost of
        such a group is linear in its size rather than quadratic.
        """
        sizes = self._neighbours.groupBy("area").agg(
            F.count("*").alias("n_sets"), self._n_blocks(F.lit(True)).alias("n_blocks")
        )
        buckets = self._neighbours.join(self._keep(sizes.filter("n_sets > 1")), "area")
        edges = self._span(self._single_blocks(buckets), self._sets)
        components = connected_components(edges, self._keep)

        split_buckets = buckets.filter("n_blocks > 1").select(*self._neighbours.columns)
        if not split_buckets.isEmpty():
            tiles = self._keep(
                self._block_pairs(self._mark_settled(split_buckets, components))
            )
            edges = self._span(tiles, self._sets_in(tiles))
            components = connected_components(edges.union(components), self._keep)
        return components.toDF("set_id", "component")

    def _candidates(
        self, documents: DataFrame, members: DataFrame, width: int
    ) -> DataFrame:
        """Return one ``(set_id, n_shingles, key)`` row per set that passes the sketch filter."""
        min_overlap = min_count_for_fraction(self._threshold, F.col("n_shingles"))
        min_shared = min_count_for_fraction(SKETCHED_SHARE, min_overlap)
        n_postings = members.agg(
            F.sum(F.col("n_shingles") - min_overlap + min_shared)
        ).first()[0]
        hasher = partial(_hash_sketches, width, self._threshold)
        sets = members.groupBy("set_id").agg(
            F.max("n_shingles").alias("n_shingles"), F.min("key").alias("key")
        )
        shared = self._shared(documents, hasher, n_postings)
        sets = sets.join(
            shared.select("set_id", F.size("shingles").alias("n_shared")), "set_id"
        )
        return sets.filter(F.col("n_shared") >= min_shared).drop("n_shared")

    def _mostly_shared_sets(
        self, documents: DataFrame, candidates: DataFrame, width: int
    ) -> DataFrame:
        """Return ``(set_id, n_shingles, shingles)`` for candidates that share enough shingles.

        ``shingles`` lists only those that also occur in another candidate.
        """
        texts = documents.select(row_key().alias("key"), "text")
        texts = join_sparse_annotations(texts, candidates.select("key"), "left_semi")
        n_postings = candidates.agg(F.sum("n_shingles")).first()[0]
        sizes = candidates.select("set_id", "n_shingles").toDF("owner", "size")
        sets = self._shared(texts, partial(_hash_shingles, width), n_postings, sizes)
        return sets.filter(
            F.size("shingles")
            >= min_count_for_fraction(self._threshold, F.col("n_shingles"))
        )

    def _shared(
        self,
        rows: DataFrame,
        hasher: Hasher,
        n_postings: int | None,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        texts = rows.select("text")
        n_postings = n_postings or 0
        shared = find_repeated_hashes(
            texts, hasher, n_postings, spare_first=False, keep=self._keep, sizes=sizes
        )
        column_mapping = {"owner": "set_id", "hashes": "shingles", "size": "n_shingles"}
        return shared.withColumnsRenamed(column_mapping)

    def _neighbourhoods(self) -> DataFrame:
        """Bucket sets by their rarest shingles, returning ``(area, set_id, load)``.

        A shingle's bucket key (``area``) is derived from the largest set that contains it.
        """
        postings = self._sets.select(
            "set_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        bucket_key = F.shiftleft("n_shingles", 40).bitwiseOR(
            F.shiftrightunsigned("set_id", 24)
        )
        counts = postings.groupBy("shingle").agg(
            F.count("*").alias("n_sets"), F.max(bucket_key).alias("area")
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("n_sets", "area")))["area"]
        ranked = (
            postings.join(self._keep(counts.filter("n_sets > 1")), "shingle")
            .groupBy("set_id", "n_shingles")
            .agg(rarest_first.alias("areas"))
        )
        prefix_len = (
            F.size("areas")
            - min_count_for_fraction(self._threshold, F.col("n_shingles"))
            + 1
        )
        prefix_keys = F.array_distinct(
            F.slice("areas", 1, F.greatest(prefix_len, F.lit(0)).cast("int"))
        )
        load = F.least(
            1 + F.col("n_shingles") / _SHINGLES_PER_LOAD, F.lit(self._block_sets)
        )
        return ranked.select(
            F.explode(prefix_keys).alias("area"), "set_id", load.alias("load")
        )

    def _n_blocks(self, condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("load")).otherwise(0)) / self._block_sets
        )

    def _single_blocks(self, buckets: DataFrame) -> DataFrame:
        """Assign one tile per block.

        A multi-block bucket is hash-partitioned with two salts, so that edges also cross blocks.
        """
        salts = F.sequence(F.lit(1), F.least("n_blocks", F.lit(2)))
        block = F.pmod(F.xxhash64("area", "deal", "set_id"), "n_blocks")
        salted = buckets.withColumn("deal", F.explode(salts))
        return salted.select("set_id", F.xxhash64("area", "deal", block).alias("tile"))

    def _mark_settled(self, buckets: DataFrame, components: DataFrame) -> DataFrame:
        """Add a ``settled`` flag for sets in the largest component of their bucket."""
        labelled = buckets.join(
            components.toDF("set_id", "component"), "set_id", "left"
        )
        labelled = self._keep(
            labelled.withColumn("component", F.coalesce("component", "set_id"))
        )
        sizes = labelled.groupBy("area", "component").count()
        largest = F.max(F.struct("count", "component"))["component"]
        main_components = self._keep(sizes.groupBy("area").agg(largest.alias("main")))
        return labelled.join(main_components, "area").withColumn(
            "settled", F.expr("component = main")
        )

    def _block_pairs(self, buckets: DataFrame) -> DataFrame:
        """Assign a tile to each block pair in a bucket, unless both hold only ``settled`` sets."""
        settled = F.col("settled")
        sizes = buckets.groupBy("area").agg(
            self._n_blocks(~settled).alias("n_open"),
            self._n_blocks(settled).alias("n_settled"),
        )
        n_open = F.col("n_open")
        n_settled = F.col("n_settled")
        set_hash = F.xxhash64("set_id")
        block = F.when(settled, n_open + F.pmod(set_hash, n_settled)).otherwise(
            F.pmod(set_hash, n_open)
        )
        n_partners = F.when(settled, n_open).otherwise(n_open + n_settled)
        tile = F.xxhash64(
            "area", F.least("block", "partner"), F.greatest("block", "partner")
        )
        return (
            buckets.join(self._keep(sizes.filter(n_open > 0)), "area")
            .withColumn("block", block)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
            .filter((F.col("block") != F.col("partner")) | (n_open + n_settled == 1))
            .select("set_id", tile.alias("tile"))
        )

    def _sets_in(self, tiles: DataFrame) -> DataFrame:
        """Select the sets referenced by a few tiles without shuffling the other sets' shingles."""
        sets = self._sets.withColumnRenamed("set_id", "key")
        required_keys = tiles.select(F.col("set_id").alias("key")).distinct()
        return join_sparse_annotations(
            sets, required_keys, "left_semi"
        ).withColumnRenamed("key", "set_id")

    def _span(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        return self._join(tiles, sets, _find_spanning_links, "left long, right long")

    def _join(
        self, tiles: DataFrame, sets: DataFrame, join_tile, schema: str
    ) -> DataFrame:
        threshold = self._threshold
        sets_by_tile = tiles.join(sets, "set_id").groupBy("tile")
        return sets_by_tile.applyInArrow(
            lambda tile: join_tile(tile, threshold), schema
        )


def _shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's set id and size, and a flat array of shingles sorted within each set."""
    words = Words.of(texts, lower=True)
    windows = words.windows(width, short_as_one=True)
    shingles = windows.hashes(words.hashes())
    for start, stop in pairwise([*find_run_starts(windows.text), len(shingles)]):
        shingles[start:stop].sort()
    distinct_idx = find_run_starts(windows.text, shingles)
    sizes = np.bincount(windows.text[distinct_idx], minlength=len(texts))
    shingles = shingles[distinct_idx]
    return (
        group_sums(mix64(shingles), counts_to_offsets(sizes), np.uint64).view(np.int64),
        sizes,
        shingles,
    )


def _summarize_shingle_sets(width: int, texts: pa.Array) -> pa.StructArray:
    set_ids, sizes, _ = _shingle_sets(texts, width)
    columns = [pa.array(set_ids, mask=sizes == 0), sizes]
    return pa.StructArray.from_arrays(columns, ["set_id", "n_shingles"])


def _hash_shingles(width: int, rows: pa.RecordBatch) -> tuple[Postings, np.ndarray]:
    set_ids, sizes, shingles = _shingle_sets(rows["text"], width)
    return Postings(shingles, np.repeat(set_ids, sizes)), shingles


def sketch_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the bottom-k sketch length for each set size.

    A sketch omits at most a fraction 1 - ``SKETCHED_SHARE`` of the minimum overlap for a match.
    Only the largest hashes are omitted, so both sketches of a similar pair contain the pair's
    smallest common hashes.
    """
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    omitted_fraction = 1 - SKETCHED_SHARE
    return (
        sizes
        - min_overlaps * omitted_fraction.numerator // omitted_fraction.denominator
    )


def _hash_sketches(
    width: int, threshold: Fraction, rows: pa.RecordBatch
) -> tuple[Postings, np.ndarray]:
    set_ids, sizes, shingles = _shingle_sets(rows["text"], width)
    text_idx, rank = expand_group_indices(sketch_lengths(sizes, threshold))
    sketch_hashes = shingles[counts_to_offsets(sizes)[text_idx] + rank]
    return Postings(sketch_hashes, set_ids[text_idx]), sketch_hashes


def _build_signature_tree(tile: pa.Table, threshold: Fraction) -> SignatureTree:
    shingles = tile["shingles"].combine_chunks()
    offsets = counts_to_offsets(shingles.value_lengths().to_numpy())
    sizes = tile["n_shingles"].to_pylist()
    return SignatureTree(shingles.flatten().to_numpy(), offsets, sizes, threshold)


def _find_spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("set_id")
    set_ids = tile["set_id"].to_numpy()
    root_ids = set_ids[_build_signature_tree(tile, threshold).leaders()]
    return pa.table({"left": root_ids, "right": set_ids}).filter(root_ids != set_ids)


def _find_all_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    set_ids = tile["set_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    i, j, overlap = (
        np.array(_build_signature_tree(tile, threshold).links(), np.int64)
        .reshape(-1, 3)
        .T
    )
    left, right = np.sort([set_ids[i], set_ids[j]], axis=0)
    jaccard = overlap / (sizes[i] + sizes[j] - overlap)
    return pa.table({"left": left, "right": right, "jaccard": jaccard})
