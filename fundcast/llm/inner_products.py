"""Exact top-k inner product search, pruned with norm bounds and SVD-rotated partial products."""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fundcast.llm.batches import expand_group_indices
from fundcast.llm.staging import scratch_tables, stored
from fundcast.llm.totals import sum_over_batches
from fundcast.operators.relational import get_top_n_per_group
from fundcast.session import get_shuffle_partitions

# Approximate limit on vector components per block. A task holds one query and one item block.
BLOCK_VALUES = 2_000_000

# Minimum block size when splitting items across idle partitions, so that pruning stays effective.
_MIN_BLOCK_ITEMS = 1024

# Batch sizes: queries and items per matrix product, and components per exact scoring batch.
_STEP_QUERIES = 1024
_STEP_ITEMS = 128
_STEP_VALUES = 1_000_000

# Fraction of the spectral energy in the head: the leading rotated components, multiplied first.
_HEAD_ENERGY = 0.8

# Bounds are relaxed by this fraction of the product of the norms, well above any rounding error.
_FLOAT_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` items for each query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``. Each query block scans each item block in
    descending norm order and stops once no remaining item can reach the top ``k``. Vectors are
    rotated onto the items' singular vectors, so the leading components give most of an inner
    product and the Cauchy-Schwarz inequality bounds the rest. Only pairs that survive this pruning
    are scored exactly, with ties broken by the smaller id. Integer vectors give exact long scores
    and raise an error if those could overflow.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids are deduplicated by keeping the smallest vector. A query
    with fewer than ``k`` candidates returns all of them, so an empty input returns no rows. Other
    columns are ignored.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, items)
    )
    value_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    with scratch_tables(items.sparkSession) as materialize:
        queries, items = materialize(_clean_vectors(queries, value_type)), materialize(
            _clean_vectors(items, value_type)
        )
        (n_queries, query_dim), (n_items, item_dim) = _shape(queries), _shape(items)
        dim = max(query_dim, item_dim, 1)
        search = partial(
            _search_blocks, k, skip_own_id, *_compute_svd_rotation(items, dim)
        )

        n_query_blocks = n_queries * dim // block_values + 1
        n_parallel = min(
            get_shuffle_partitions(items) // n_query_blocks, n_items // _MIN_BLOCK_ITEMS
        )
        n_item_blocks = max(n_items * dim // block_values + 1, n_parallel)
        candidates = (
            _group_by_block_pair(
                queries, "query_block", n_query_blocks, "item_block", n_item_blocks
            )
            .cogroup(
                _group_by_block_pair(
                    items, "item_block", n_item_blocks, "query_block", n_query_blocks
                )
            )
            .applyInArrow(
                lambda left, right: search(left, right),
                f"query_id long, vec_id long, score {value_type}",
            )
        )
        top_k = get_top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return stored(
            top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
        )


def _clean_vectors(vectors: DataFrame, value_type: str) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{value_type}>")
    ).dropna()
    finite = vectors.filter(
        F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    )
    return finite.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _shape(vectors: DataFrame) -> tuple[int, int]:
    return tuple(
        vectors.agg(F.count("*"), F.max(F.size("embedding"))).fillna(0).first()
    )


def _group_by_block_pair(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_col: str,
    n_other_blocks: int,
):
    blocks = vectors.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
    )
    blocks = blocks.withColumn(
        other_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )
    return blocks.groupBy("query_block", "item_block")


def _compute_svd_rotation(items: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the items' right singular vectors as columns, and the number of head components."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        vectors = _to_matrix(batch["embedding"], dim).astype(float)
        return vectors.T @ vectors

    rotation, energies, _ = np.linalg.svd(
        sum_over_batches(items, compute_gram_matrix, (dim, dim))
    )
    return (
        rotation,
        int(np.searchsorted(np.cumsum(energies), _HEAD_ENERGY * energies.sum())) + 1,
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


class _Block(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    heads: np.ndarray
    tail_norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, rotation: np.ndarray, n_head: int) -> "_Block":
        vectors = _to_matrix(table["embedding"].combine_chunks(), len(rotation))
        rotated = vectors @ rotation
        norms, tail_norms = (
            np.linalg.norm(x, axis=1) for x in (rotated, rotated[:, n_head:])
        )
        return cls(
            table["vec_id"].to_numpy(), vectors, norms, rotated[:, :n_head], tail_norms
        )

    def take(self, indices) -> "_Block":
        return _Block(*(column[indices] for column in self))

    def steps(self, batch_size: int):
        return (
            self.take(slice(i, i + batch_size))
            for i in range(0, len(self.ids), batch_size)
        )


def _search_blocks(
    k: int, skip_own_id: bool, rotation: np.ndarray, n_head: int, *tables: pa.Table
) -> pa.Table:
    queries, items = (_Block.of(table, rotation, n_head) for table in tables)
    score_bound = queries.norms.max(initial=0) * items.norms.max(initial=0)
    if items.vectors.dtype.kind == "i" and score_bound >= 2**63:
        raise OverflowError(
            "these inner products may not fit 64 bits; pass the vectors as doubles"
        )
    items = items.take(np.lexsort((items.ids, -items.norms)))
    query_batches = list(queries.steps(_STEP_QUERIES)) or [queries]
    return pa.concat_tables(
        _search_top_k(batch, items, k, skip_own_id) for batch in query_batches
    )


def _search_top_k(
    queries: _Block, items: _Block, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top ``k`` items for each query. Items must be sorted by descending norm."""
    top_k = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, items.vectors.dtype),
    )
    kth_scores = np.full(len(queries.ids), -np.inf)
    for batch in items.steps(_STEP_ITEMS):
        norm_bounds = queries.norms * batch.norms[0]
        thresholds = kth_scores - _FLOAT_TOLERANCE * norm_bounds
        active = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active):
            break
        pair_bounds = queries.heads[active] @ batch.heads.T
        pair_bounds += np.outer(queries.tail_norms[active], batch.tail_norms)
        is_candidate = pair_bounds >= thresholds[active, None]
        if skip_own_id:
            is_candidate &= queries.ids[active, None] != batch.ids
        row_idx, item_idx = np.nonzero(is_candidate)
        scores = _paired_inner_products(
            queries.vectors, active[row_idx], batch.vectors, item_idx
        )

        query_idx, ids, scores = map(
            np.concatenate, zip(top_k, (active[row_idx], batch.ids[item_idx], scores))
        )
        order = np.lexsort((ids, -scores, query_idx))
        _, rank = expand_group_indices(np.bincount(query_idx))
        top_idx = order[rank < k]
        kth_idx = order[rank == k - 1]
        top_k, kth_scores[query_idx[kth_idx]] = (
            query_idx[top_idx],
            ids[top_idx],
            scores[top_idx],
        ), scores[kth_idx]
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _paired_inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the exact row-wise inner products of ``left[left_idx]`` and ``right[right_idx]``."""
    n_batches = len(left_idx) * left.shape[1] // _STEP_VALUES + 1
    batches = zip(
        np.array_split(left_idx, n_batches), np.array_split(right_idx, n_batches)
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", left[a], right[b]) for a, b in batches]
    )
