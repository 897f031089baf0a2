"""General-purpose relational operators that tolerate key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.hashing import row_digest
from fundcast.session import get_shuffle_partitions

# Maximum number of rows the final task of a top-N query should read.
_MAX_MERGED_ROWS = 5_000_000

# Maximum number of 64-bit hashes to broadcast (about 100 MB as a lookup table).
_MAX_BROADCAST_HASHES = 2_000_000


def count_rows(df: DataFrame, *by: str | Column) -> DataFrame:
    """Return ``n_rows`` per group, or the total if no grouping columns are given."""
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"))


def stack_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``(column_name, column_value)`` rows so one scan covers them all."""
    cast_df = df.select(*keep, *(F.col(name).cast(value_type) for name in columns))
    return cast_df.unpivot(list(keep), list(columns), "column_name", "column_value")


def get_top_n(df: DataFrame, order_by: Sequence[str | Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the total order given by ``order_by``.

    Spark sends each partition's top rows to a single task. If the partition count is high enough
    to overload that task, an intermediate merge stage is added.
    """
    n_partitions = get_shuffle_partitions(df)
    if n_partitions * limit > _MAX_MERGED_ROWS:
        position_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        local_top_n = df.sortWithinPartitions(*order_by).filter(
            position_in_partition < limit
        )
        df = local_top_n.repartition(math.isqrt(n_partitions), *df.columns)
    return df.orderBy(*order_by).limit(limit)


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    For limits up to 1000, Spark applies the group limit within each partition before the
    shuffle, so the window never receives a whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Hot keys are reduced before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Hot keys are reduced before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    non_keys = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        agg_fn(F.struct(*non_keys), F.struct(*order_by)).alias("chosen")
    )
    return deduped.select(*keys, "chosen.*").select(*df.columns)


def except_distinct(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing``, using null-safe equality.

    Unlike ``subtract``, this takes one shuffle and no join. Duplicates are combined before the
    shuffle, and only the digests of existing rows are shuffled.
    """
    existing = existing.select(*df.columns)
    digests = existing.select(
        row_digest(existing).alias("_digest"), F.lit(True).alias("_known")
    )
    candidates = df.withColumns({"_digest": row_digest(df), "_known": F.lit(False)})
    combined = candidates.unionByName(digests, allowMissingColumns=True)
    return (
        get_last_per_key(combined, ["_digest"], ["_known"])
        .filter(~F.col("_known"))
        .select(*df.columns)
    )


def find_duplicate_candidates(
    existing: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``existing`` rows that match an ``incoming`` row on ``columns``.

    This is a shuffle-free prefilter for a later comparison, so ``columns`` should be cheap to hash.
    Returns all existing rows if ``incoming`` is too large to broadcast its hashes.
    """
    if incoming.count() > _MAX_BROADCAST_HASHES:
        return existing
    hashes = F.broadcast(incoming.select(F.xxhash64(*columns).alias("_hash")))
    return existing.join(hashes, F.xxhash64(*columns) == F.col("_hash"), "left_semi")
