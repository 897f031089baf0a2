"""Approximate aggregations that scan once and shuffle fixed-size sketches instead of rows.

Each task builds a sketch. Sketches are merged in two stages, first within shards, so that no
single task has to read all of them.
"""

import math
from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.metrics import total
from fundcast.operators.relational import count_rows, stack_columns, get_top_n
from fundcast.operators.terms import explode_terms
from fundcast.session import get_shuffle_partitions
from fundcast.sources.workspace import checkpoint_dataframe

# 2**14 retained hashes give distinct counts with a standard error of 0.8 percent.
_THETA_LOG_SIZE = 14

# A KLL sketch of this size has a normalized rank error below 0.04 percent, at 99 percent
# confidence.
_KLL_SIZE = 8192

# Approximating each class's scores with this many quantiles changes the AUC by at most 0.001.
_AUC_QUANTILES = 1000

# A frequent-items sketch has a maximum error of 3.5 / map size times its row count and reports
# items with counts above twice that error. Its load factor is 0.75.
_TRACKED_PER_REPORTED = 2 * 3.5 * 0.75


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect the
    estimate. Values are hashed first because the sketch ignores empty strings.
    """

    def sketch_expr(name: str) -> Column:
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        sketch = F.theta_sketch_agg(hashed, _THETA_LOG_SIZE)
        return F.struct(F.count(name).alias("n_values"), sketch.alias("sketch")).alias(
            name
        )

    def estimate_expr(name: str) -> Column:
        merged = F.theta_union_agg(F.col(name)["sketch"], _THETA_LOG_SIZE)
        return F.struct(
            F.lit(name).alias("column_name"),
            total(F.col(name)["n_values"]).alias("n_values"),
            F.theta_sketch_estimate(merged).alias("approx_distinct"),
        )

    shards = df.groupBy(_shard(df)).agg(*map(sketch_expr, columns))
    return shards.agg(F.array(*map(estimate_expr, columns)).alias("all")).select(
        F.inline("all")
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find every non-null value that occurs in at least ``share`` of the rows.

    Values below half that frequency are never returned. The error in ``approx_rows`` is at most
    ``share / 10`` of the total row count.
    """
    unpivoted = stack_columns(df, columns, "string").filter(F.isnotnull("column_value"))
    counts = _estimate_counts(
        unpivoted, ["column_name"], "column_value", error=share / 10
    )
    frequent = counts.filter(
        F.col("estimate") >= 0.75 * share * count_rows(df).scalar()
    )
    return frequent.withColumnRenamed("estimate", "approx_rows")


def estimate_vocabulary(
    documents: DataFrame, stop_words: Collection[str], size: int, error: float = 1e-5
) -> DataFrame:
    """Estimate the top ``size`` terms, with counts within ``error`` times the total occurrences."""
    terms = explode_terms(documents, stop_words)
    counts = _estimate_counts(terms, [], "term", error)
    frequent = checkpoint_dataframe(
        get_top_n(counts, [F.desc("estimate"), "term"], size)
    )

    # Terms that no sketch reports are below the error bound, so any of them can pad the result.
    shortfall = size - frequent.count()
    if shortfall:
        rare = (
            terms.distinct()
            .limit(size)
            .join(frequent, "term", "left_anti")
            .limit(shortfall)
        )
        frequent = frequent.unionByName(rare.withColumn("estimate", F.lit(1)))
    return frequent.withColumnRenamed("estimate", "approx_occurrences")


def estimate_quantiles(
    df: DataFrame, by: Sequence[str], value: str, percentages: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group. Each is an observed value within 0.1 percent rank error."""
    quantiles = _sketch_quantiles(df, by, value, [pct / 100 for pct in percentages])
    pct = F.get(F.lit(list(percentages)), "position")
    return quantiles.select(*by, pct.alias("pct"), "n_values", "approx_value")


def estimate_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and the approximate ROC AUC (within 0.005) per group.

    Each class's scores are summarized by evenly spaced quantiles, which adapt to arbitrarily
    narrow score ranges. The AUC is computed from those 2,000 points per group.
    """
    ranks = [(i + 0.5) / _AUC_QUANTILES for i in range(_AUC_QUANTILES)]
    score_counts = (
        _sketch_quantiles(scores, [*by, "final_status"], "probability", ranks)
        .groupBy(*by, "approx_value")
        .agg(
            F.count_if(F.col("final_status") == 1).alias("successes"),
            F.count_if(F.col("final_status") == 0).alias("failures"),
            F.sum(F.when(F.col("position") == 0, F.col("n_values"))).alias("n_rows"),
        )
    )
    ascending_window = Window.partitionBy(*by).orderBy("approx_value")
    failures_below = F.sum("failures").over(ascending_window) - F.col("failures") / 2
    n_pairs = F.sum("successes") * F.sum("failures")
    return (
        score_counts.withColumn("pairs_won", F.col("successes") * failures_below)
        .groupBy(*by)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.try_divide(F.sum("pairs_won"), n_pairs).alias("approx_auc"),
        )
    )


def _shard(df: DataFrame) -> Column:
    """Map each partition to a shard ID for the first merge stage."""
    return F.pmod(F.spark_partition_id(), get_shuffle_partitions(df)).alias("_shard")


def _estimate_counts(
    df: DataFrame, by: Sequence[str], value: str, error: float
) -> DataFrame:
    """Estimate value counts to within ``error`` times the group size; omitted values count as 0."""
    n_reported = math.ceil(1 / error)
    n_tracked = math.ceil(_TRACKED_PER_REPORTED * n_reported)
    top_k = F.call_function(
        "approx_top_k", F.col(value), F.lit(n_reported), F.lit(n_tracked)
    )
    return (
        df.groupBy(*by, _shard(df))
        .agg(top_k.alias("top"))
        .select(*by, F.inline("top"))
        .groupBy(*by, F.col("item").alias(value))
        .agg(F.sum("count").alias("estimate"))
    )


def _sketch_quantiles(
    df: DataFrame, by: Sequence[str], value: str, ranks: list[float]
) -> DataFrame:
    """Return ``n_values`` and the KLL ``approx_value`` per group and ``position`` in ``ranks``."""
    sketches = (
        df.filter(F.isnotnull(value) & ~F.isnan(value))
        .groupBy(*by, _shard(df))
        .agg(F.kll_sketch_agg_double(value, _KLL_SIZE).alias("sketch"))
        .groupBy(*by)
        .agg(F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
    )
    quantiles = F.kll_sketch_get_quantile_double("sketch", F.lit(np.array(ranks)))
    return sketches.select(
        *by,
        F.kll_sketch_get_n_double("sketch").alias("n_values"),
        quantiles.alias("quantiles")
    ).select(
        *by,
        "n_values",
        F.posexplode_outer("quantiles").alias("position", "approx_value")
    )
