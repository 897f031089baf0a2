"""Compute candidate tree split points for each feature slot from the full dataset."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions import vectors
from fundcast.operators.relational import count_rows, get_top_n_per_group
from fundcast.sources.workspace import scratch_table

# Values are sorted within log-scale bands of this width, so no single task sorts an entire slot.
_BAND_WIDTH = 0.001


def find_split_points(
    df: DataFrame, n_rows: int, max_bins: int
) -> dict[int, list[float]]:
    """Return the split points, in ascending order, for each non-constant slot of ``features``.

    A split point is the midpoint of two adjacent distinct values. A slot with more than
    ``max_bins`` distinct values gets the first unused midpoint for each of its exact quantiles.
    """
    entries = df.select(F.inline(vectors.stored_entries(F.col("features"))))
    with scratch_table(
        count_rows(entries.filter("value != 0"), "slot", "value")
    ) as nonzero_counts:
        if not nonzero_counts.filter(F.abs("value") >= float("inf")).isEmpty():
            raise ValueError("trees need features that are neither NaN nor infinite")
        zero_counts = nonzero_counts.groupBy("slot").agg(
            F.lit(0.0), n_rows - F.sum("n_rows")
        )
        midpoints = _midpoints(nonzero_counts.union(zero_counts).filter("n_rows > 0"))

        quantile_index = F.ceil(F.col("position") * max_bins / n_rows) - 1
        top_midpoints = get_top_n_per_group(
            midpoints.withColumn("passed", quantile_index),
            ["slot", "passed"],
            ["point"],
            max_bins,
        )
        candidates = F.sort_array(F.collect_list(F.struct("point", "passed")))
        quantile_points = F.aggregate(
            candidates,
            F.array().cast("array<double>"),
            lambda acc, candidate: F.when(
                candidate["passed"] > F.size(acc),
                F.array_append(acc, candidate["point"]),
            ).otherwise(acc),
        )
        points = F.when(F.size(candidates) < max_bins, candidates["point"]).otherwise(
            quantile_points
        )
        return dict(top_midpoints.groupBy("slot").agg(points.alias("points")).collect())


def _midpoints(counts: DataFrame) -> DataFrame:
    """Return each value's midpoint with its predecessor (``point``) and mid-rank (``position``).

    The minimum value of each slot has no predecessor and is omitted.
    """
    value = F.col("value")
    banded = counts.withColumn(
        "band", F.floor(F.sign(value) * F.log1p(F.abs(value)) / _BAND_WIDTH)
    )
    slot_window = Window.partitionBy("slot").orderBy("band")
    band_offsets = banded.groupBy("slot", "band").agg(
        (F.sum(F.sum("n_rows")).over(slot_window) - F.sum("n_rows")).alias("n_below"),
        F.lag(F.max(value)).over(slot_window).alias("last_below"),
    )

    band_window = Window.partitionBy("slot", "band").orderBy(value)
    previous = F.coalesce(F.lag(value).over(band_window), "last_below")
    mid_rank = (
        F.col("n_below") + F.sum("n_rows").over(band_window) - F.col("n_rows") / 2
    )
    return (
        banded.join(band_offsets, ["slot", "band"])
        .select(
            "slot", ((previous + value) / 2).alias("point"), mid_rank.alias("position")
        )
        .dropna()
    )
