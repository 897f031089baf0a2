"""Line-level deduplication: remove boilerplate lines that appear on many sites."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.columns import (
    bind,
    indexes,
    join_annotations,
    pack_rows,
    row_key,
    text_or_empty,
    unpack_rows,
)
from fundcast.llm.staging import Materializer, scratch_tables, stored

MIN_SITES = 5

# Each sketch has 2**12 registers. An estimate is trusted only if it is more than six standard
# errors from the threshold.
_SKETCH_BITS = 12
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**_SKETCH_BITS)

_BLANKS = " \t\v\f\r"


def remove_boilerplate_lines(
    documents: DataFrame, min_sites: int = MIN_SITES, site: str | Column = "source"
) -> DataFrame:
    """Remove every line that occurs on at least ``min_sites`` distinct sites.

    Distinct sites per line hash are estimated with HyperLogLog. Sketches merge before the shuffle,
    so even the most frequent line costs only one sketch per task. Exact counts are computed only
    for lines whose estimate is near the threshold.

    Returns every row with the cleaned ``text``, the original ``n_lines``, and ``removed_lines``,
    the zero-based positions of the removed lines. Lines are split on line feeds and trimmed for
    comparison. Blank lines are always kept and null text stays null; null and empty texts have
    zero lines. Duplicates within a site count once. Rows with a null site are cleaned but do not
    contribute to the counts. Each row is processed on its own full text, regardless of its id.
    Other columns pass through unless a result column has the same name. Empty input produces
    empty output.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        lines_df = materialize(_hash_lines(documents, site))
        boilerplate_df = materialize(
            _find_common_lines(lines_df.dropna(subset="site"), min_sites, materialize)
        )
        matches_by_doc = lines_df.join(boilerplate_df, "line", "left_semi").groupBy(
            "key"
        )
        removals_df = stored(
            matches_by_doc.agg(
                F.sort_array(F.collect_set("position")).alias("positions")
            )
        )

    text = F.col("row.text")
    positions = F.col("positions")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_idx = F.array_except(indexes(F.size(lines)), positions)
        return F.array_join(
            F.transform(remaining_idx, lambda position: lines[position]), "\n"
        )

    result_cols = {
        "text": F.when(positions.isNull(), text).otherwise(
            bind(F.split(text, "\n"), join_remaining_lines)
        ),
        "n_lines": F.when(text != "", F.size(F.split(text, "\n"))).otherwise(0),
        "removed_lines": F.coalesce(positions, F.array()),
    }
    return unpack_rows(
        join_annotations(pack_rows(documents, row_key()), removals_df), result_cols
    )


def _hash_lines(documents: DataFrame, site: str | Column) -> DataFrame:
    lines_df = documents.select(
        row_key().alias("key"),
        F.when(F.isnotnull(site), F.xxhash64(site)).alias("site"),
        F.split(text_or_empty(), "\n").alias("lines"),
    ).select("key", "site", F.posexplode("lines").alias("position", "line"))
    trimmed_df = lines_df.withColumn("line", F.btrim("line", F.lit(_BLANKS)))
    return trimmed_df.filter("line != ''").withColumn("line", F.xxhash64("line"))


def _find_common_lines(
    lines_df: DataFrame, min_sites: int, materialize: Materializer
) -> DataFrame:
    """Return the hashes of lines that occur on at least ``min_sites`` distinct sites."""
    error_margin = math.ceil(_SKETCH_ERROR_MARGIN * min_sites)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS))
    n_sites = F.col("n_sites")
    estimates_df = lines_df.groupBy("line").agg(estimate.alias("n_sites"))
    estimates_df = materialize(estimates_df.filter(n_sites >= min_sites - error_margin))

    above_margin = n_sites > min_sites + error_margin
    borderline_df = lines_df.select("line", "site").join(
        estimates_df.filter(~above_margin), "line", "left_semi"
    )
    exact_counts_df = borderline_df.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites")
    )
    return (
        estimates_df.filter(above_margin)
        .union(exact_counts_df.filter(n_sites >= min_sites))
        .select("line")
    )
