"""Resample a corpus to target source weights using systematic sampling.

A document's size is its word count. The word budget is allocated to sources by weight, capped at
``max_repeats`` times each source's size; any excess is redistributed to the remaining sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.columns import WORD, indexes, matches, pack_rows, row_key, unpack_rows
from fundcast.llm.staging import Materializer, scratch_tables, stored
from fundcast.llm.totals import with_exclusive_prefix_sums
from fundcast.settings import SEED

MAX_REPEATS = 3

# Expected copies are summed in fixed point (units of 2**-24), so sums do not depend on partitioning.
_FRACTION_BITS = 24


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning the weights in ``cycle`` round-robin.

    Sources are sorted in code point order, nulls last.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        sources = materialize(documents.select("source").distinct())
        order = [F.asc_nulls_last("source")]
        ranked = with_exclusive_prefix_sums(
            sources, [], order, {"place": F.lit(1)}, materialize
        )
        weight = F.lit([float(w) for w in cycle])[
            (F.col("place") % len(cycle)).cast("int")
        ]
        return stored(ranked.select("source", weight.alias("weight")))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` for every row.

    The word budget is ``total_share`` times the corpus word count. A document's expected number of
    copies is target / source_size. These values are cumulatively summed within each source from a
    random offset, and a document is sampled once for each integer its interval crosses. Because
    documents are sorted by size, a source deviates from its target by less than its longest
    document. Results are deterministic regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and texts without words
    are never sampled; duplicate weight entries for a source are summed. Duplicate rows and rows
    with a null id count as separate documents, and ties in size are broken by hash. An empty input
    returns no rows. Other columns are ignored.
    """
    plan = _build_mix_plan(documents, weights, total_share, max_repeats, seed)
    return plan.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` samples it.

    All columns are preserved. Rows with the same id, source and text are interchangeable.
    """
    plan = _build_mix_plan(documents, weights, total_share, max_repeats, seed)
    sampled_keys = plan.select("key", F.explode(indexes(F.col("copies"))))
    rows = pack_rows(documents, row_key("source")).dropDuplicates(["key"])
    return unpack_rows(sampled_keys.join(rows, "key"))


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    size = F.size(matches(WORD)).cast("long").alias("size")
    with scratch_tables(documents.sparkSession) as materialize:
        doc_sizes = materialize(
            documents.select(row_key("source").alias("key"), _source_join_key(), size)
        )
        rows = doc_sizes.join(
            materialize(
                _compute_source_targets(
                    doc_sizes, weights, total_share, max_repeats, materialize
                )
            ),
            "origin",
        )

        rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        scaled_rate = F.round(rate * 2**_FRACTION_BITS).cast("long")
        order = [F.desc("size"), F.xxhash64(F.lit(seed), "key")]
        rows = with_exclusive_prefix_sums(
            rows, ["origin"], order, {"before": scaled_rate}, materialize
        )

        start = F.col("before") + F.pmod(
            F.xxhash64(F.lit(seed), "origin"), 2**_FRACTION_BITS
        )
        start_floor, end_floor = (
            F.shiftright(x, _FRACTION_BITS) for x in (start, start + scaled_rate)
        )
        copies = (end_floor - start_floor).cast("int").alias("copies")
        return stored(
            rows.select("key", "origin.source", "size", "source_size", "target", copies)
        )


def _source_join_key() -> Column:
    """Wrap the source in a struct for use as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_repeats: int,
    materialize: Materializer,
) -> DataFrame:
    """Return ``(origin, source_size, target)``, where target = min(cap, scale * weight).

    Sources reach their caps in order of cap / weight. Assuming that exactly the sources before a
    given one are capped never overestimates the scale, so the largest such estimate is correct.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(weights, "origin", "left").fillna(0, "weight")
    )
    n_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )

    cap = F.col("source_size") * max_repeats
    weight = F.col("weight").cast("double")
    sum_columns = {"capped_words": cap, "capped_weight": weight}
    prefix_sums = with_exclusive_prefix_sums(
        sources.filter(weight > 0), [], [cap / weight], sum_columns, materialize
    )
    scale_estimates = F.try_divide(
        float(total_share) * n_words - F.col("capped_words"),
        total_weight - F.col("capped_weight"),
    )
    scale = prefix_sums.agg(F.max(scale_estimates)).first()[0] or 0.0
    return sources.select(
        "origin", "source_size", F.least(cap, scale * weight).alias("target")
    )
