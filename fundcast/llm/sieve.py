"""Join texts with sparse annotations, using a Bloom filter to avoid shuffling unmatched texts.

A fixed-size Bloom filter is built from the annotations' join keys and broadcast. Only rows that
pass it reach the exact join, so the filter affects how much is shuffled but never the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.columns import join_annotations

# Maximum number of 64-bit words in the filter, about 64 MB as a broadcast table. The false positive
# rate is 5% at 10 million keys, and nearly 100% at 100 million.
FILTER_WORDS = 2**20

# Bit offsets of the fields in a key's hash. Each field selects one bit in the key's filter word.
_BIT_FIELDS = (40, 46, 52, 58)


def join_sparse_annotations(
    rows: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Run ``join_annotations`` with a Bloom prefilter. ``how`` is left, left_semi or left_anti.

    ``annotations`` is scanned twice, and so is ``rows`` unless the join is a semi join.
    """
    key_hash = F.xxhash64("key")
    word_index = F.pmod(key_hash, FILTER_WORDS)
    mask = _bloom_filter_mask(key_hash)
    bloom_filter = annotations.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits_set")
    )
    probed = rows.withColumn("word", word_index).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    might_match = F.col("bits_set").bitwiseAND(mask).eqNullSafe(mask)

    joined = join_annotations(
        probed.filter(might_match).select(*rows.columns), annotations, how
    )
    if how == "left_semi":
        return joined
    unmatched = probed.filter(~might_match).select(*rows.columns)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _bloom_filter_mask(key_hash: Column) -> Column:
    bit_positions = (
        (F.shiftrightunsigned(key_hash, offset) % 64).cast("int")
        for offset in _BIT_FIELDS
    )
    one = F.lit(1).cast("long")
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
