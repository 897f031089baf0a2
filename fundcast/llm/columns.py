"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# A term is a sequence of Unicode letters, combining marks and digits.
TERM = r"[\p{L}\p{M}\p{N}]+"


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def matches(pattern: str, text: str | Column = "text") -> Column:
    """Extract all leftmost, non-overlapping matches of ``pattern`` from ``text``."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def indexes(n: Column) -> Column:
    """Return the array 0, 1, ..., n - 1, or an empty array if ``n`` is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(
        F.array().cast("array<int>")
    )


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold such as 0.85 to a fraction for exact comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)


def min_count_for_fraction(fraction: Fraction, total: Column) -> Column:
    """Compute ``ceil(fraction * total)`` using integer arithmetic."""
    dividend = total.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", dividend, F.lit(fraction.denominator))


def row_key(*extra_cols: str) -> Column:
    """Build a join key that identifies a document even if its id is null or duplicated.

    The key has exactly the type it is read back with from storage. Otherwise a join would add a
    cast and reshuffle rows that are already partitioned by the key.
    """
    return F.struct("doc_id", F.xxhash64("text", *extra_cols)).cast(
        "struct<doc_id: long, content: long>"
    )


def pack_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Return ``(key, row)``, nesting input columns in ``row`` to avoid column name collisions."""
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def unpack_rows(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct, replacing or appending columns from ``result_cols``."""
    new_cols = dict(result_cols or {})
    columns = [
        new_cols.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*columns, *(value.alias(name) for name, value in new_cols.items()))


def join_annotations(
    df: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a narrow annotations table on ``key``.

    The annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    sorting the texts.
    """
    return df.join(annotations_df.hint("shuffle_hash"), "key", how)
