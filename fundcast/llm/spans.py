"""Column expressions for text spans, using zero-based, end-exclusive code point offsets.

Spark scans a string from the start to reach an offset, and copies an array to append to it. These
expressions avoid both, so they run in near-linear time even on long texts with many spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundcast.llm.columns import bind, indexes, matches

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_spans(pattern: str, text: Column) -> Column:
    """Return ``(start, end, value)`` for each leftmost, non-overlapping, non-empty match."""

    def build_spans(values: Column) -> Column:
        gaps_before = F.slice(F.split(text, pattern), 1, F.size(values))
        deltas = F.zip_with(
            gaps_before, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(values, _prefix_scan(deltas, operator.add), _span_ending_at)
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind(matches(pattern, text), build_spans)


def gaps_around(text: Column, spans: Column) -> Column:
    """Return the text before each span and after the last one.

    Spans must be sorted by start offset and may overlap.
    """

    def extract_gaps(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), chunk), "UTF-32")

        gap_ends = F.concat(spans["start"], F.array(F.length(text)))
        return F.zip_with(_covered_before(spans), gap_ends, slice_text)

    return bind(F.encode(text, "UTF-32"), extract_gaps)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``, ignoring spans nested inside another."""
    replacements = F.zip_with(
        spans,
        _covered_before(spans),
        lambda span, end: F.when(span.end > end, span.replacement),
    )
    parts = F.zip_with(
        gaps_around(text, spans), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(text)


def sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check whether an ascending array contains the value, using binary search."""
    floor_index = F.aggregate(
        F.reverse(_powers_of_two_up_to(F.size(sorted_array))),
        F.lit(-1),
        lambda i, step: F.when(
            F.get(sorted_array, i + step) <= value, i + step
        ).otherwise(i),
    )
    return F.get(sorted_array, floor_index).eqNullSafe(value)


def _span_ending_at(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def _covered_before(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return _prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan, such as a running sum or max, doubling the stride each pass."""

    def scan_pass(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    return bind(
        values,
        lambda arr: F.aggregate(_powers_of_two_up_to(F.size(arr)), arr, scan_pass),
    )


def _powers_of_two_up_to(n: Column) -> Column:
    return F.transform(
        indexes(F.length(F.bin(n))), lambda bit: F.pow(2, bit).cast("int")
    )
