"""Conversions between Spark ML vectors and plain columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stored_values(vector: Column) -> Column:
    """Return a vector's values in index order: all if dense, only active entries if sparse."""
    return F.unwrap_udt(vector)["values"]


def stored_entries(vector: Column) -> Column:
    """Return the active entries as a ``(slot, value)`` array without densifying sparse vectors."""
    struct = F.unwrap_udt(vector)
    indices = F.coalesce(
        struct["indices"], F.sequence(F.lit(0), F.size(struct["values"]) - 1)
    )
    return F.arrays_zip(indices.alias("slot"), struct["values"].alias("value"))


def nonzero_entries(vector: Column) -> Column:
    """Return the non-zero entries as a ``(slot, value)`` array in index order."""
    return F.filter(stored_entries(vector), lambda entry: entry["value"] != 0.0)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def one_hot_array(index: Column, size: int) -> Column:
    """One-hot encode a zero-based index as ``size`` doubles; all zeros if ``index >= size``."""
    leading_zeros = F.array_repeat(F.lit(0.0), index)
    trailing_zeros = F.array_repeat(F.lit(0.0), size - index - 1)
    return F.slice(
        F.concat(leading_zeros, F.array(F.lit(1.0)), trailing_zeros), 1, size
    )


def with_size_metadata(col_name: str, size: int) -> Column:
    """Replace a vector column's metadata with only its size.

    Spark ML stores per-feature metadata, which would be serialized with every plan and task.
    """
    return F.col(col_name).alias(col_name, metadata={"ml_attr": {"num_attrs": size}})


def nominal(col_name: str, n_values: int) -> Column:
    """Mark an index column as nominal with a known cardinality, so encoders can skip a scan."""
    return F.col(col_name).alias(
        col_name, metadata={"ml_attr": {"type": "nominal", "num_vals": n_values}}
    )
