"""Strategies for splitting labelled rows into training, validation and test sets.

Splits are recorded in a ``side`` column, so a single pass produces every set without an anti join
to find the remaining rows. A class with no configured fraction is never assigned to training.
"""

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.hashing import (
    uniform_hash_by_key,
    uniform_hash_by_stored_row,
    uniform_hash,
)
from fundcast.operators.relational import count_rows
from fundcast.session import get_shuffle_partitions
from fundcast.settings import FIT_FRACTION, SEED, TRAIN_FRACTIONS
from fundcast.sources.workspace import checkpoint_dataframe

TRAIN = "train"
TEST = "test"
FIT = "fit"
VALIDATION = "validation"

_DUPLICATES_PER_TASK = 100_000
_BUCKET_BITS = 16


def filter_split(split_df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows assigned to any of ``split_names``, without the ``side`` column."""
    return split_df.filter(F.col("side").isin(*split_names)).drop("side")


def sample_by_class(
    rows: DataFrame, fractions: Mapping[int, float] = TRAIN_FRACTIONS, seed: int = SEED
) -> DataFrame:
    """Return a sample stratified by class. Deterministic for the same files and partitioning."""
    return rows.sampleBy("final_status", dict(fractions), seed)


def random_split(
    rows: DataFrame, fractions: Mapping[int, float] = TRAIN_FRACTIONS, seed: int = SEED
) -> DataFrame:
    """Randomly assign rows to training by class fraction, sampling duplicates independently."""
    return _assign_random_split(
        rows, TRAIN, seed, lambda rand: _split_label(rand < _class_fraction(fractions))
    )


def hash_split(
    rows: DataFrame, fractions: Mapping[int, float] = TRAIN_FRACTIONS, seed: int = SEED
) -> DataFrame:
    """Split by a hash of ``project_id``. Stable across repartitioning, reruns and new rows."""
    key_hash = uniform_hash_by_key(F.col("project_id"), seed)
    return rows.withColumn("side", _split_label(key_hash < _class_fraction(fractions)))


def hash_holdout(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets from the default ``hash_split``."""
    split_df = hash_split(rows)
    return filter_split(split_df, TRAIN), filter_split(split_df, TEST)


def assign_hash_folds(rows: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold`` by ``project_id`` hash, so all versions of a campaign share it."""
    key_hash = uniform_hash_by_key(F.col("project_id"), seed)
    return rows.withColumn("fold", F.floor(n_folds * key_hash).cast("int"))


def split_fit_validation(
    split_df: DataFrame, fit_fraction: float = FIT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Randomly split the training rows into ``fit`` and ``validation`` sets."""

    def assign_split(rand: Column) -> Column:
        inner_split = F.when(rand < fit_fraction, FIT).otherwise(VALIDATION)
        return F.when(F.col("side") == TRAIN, inner_split).otherwise(F.col("side"))

    return _assign_random_split(split_df, FIT, seed, assign_split)


def exact_split(
    rows: DataFrame, fractions: Mapping[int, float] = TRAIN_FRACTIONS, seed: int = SEED
) -> DataFrame:
    """Assign an exact fraction of each class to training, rounding the row count half up.

    The rows with the smallest hashes are selected, so the result is independent of partitioning.
    To avoid sorting a whole class, counts per hash bucket locate the boundary bucket where the
    quota is reached, and only that bucket (1/65536 of the class) is ranked.
    """
    hashed_df = checkpoint_dataframe(
        _index_duplicates(rows)
        .withColumn("_draw", F.xxhash64(F.lit(seed), *rows.columns, "_copy"))
        .withColumn("_bucket", F.shiftrightunsigned("_draw", 64 - _BUCKET_BITS))
    )
    # The broadcast side has at most one row per entry in fractions.
    joined_df = hashed_df.join(
        F.broadcast(_find_quota_boundaries(hashed_df, fractions)),
        "final_status",
        "left",
    )

    is_boundary_bucket = F.col("_bucket").eqNullSafe(F.col("_last_bucket"))
    bucket_window = Window.partitionBy("final_status", "_bucket").orderBy(
        "_draw", *rows.columns
    )
    non_boundary_df = joined_df.filter(~is_boundary_bucket).withColumn(
        "side", _split_label(F.col("_bucket") < F.col("_last_bucket"))
    )
    boundary_df = joined_df.filter(is_boundary_bucket).withColumn(
        "side",
        _split_label(F.row_number().over(bucket_window) <= F.col("_places_left")),
    )
    return non_boundary_df.unionByName(boundary_df).select(*rows.columns, "side")


def compute_class_balance(split_df: DataFrame) -> DataFrame:
    """Count rows per split and class, with each count's share of its split and of its class."""
    n_rows = F.col("n_rows")
    return count_rows(split_df, "side", "final_status").withColumns(
        {
            "share_of_side": n_rows / F.sum(n_rows).over(Window.partitionBy("side")),
            "share_of_class": n_rows
            / F.sum(n_rows).over(Window.partitionBy("final_status")),
        }
    )


def _assign_random_split(
    rows: DataFrame, salt: str, seed: int, assign_split: Callable[[Column], Column]
) -> DataFrame:
    """Set ``side`` from a per-row random value that is stable across recomputation.

    Rows from a Parquet scan derive the value from their storage position. Other rows have no
    stable position, so they are assigned once and checkpointed to the shared directory.
    """
    try:
        return rows.withColumn(
            "side",
            assign_split(uniform_hash_by_stored_row(F.col("project_id"), salt, seed)),
        )
    except AnalysisException:
        rand = uniform_hash(
            salt, seed, F.col("project_id"), F.monotonically_increasing_id()
        )
        split_df = rows.withColumn("_draw", rand).withColumn(
            "side", assign_split(F.col("_draw"))
        )
        return checkpoint_dataframe(split_df.drop("_draw"))


def _split_label(is_training: Column) -> Column:
    return F.when(is_training, TRAIN).otherwise(TEST)


def _class_fraction(fractions: Mapping[int, float | Decimal]) -> Column:
    pairs = (F.lit(item) for pair in fractions.items() for item in pair)
    return F.try_element_at(F.create_map(*pairs), F.col("final_status"))


def _index_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``_copy``, a zero-based index within each group of duplicate rows.

    Duplicates are counted and then exploded back into rows. Heavily duplicated rows are spread
    across several tasks to avoid skew.
    """
    n_rows = F.col("_n_rows")
    start_index = F.col("_first")
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n_rows"))
    unskewed_df = counts_df.filter(n_rows <= _DUPLICATES_PER_TASK).withColumn(
        "_first", F.lit(0)
    )
    skewed_df = (
        counts_df.filter(n_rows > _DUPLICATES_PER_TASK)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), n_rows - 1, F.lit(_DUPLICATES_PER_TASK))),
        )
        .repartition(get_shuffle_partitions(rows), *rows.columns, start_index)
    )
    indexes = F.sequence(
        start_index, F.least(start_index + _DUPLICATES_PER_TASK, n_rows) - 1
    )
    return unskewed_df.unionByName(skewed_df).select(
        *rows.columns, F.explode(indexes).alias("_copy")
    )


def _find_quota_boundaries(
    hashed_df: DataFrame, fractions: Mapping[int, float]
) -> DataFrame:
    """Find the bucket where each class reaches its training quota, and how many rows it supplies."""
    decimal_fractions = {
        label: Decimal(str(fraction)) for label, fraction in fractions.items()
    }
    class_window = Window.partitionBy("final_status")
    quota = F.floor(
        F.sum("n_rows").over(class_window) * _class_fraction(decimal_fractions)
        + Decimal("0.5")
    )
    n_preceding = F.sum("n_rows").over(class_window.orderBy("_bucket")) - F.col(
        "n_rows"
    )
    return (
        count_rows(hashed_df, "final_status", "_bucket")
        .withColumn("_places_left", quota - n_preceding)
        .filter(F.col("_places_left").between(1, F.col("n_rows")))
        .select("final_status", F.col("_bucket").alias("_last_bucket"), "_places_left")
    )
