"""Label indexing and one-hot encoding for the country and currency columns.

Malformed values make the cardinality of these columns grow with the data, so this module does not
assume that it is low.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.metrics import total
from fundcast.functions.vectors import one_hot_array
from fundcast.operators.relational import count_rows, stack_columns
from fundcast.schemas import CATEGORY_FEATURES
from fundcast.sources.tables import create_small_dataframe
from fundcast.sources.workspace import checkpoint_dataframe

# Maps each categorical column to its feature kind.
KINDS = {"country2": "country", "currency2": "currency"}

# Limits on the number and length of broadcast labels, which cap them at 10 MB per column.
MAX_FREQUENT_LABELS = 10_000
_MAX_FREQUENT_LABEL_BYTES = 1_000

_INDEXED_LABELS_SCHEMA = (
    "column_name string, label string, label_index int, n_rows bigint"
)


def count_labels(prepared: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Sum ``weight`` into ``n_rows`` per ``column_name`` and ``label``.

    Rows with a null country or currency are excluded.
    """
    weighted_df = prepared.dropna(subset=list(CATEGORY_FEATURES)).withColumn(
        "weight", F.lit(weight)
    )
    return (
        stack_columns(weighted_df, CATEGORY_FEATURES, "string", keep=["weight"])
        .groupBy("column_name", F.col("column_value").alias("label"))
        .agg(F.sum("weight").alias("n_rows"))
    )


def index_labels_by_frequency(counts_df: DataFrame) -> DataFrame:
    """Index each column's labels from 0 by descending count, breaking ties by code point.

    The sort is distributed across partitions. A label's index is its position within its partition
    plus the number of that column's labels in the preceding partitions.
    """
    sorted_df = checkpoint_dataframe(
        counts_df.orderBy("column_name", F.desc("n_rows"), "label").withColumns(
            {
                "range": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("range")
    n_preceding = F.sum("n_labels").over(cumulative_window) - F.col("n_labels")
    offsets_df = (
        sorted_df.groupBy("column_name", "range")
        .agg(F.count("*").alias("n_labels"), F.min("position").alias("start"))
        .select("column_name", "range", (n_preceding - F.col("start")).alias("offset"))
    )
    # Safe to broadcast: there is at most one offset row per column and partition.
    return sorted_df.join(F.broadcast(offsets_df), ["column_name", "range"]).select(
        "column_name",
        "label",
        (F.col("position") + F.col("offset")).cast("int").alias("label_index"),
        "n_rows",
    )


@dataclass(frozen=True)
class LabelIndex:
    """Label-to-index lookup tables and cardinalities for both categorical columns.

    The ``frequent`` labels are bounded in number and length, and are broadcast. Any ``rare`` labels
    stay in shared storage and use a shuffle join. Only rows that match no frequent label are
    shuffled, so a hot key such as the most common country cannot skew the join.
    """

    frequent: DataFrame
    rare: DataFrame | None
    sizes: Counter[str]

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, max_frequent: int = MAX_FREQUENT_LABELS
    ) -> "LabelIndex":
        """Build an index from ``count_labels`` output. The index never rereads ``counts_df``."""
        is_short = F.octet_length("label") <= _MAX_FREQUENT_LABEL_BYTES
        short_labels_df = counts_df.withColumn(
            "label", F.when(is_short, F.col("label"))
        )
        label_rows = short_labels_df.limit(max_frequent + 1).collect()

        if len(label_rows) <= max_frequent and all(
            row.label is not None for row in label_rows
        ):
            sizes, indexed_rows = Counter(), []
            for row in sorted(label_rows, key=lambda row: (-row.n_rows, row.label)):
                indexed_rows.append(
                    (row.column_name, row.label, sizes[row.column_name], row.n_rows)
                )
                sizes[row.column_name] += 1
            return cls(
                create_small_dataframe(
                    counts_df.sparkSession, indexed_rows, _INDEXED_LABELS_SCHEMA
                ),
                None,
                sizes,
            )

        indexed_df = checkpoint_dataframe(index_labels_by_frequency(counts_df))
        is_frequent = is_short & (F.col("label_index") < max_frequent)
        sizes = Counter(dict(count_rows(indexed_df, "column_name").collect()))
        return cls(
            indexed_df.filter(is_frequent), indexed_df.filter(~is_frequent), sizes
        )

    def table(self) -> DataFrame:
        """Return ``column_name``, ``label``, ``label_index`` and ``n_rows`` for every label."""
        return (
            self.frequent if self.rare is None else self.frequent.unionByName(self.rare)
        )

    def width(self, column: str) -> int:
        """Return the size of a column's one-hot vector, which drops the least frequent label."""
        return max(self.sizes[column] - 1, 0)

    def rarest(self) -> DataFrame:
        """Return the least frequent (highest-indexed) ``label`` for each ``column_name``."""
        last_label = F.max_by("label", "label_index").alias("label")
        return self.table().groupBy("column_name").agg(last_label)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add ``country_index`` and ``currency_index``, dropping rows with an unknown label."""
        indexed_df = df
        for column in KINDS:
            frequent_df = F.broadcast(_get_label_indexes(self.frequent, column))
            matched_df = indexed_df.join(frequent_df, column)
            if self.rare is not None:
                unmatched_df = indexed_df.join(frequent_df, column, "left_anti")
                matched_df = matched_df.unionByName(
                    unmatched_df.join(_get_label_indexes(self.rare, column), column)
                )
            indexed_df = matched_df
        return indexed_df

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows ``look_up`` drops. Rows with two frequent labels are never shuffled."""

        def filter_unmatched(df: DataFrame, labels_df: DataFrame) -> DataFrame:
            indexed_df = df
            for column in KINDS:
                indexed_df = indexed_df.join(
                    _get_label_indexes(labels_df, column), column, "left"
                )
            is_unknown = F.isnull("country_index") | F.isnull("currency_index")
            return indexed_df.filter(is_unknown).select(*df.columns)

        df = filter_unmatched(df, F.broadcast(self.frequent))
        return df if self.rare is None else filter_unmatched(df, self.table())

    def count_unknown(self, df: DataFrame) -> int:
        """Count the rows ``look_up`` drops, aggregating by label pair before the join."""
        return (
            self.unknown(count_rows(df, *KINDS)).agg(total(F.col("n_rows"))).first()[0]
        )


def one_hot_encode(prepared: DataFrame, label_index: LabelIndex) -> DataFrame:
    """Add ``<kind>_index`` and ``<kind>_vector`` (an array column) for country and currency."""
    return label_index.look_up(prepared).withColumns(
        {
            f"{kind}_vector": one_hot_array(
                F.col(f"{kind}_index"), label_index.width(column)
            )
            for column, kind in KINDS.items()
        }
    )


def _get_label_indexes(labels_df: DataFrame, column: str) -> DataFrame:
    return labels_df.filter(F.col("column_name") == column).select(
        F.col("label").alias(column),
        F.col("label_index").alias(f"{KINDS[column]}_index"),
    )
