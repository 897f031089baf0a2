"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.staging import Materializer


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``(node, component)`` for the nodes of ``(left, right)`` edges, ignoring self-loops.

    Each component is labelled with one of its node ids. In each iteration, every node takes the
    lowest-ranked id among itself and its neighbours, and the graph is contracted. Ranks are
    rehashed each time, so even a path graph converges in a logarithmic number of iterations.
    """
    label_stack = []
    edges_df = materialize(_normalize_edges(edges_df))
    while not label_stack or not edges_df.isEmpty():
        labels_df = materialize(_select_best_neighbours(edges_df, len(label_stack)))
        edges_df = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges_df, "left", labels_df), "right", labels_df
                )
            )
        )
        label_stack.append(labels_df)

    components_df = label_stack.pop()
    while label_stack:
        components_df = _relabel_nodes(label_stack.pop(), "component", components_df)
    return materialize(components_df)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return (
        edges_df.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _select_best_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    def rank(node: str) -> Column:
        # Edges often form stars around their smallest node, so rank by id first to collapse them.
        return F.xxhash64(F.lit(iteration), node) if iteration else F.col(node)

    best_node = F.when(rank("left") < rank("right"), F.col("left")).otherwise(
        F.col("right")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("left", "right")).alias("node"), best_node.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    joined_df = df.join(labels_df.toDF(column, "new_name"), column, "left")
    return joined_df.withColumn(column, F.coalesce("new_name", column)).select(
        *df.columns
    )
