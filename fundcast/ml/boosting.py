"""Histogram-based gradient boosting on sparse vectors.

Each tree level takes one scan, and the resulting histograms are shuffled by node. Statistics for a
slot's zeros are derived by subtracting its histogram from the node total, so zeros are never stored
or scanned. Only the best split for each node is collected to the driver.
"""

from functools import partial

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions import vectors
from fundcast.ml import histograms
from fundcast.ml.bins import find_split_points
from fundcast.ml.histograms import Bins, Node
from fundcast.settings import OUTCOMES
from fundcast.sources.workspace import scratch_table

# Per-task memory limits: one block file (about 40 MB) at a time, and this many (node, bin) sums.
_ENTRIES_PER_FILE = 2**24
_MAX_SUMMED_BINS = 2**20


def fit_sparse(
    stored: DataFrame, n_slots: int, gbt: GBTClassifier
) -> GBTClassificationModel:
    """Fit a model with the loss, gain and params of ``gbt``, without row or feature subsampling."""
    label = F.col(gbt.getLabelCol())
    entries = vectors.stored_entries(F.col("features"))
    values = vectors.stored_values(F.col("features"))
    n_rows, n_labelled, n_entries = stored.agg(
        F.count("*"), F.count_if(label.isin(*OUTCOMES)), F.sum(F.size(values))
    ).first()
    if not 0 < n_rows == n_labelled:
        raise ValueError("trees need training rows, each with a label of 0 or 1")

    spark = stored.sparkSession
    bins = Bins(find_split_points(stored, n_rows, gbt.getMaxBins()), n_slots)
    df = stored.select(label, entries["slot"], values).toDF("label", "slots", "values")
    packed = df.mapInArrow(partial(histograms.pack, bins), histograms.BLOCK_SCHEMA)
    n_cores = spark.sparkContext.defaultParallelism
    n_files = n_cores * (n_entries // (n_cores * _ENTRIES_PER_FILE) + 1)

    ensemble = []
    with scratch_table(packed.repartition(n_files)) as blocks:
        for weight in [1.0] + [gbt.getStepSize()] * (gbt.getMaxIter() - 1):
            ensemble.append(
                (weight, _fit_next_tree(blocks, bins, n_rows, ensemble, gbt))
            )
    return gbt._copyValues(_to_spark_model(spark, ensemble, bins, n_slots))


def _fit_next_tree(
    blocks: DataFrame,
    bins: Bins,
    n_rows: int,
    ensemble: list[tuple[float, Node]],
    gbt: GBTClassifier,
) -> Node:
    """Fit a regression tree to the pseudo-residuals of the weighted trees in ``ensemble``."""
    min_rows = max(
        gbt.getMinInstancesPerNode(), gbt.getMinWeightFractionPerNode() * n_rows
    )
    batch_size = max(_MAX_SUMMED_BINS // len(bins.upper), 1)
    last_level_start = 2 ** gbt.getMaxDepth()
    root = Node(1)
    queue = [root]
    while queue:
        nodes, queue = {node.number: node for node in queue[:batch_size]}, queue[
            batch_size:
        ]
        build_histograms = partial(
            histograms.sum_targets, bins, n_rows, ensemble, root, list(nodes)
        )
        splits = (
            blocks.mapInArrow(build_histograms, histograms.HISTOGRAM_SCHEMA)
            .repartition("node")
            .mapInArrow(
                partial(histograms.best_splits, bins, min_rows), histograms.SPLIT_SCHEMA
            )
        )
        for node_id, node_sums, left_sums, split_bin, gain in splits.collect():
            node = nodes[node_id]
            node.sums = np.array(node_sums)
            if node_id < last_level_start and gain > 0 and gain >= gbt.getMinInfoGain():
                node.bin, node.gain, left_sums = split_bin, gain, np.array(left_sums)
                node.children = Node(2 * node_id, left_sums), Node(
                    2 * node_id + 1, node.sums - left_sums
                )
                queue += [
                    child for child in node.children if child.number < last_level_start
                ]
    return root


def _to_spark_model(
    spark: SparkSession, grown: list[tuple[float, Node]], bins: Bins, n_slots: int
) -> GBTClassificationModel:
    """Convert the trees to a native Spark ML model that scores sparse vectors and can be saved."""
    jvm = spark._jvm
    new_array = GBTClassificationModel._new_java_array
    ml = jvm.org.apache.spark.ml
    impurity = jvm.org.apache.spark.mllib.tree.impurity
    tree = ml.tree
    tree_model = ml.regression.DecisionTreeRegressionModel

    def to_java_node(node: Node):
        sums = new_array(node.sums.tolist(), jvm.double)
        statistics = impurity.VarianceCalculator(sums, int(node.sums[0]))
        if not node.children:
            return tree.LeafNode(node.mean(), statistics.calculate(), statistics)
        split = tree.ContinuousSplit(
            int(bins.slot[node.bin]), float(bins.upper[node.bin])
        )
        left, right = map(to_java_node, node.children)
        return tree.InternalNode(
            node.mean(),
            statistics.calculate(),
            node.gain,
            left,
            right,
            split,
            statistics,
        )

    uid = GBTClassificationModel._randomUID()
    weights, roots = zip(*grown)
    trees = [
        tree_model(f"{uid}_{i}", to_java_node(root), n_slots)
        for i, root in enumerate(roots)
    ]
    ensemble = new_array(trees, tree_model), new_array(weights, jvm.double)
    return GBTClassificationModel(
        ml.classification.GBTClassificationModel(uid, *ensemble, n_slots, len(OUTCOMES))
    )
