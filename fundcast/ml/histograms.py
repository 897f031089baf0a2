"""Executor-side gradient boosting: pack sparse rows, build histograms and evaluate splits."""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# In a block, ``signs`` encodes each row's label as -1 or 1. ``rows[starts[i]:starts[i + 1]]`` are
# the indices of the rows with a stored value in ``bins[i]``.
_BLOCK_TYPES = {
    "signs": np.int8,
    "bins": np.int32,
    "starts": np.int32,
    "rows": np.uint16,
}
_MAX_BLOCK_ROWS = 2**16

BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _BLOCK_TYPES)
HISTOGRAM_SCHEMA = "node long, sums binary"
SPLIT_SCHEMA = (
    "node long, whole array<double>, left array<double>, bin long, gain double"
)


class Bins:
    """Global bin index, storing each bin's feature index (``slot``) and ``upper`` bound."""

    def __init__(self, split_points: dict[int, list[float]], n_slots: int):
        upper_bounds = [
            [*split_points.get(slot, ()), sys.float_info.max] for slot in range(n_slots)
        ]
        self.upper = np.concatenate(upper_bounds)
        self.first = np.cumsum([0, *map(len, upper_bounds)])
        self.slot = np.repeat(np.arange(n_slots), np.diff(self.first))
        self.zero = self.of(np.arange(n_slots), np.zeros(n_slots))

    def of(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        # NumPy sorts complex numbers lexicographically, so they act as (slot, value) keys.
        return np.searchsorted(self.slot + 1j * self.upper, slots + 1j * values)


@dataclass
class Node:
    """Decision tree node. The root is number 1, and node n has children 2n and 2n + 1.

    Values in bins up to and including ``bin`` go to the left child. ``sums`` holds the row count,
    the sum of targets and the sum of squared targets.
    """

    number: int
    sums: np.ndarray | None = None
    bin: int | None = None
    gain: float = 0.0
    children: tuple["Node", ...] = ()

    def mean(self) -> float:
        return float(self.sums[1] / self.sums[0])


def pack(bins: Bins, batches: Batches) -> Batches:
    """Pack rows of ``label``, ``slots`` and ``values`` into binary blocks."""
    for batch in batches:
        for start in range(0, len(batch), _MAX_BLOCK_ROWS):
            labels, slots, values = batch.slice(start, _MAX_BLOCK_ROWS).columns
            bin_ids = bins.of(slots.flatten().to_numpy(), values.flatten().to_numpy())
            row_ids = np.repeat(
                np.arange(len(labels)), slots.value_lengths().to_numpy()
            )
            unique_bins, counts = np.unique(bin_ids, return_counts=True)
            starts = np.append(0, np.cumsum(counts))
            arrays = (
                2 * labels.to_numpy() - 1,
                unique_bins,
                starts,
                row_ids[np.argsort(bin_ids)],
            )
            packed = [
                [a.astype(dtype).tobytes()]
                for a, dtype in zip(arrays, _BLOCK_TYPES.values())
            ]
            yield pa.record_batch(packed, names=list(_BLOCK_TYPES))


def sum_targets(
    bins: Bins,
    n_rows: int,
    earlier: list[tuple[float, Node]],
    root: Node,
    numbers: list[int],
    batches: Batches,
) -> Batches:
    """Yield a histogram for each leaf of ``root`` in ``numbers``: per-bin sums, then the totals."""
    width = len(bins.upper) + 1
    offsets = {node_id: i * width for i, node_id in enumerate(numbers)}
    discard_offset = len(numbers) * width
    sums = np.zeros((3, discard_offset + width))
    for packed in (row for batch in batches for row in batch.to_pylist()):
        block = {
            name: np.frombuffer(packed[name], dtype)
            for name, dtype in _BLOCK_TYPES.items()
        }
        block = {name: array.astype(np.intp) for name, array in block.items()}
        targets = _compute_pseudo_residuals(block, bins, n_rows, earlier)
        offset = _get_leaf_values(
            block, bins, root, lambda leaf: offsets.get(leaf.number, discard_offset)
        )
        bin_indices = offset[block["rows"]] + np.repeat(
            block["bins"], np.diff(block["starts"])
        )
        for indices, values in (bin_indices, targets[block["rows"]]), (
            offset + width - 1,
            targets,
        ):
            for acc, weights in zip(sums, (None, values, values * values)):
                acc += np.bincount(indices, weights, len(acc))
    for node_id, offset in offsets.items():
        histogram = sums[:, offset : offset + width]
        yield pa.record_batch({"node": [node_id], "sums": [histogram.tobytes()]})


def best_splits(bins: Bins, min_rows: float, batches: Batches) -> Batches:
    """Yield the split with the largest variance reduction per node, taking the first on ties."""
    histograms = defaultdict(float)
    for record in (row for batch in batches for row in batch.to_pylist()):
        histograms[record["node"]] += np.frombuffer(record["sums"]).reshape(3, -1)
    for node_id, sums in histograms.items():
        sums, totals = sums[:, :-1], sums[:, -1:]
        sums[:, bins.zero] += totals - np.add.reduceat(sums, bins.first[:-1], axis=1)
        # Each feature's bins now sum to the totals, so this resets the cumulative sum per feature.
        sums[:, bins.first[1:-1]] -= totals
        left = np.cumsum(sums, axis=1)
        right = totals - left
        mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        gains = left[0] * right[0] * (mean_diff / totals[0]) ** 2
        gains[np.minimum(left[0], right[0]) < min_rows] = 0.0
        best_bin = gains.argmax()
        split = {
            "whole": totals[:, 0],
            "left": left[:, best_bin],
            "bin": best_bin,
            "gain": gains[best_bin],
        }
        yield pa.RecordBatch.from_pylist([{"node": node_id, **split}])


def _compute_pseudo_residuals(
    block: dict, bins: Bins, n_rows: int, earlier: list[tuple[float, Node]]
) -> np.ndarray:
    """Return the negative log loss gradient in [-4, 4], or the signed labels for the first tree.

    Gradients are rounded to a binary precision at which ``n_rows`` values sum exactly. This makes
    the sums, and tie-breaking between splits, independent of row order.
    """
    signs = block["signs"].astype(float)
    if not earlier:
        return signs
    margins = sum(
        weight * _get_leaf_values(block, bins, root, Node.mean)
        for weight, root in earlier
    )
    scale = 2.0 ** (51 - n_rows.bit_length())
    return np.rint(4 * signs / (1 + np.exp(2 * signs * margins)) * scale) / scale


def _get_leaf_values(
    block: dict, bins: Bins, node: Node, value_fn: Callable[[Node], float]
) -> np.ndarray:
    """Route each row in the block from ``node`` to a leaf and return ``value_fn(leaf)`` per row."""
    if not node.children:
        return np.full(len(block["signs"]), value_fn(node))
    left, right = (
        _get_leaf_values(block, bins, child, value_fn) for child in node.children
    )
    slot = bins.slot[node.bin]
    if bins.zero[slot] <= node.bin:
        values = left
        overrides = right
        override_bins = (node.bin + 1, bins.first[slot + 1])
    else:
        values = right
        overrides = left
        override_bins = (bins.first[slot], node.bin + 1)
    override_rows = block["rows"][
        slice(*block["starts"][block["bins"].searchsorted(override_bins)])
    ]
    values[override_rows] = overrides[override_rows]
    return values
