"""Jaccard similarity self-join within one block of sets, using dual-tree traversal."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np


@dataclass
class _Node:
    """A subtree of sets, summarised by the OR of their token bitmaps and their min and max size."""

    bitmap: int
    smallest: int
    largest: int
    first_set: int
    n_sets: int = 1
    children: tuple["_Node", ...] = ()
    connected: bool = True

    @classmethod
    def above(cls, leaves: list["_Node"]) -> "_Node":
        if len(leaves) == 1:
            return leaves[0]
        left = cls.above(leaves[: len(leaves) // 2])
        right = cls.above(leaves[len(leaves) // 2 :])
        size_range = min(left.smallest, right.smallest), max(
            left.largest, right.largest
        )
        bitmap = left.bitmap | right.bitmap
        return cls(
            bitmap,
            *size_range,
            left.first_set,
            len(leaves),
            (left, right),
            connected=False
        )


class SignatureTree:
    """A binary tree of token sets, where set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``.

    Tokens unique to one set may be omitted from ``tokens`` and counted only in ``sizes``. Every
    token shared by at least two sets gets a dedicated bit, so bitmaps never saturate and the
    overlap between two leaves is exact.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: list[int],
        threshold: Fraction,
    ):
        self._numerator, self._denominator = threshold.as_integer_ratio()
        self._leaders = list(range(len(sizes)))
        bitmaps = _build_bitmaps(tokens, offsets)
        leaves = [
            _Node(bitmap, sizes[i], sizes[i], i) for i, bitmap in enumerate(bitmaps)
        ]
        # The most frequent tokens have the highest bits, so sorting clusters similar sets.
        self._root = _Node.above(
            sorted(leaves, key=lambda leaf: (leaf.bitmap, leaf.smallest))
        )

    def links(self) -> list[tuple[int, int, int]]:
        """Return every pair of sets that meets the similarity threshold, with its overlap."""
        return list(self._within(self._root, spanning=False))

    def leaders(self) -> list[int]:
        """Return the lowest index in each set's component, skipping pairs already connected."""
        for left, right, _ in self._within(self._root, spanning=True):
            min_root, max_root = sorted((self._leader(left), self._leader(right)))
            self._leaders[max_root] = min_root
        return [self._leader(i) for i in range(len(self._leaders))]

    def _within(self, node: _Node, spanning: bool) -> Iterator[tuple[int, int, int]]:
        if node.children:
            for child in node.children:
                yield from self._within(child, spanning)
            yield from self._between(*node.children, spanning)

    def _between(
        self, left: _Node, right: _Node, spanning: bool
    ) -> Iterator[tuple[int, int, int]]:
        overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.largest, right.largest
        )
        union = max(left.smallest, overlap) + max(right.smallest, overlap) - overlap
        if overlap * self._denominator < union * self._numerator:
            return
        if spanning and self._are_connected(left, right):
            return
        if not left.children and not right.children:
            yield left.first_set, right.first_set, overlap
            return
        if (left.connected, -left.n_sets) > (right.connected, -right.n_sets):
            left, right = right, left
        for child in left.children:
            yield from self._between(child, right, spanning)
        left.connected = left.connected or self._are_connected(*left.children)

    def _are_connected(self, left: _Node, right: _Node) -> bool:
        return (
            left.connected
            and right.connected
            and self._leader(left.first_set) == self._leader(right.first_set)
        )

    def _leader(self, set_id: int) -> int:
        parents = self._leaders
        while parents[set_id] != set_id:
            parents[set_id] = parents[parents[set_id]]
            set_id = parents[set_id]
        return set_id


def _build_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> Iterator[int]:
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    n_bits = int((counts > 1).sum())
    bits = np.argsort(np.argsort(counts, kind="stable"))[token_ids] - (
        len(counts) - n_bits
    )
    for start, stop in pairwise(offsets):
        set_bits = bits[start:stop]
        flags = np.zeros(n_bits, bool)
        flags[set_bits[set_bits >= 0]] = True
        yield int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
