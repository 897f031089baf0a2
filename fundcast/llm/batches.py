"""Vectorized word splitting and hashing for Arrow text batches, with no per-word Python loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target number of text bytes that a task processes at once. A longer text is never split.
SLICE_BYTES = 2 << 20

# Odd multipliers of two independent Rabin-Karp hashes modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD6E8FEB86659FD93


def build_byte_mask_table(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes that match ``predicate`` to 1, else 0."""
    return bytes(predicate(bytes([value])) for value in range(256))


NOT_SPACE = build_byte_mask_table(lambda byte: not byte.isspace())


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each covering about ``n_bytes``."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    bounds = [*find_run_starts(ends // n_bytes), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on size-bounded slices."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        batches = slice_by_bytes(columns[0])
        return pa.concat_arrays(
            [func(*(column[batch] for column in columns)) for batch in batches]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return all texts as a single UTF-8 buffer, along with their boundary offsets."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to boundary offsets, from 0 to the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def group_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum the values between consecutive offsets, which must run from 0 to ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    mixed = values >> 30
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class WordWindows:
    """Sliding word windows, each with a text index, batch-level first word index and word count."""

    text: np.ndarray
    first: np.ndarray
    length: np.ndarray

    def hashes(self, word_hashes: np.ndarray, base: int = BASE) -> np.ndarray:
        """Compute each window's Rabin-Karp polynomial hash in ``base`` using prefix sums."""
        n_words = len(word_hashes)
        powers = np.cumprod(np.full(n_words, base, np.uint64))
        inverse_powers = np.cumprod(np.full(n_words, pow(base, -1, 2**64), np.uint64))
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(word_hashes * powers, out=prefix_sums[1:])
        window_sums = prefix_sums[self.first + self.length] - prefix_sums[self.first]
        return mix64(window_sums * inverse_powers[self.first])


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Word ``w`` is ``data[starts[w]:ends[w]]``.

    Text ``t`` spans bytes ``offsets[t]:offsets[t + 1]`` and words ``firsts[t]:firsts[t + 1]``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = False, word_bytes: bytes = NOT_SPACE
    ) -> "Words":
        """Split texts into runs of ``word_bytes``. ``lower`` lowercases ASCII letters only."""
        data, offsets = text_bytes(texts)
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        first_word_idx = np.searchsorted(starts, offsets)
        return cls(
            data.lower() if lower else data, offsets, starts, ends, first_word_idx
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts

        def read_chunks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (8 * np.maximum(8 - n_remaining, 0)).view(
                np.uint64
            )

        # Most words fit in eight bytes, so only longer words are expanded into extra chunks.
        sums = mix64(mix64(read_chunks(self.starts, lengths)))
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        chunk_idx = expand_group_indices(n_extra)[1] + 1
        starts = np.repeat(self.starts[long_words], n_extra) + 8 * chunk_idx
        extra_chunks = read_chunks(
            starts, np.repeat(self.ends[long_words], n_extra) - starts
        )
        extra_chunks = mix64(mix64(extra_chunks) + chunk_idx.view(np.uint64))
        sums[long_words] += group_sums(
            extra_chunks, counts_to_offsets(n_extra), np.uint64
        )
        return mix64(sums + lengths.view(np.uint64))

    def windows(self, width: int, short_as_one: bool = False) -> WordWindows:
        """Return all sliding windows of ``width`` words within each text.

        A shorter text has no windows, or one if it has any words and ``short_as_one`` is set.
        """
        counts = self.counts
        min_windows = np.minimum(counts, 1) if short_as_one else 0
        text_idx, positions = expand_group_indices(
            np.maximum(counts - width + 1, min_windows)
        )
        return WordWindows(
            text_idx,
            self.firsts[text_idx] + positions,
            np.minimum(counts, width)[text_idx],
        )
