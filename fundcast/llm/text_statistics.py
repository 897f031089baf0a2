"""Surface-level text statistics for quality filtering in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from fundcast.llm.batches import (
    Words,
    counts_to_offsets,
    build_byte_mask_table,
    group_sums,
    find_run_starts,
)

# Byte classes, each reported as a fraction of a text's bytes.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_feeds": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "brackets": b"()<>[]{}",
    "symbols": b"#$%&*+/=@\\^_`|~",
}
_LETTERS = build_byte_mask_table(lambda byte: byte.isalpha() or not byte.isascii())
_NOT_LINE_FEED = build_byte_mask_table(lambda byte: byte != b"\n")

# Map each byte to its one-based class id, or to 0 if it is unclassified.
_CLASS_ID_BY_BYTE = {
    byte: i for i, members in enumerate(_BYTE_CLASSES.values(), 1) for byte in members
}
_CLASS_TABLE = bytes(_CLASS_ID_BY_BYTE.get(byte, 0) for byte in range(256))

STATISTICS = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "words_without_initial_letter",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "brevity",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text. All values are in [0, 1]."""
    words = Words.of(texts)
    lines = Words.of(texts, word_bytes=_NOT_LINE_FEED)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_bytes = np.maximum(np.diff(words.offsets), 1)
    n_words = np.maximum(words.counts, 1)
    first_bytes = np.frombuffer(words.data, np.uint8)[words.starts]

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return group_sums(mask, words.firsts) / n_words

    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.firsts[:-1][words.counts > 0]] = False
    columns = [
        *(_class_counts(words).T / n_bytes),
        word_fraction(lengths <= 3),
        word_fraction(lengths >= 15),
        word_fraction(~np.frombuffer(_LETTERS, bool)[first_bytes]),
        word_fraction(repeats_previous),
        _duplicate_fraction(hashes, words.counts),
        _duplicate_fraction(
            words.windows(3).hashes(hashes), np.maximum(words.counts - 2, 0)
        ),
        _duplicate_fraction(lines.hashes(), lines.counts),
        1 / np.sqrt(1 + words.counts),
    ]
    return np.column_stack(columns).astype(np.float32)


def _class_counts(words: Words) -> np.ndarray:
    """Count the bytes in each class, returning one row per text."""
    n_texts = len(words.counts)
    n_bins = len(_BYTE_CLASSES) + 1
    bins = np.repeat(n_bins * np.arange(n_texts), np.diff(words.offsets))
    bins += np.frombuffer(words.data.translate(_CLASS_TABLE), np.uint8)
    return np.bincount(bins, minlength=n_texts * n_bins).reshape(n_texts, n_bins)[:, 1:]


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of hashes that repeat an earlier hash in the same text.

    ``counts`` holds the number of hashes per text.
    """
    hash_bits = 64 - len(counts).bit_length()
    keys = np.repeat(np.arange(len(counts), dtype=np.uint64) << hash_bits, counts)
    keys |= hashes >> (64 - hash_bits)
    keys.sort()
    n_distinct = np.diff(find_run_starts(keys).searchsorted(counts_to_offsets(counts)))
    return (counts - n_distinct) / np.maximum(counts, 1)
