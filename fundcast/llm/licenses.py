"""License detection by fuzzy matching of known notices anywhere in a text."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundcast.llm.batches import (
    Words,
    build_byte_mask_table,
    expand_group_indices,
    mix64,
    find_run_starts,
    make_text_udf,
)
from fundcast.llm.columns import to_exact_fraction
from fundcast.llm.license_notices import NOTICES

# Notices can be as short as three words, so shingles cannot be longer.
SHINGLE_WORDS = 3
THRESHOLD = 0.8

# Maximum LSH false negative rate: the chance that a matching window and template share no band.
MISS_PROBABILITY = 1e-6
ROWS_PER_BAND = 2

# All templates are shipped to every task, so their size is capped. The SPDX list is well below this.
MAX_TEMPLATE_BYTES = 16 << 20

# Maximum length of a notice relative to its template, allowing for insertions.
_MAX_SPAN_RATIO = 1.5

_LETTERS_AND_DIGITS = build_byte_mask_table(bytes.isalnum)
_MATCHES = "array<struct<license: string, containment: double, start: long, end: long>>"
_MATCH = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = NOTICES,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a ``licenses`` column with ``(license, containment, start, end)`` for each notice found.

    ``templates`` are ``(license, text)`` pairs. Texts are split into sliding windows with 50%
    overlap, sized by template length. MinHash LSH retrieves candidate templates for each window,
    and a candidate matches if the window contains at least ``threshold`` of its shingles. Words are
    case-insensitive runs of ASCII letters and digits. No shuffle is required.

    Matches are sorted by position, given as zero-based code point offsets with an exclusive end.
    Among overlapping matches, the one with the highest count of matched minus missing shingles is
    kept; ties are broken by higher containment, then by license name. A null or empty text has no
    matches. Each row is scanned independently and in full, regardless of its id or length. An
    existing ``licenses`` column is overwritten and other columns are preserved. An empty input
    returns no rows.
    """
    templates = list(templates)
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"the templates take more than {MAX_TEMPLATE_BYTES:,} bytes")
    scanner = _LicenseScanner(templates, threshold, shingle_words)
    return documents.withColumn(
        "licenses", make_text_udf(scanner.scan, _MATCHES)("text")
    )


def bands_needed(jaccard: float) -> int:
    """Return the fewest LSH bands that meet ``MISS_PROBABILITY`` at this Jaccard similarity."""
    if jaccard >= 1:
        return 1
    return math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-(jaccard**ROWS_PER_BAND)))


class _Template(NamedTuple):
    license: str
    shingles: frozenset[int]
    n_needed: int


class _Match(NamedTuple):
    """A template match, ordered best first. ``first`` and ``last`` are shingle positions."""

    deficit: int
    share_missing: float
    license: str
    first: int
    last: int
    containment: float


class _BandIndex:
    """A MinHash LSH index of templates whose notices span at most ``stride`` shingles.

    Windows are twice that long and start every ``stride`` shingles, so one contains the whole
    notice. The window length gives a lower bound on the Jaccard similarity of a match, which
    determines the number of bands.
    """

    def __init__(self, templates: list[_Template], stride: int):
        self._templates, self._stride = templates, stride
        self._fewest = min(template.n_needed for template in templates)
        min_jaccard = min(
            t.n_needed / (2 * stride + len(t.shingles) - t.n_needed) for t in templates
        )
        n_bands = bands_needed(min_jaccard)
        self._multipliers = (
            mix64(np.arange(1, n_bands * ROWS_PER_BAND + 1, dtype=np.uint64)) | 1
        )
        keys = np.concatenate(
            [self._bands(np.fromiter(t.shingles, np.uint64)) for t in templates]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = order // n_bands

    def matches(self, positions: np.ndarray, shingles: np.ndarray) -> Iterator[_Match]:
        """Yield verified matches in one text, given its shingles and their ascending positions."""
        if len(positions) < self._fewest:
            return
        starts = np.unique(positions // self._stride) * self._stride
        for start, stop in np.searchsorted(
            positions, [starts, starts + 2 * self._stride]
        ).T:
            if stop - start >= self._fewest:
                window = list(
                    zip(positions[start:stop].tolist(), shingles[start:stop].tolist())
                )
                for template in self._retrieve(shingles[start:stop]):
                    yield from _verify_match(template, window)

    def _bands(self, shingles: np.ndarray) -> np.ndarray:
        chunks = np.array_split(shingles, len(shingles) // 256 + 1)
        minima = [np.outer(chunk, self._multipliers).min(axis=0) for chunk in chunks]
        signature = np.min(minima, axis=0)
        return mix64(signature).reshape(ROWS_PER_BAND, -1).sum(axis=0)

    def _retrieve(self, shingles: np.ndarray) -> list[_Template]:
        bands = np.sort(self._bands(shingles))
        starts, stops = (
            np.searchsorted(self._keys, bands, side) for side in ("left", "right")
        )
        band_idx, offsets = expand_group_indices(stops - starts)
        return [
            self._templates[i]
            for i in np.unique(self._owners[starts[band_idx] + offsets])
        ]


def _verify_match(
    template: _Template, window: list[tuple[int, int]]
) -> Iterator[_Match]:
    """Yield the shortest spans covering all matched shingles, if the window meets the threshold."""
    shared = [
        (position, shingle)
        for position, shingle in window
        if shingle in template.shingles
    ]
    n_matched = len({shingle for _, shingle in shared})
    size = len(template.shingles)
    if n_matched < template.n_needed:
        return
    last_seen, spans = {}, []
    for position, shingle in shared:
        last_seen.pop(shingle, None)
        last_seen[shingle] = position
        if len(last_seen) == n_matched:
            spans.append((next(iter(last_seen.values())), position))
    min_span = min(last - first for first, last in spans)
    for first, last in spans:
        if last - first == min_span:
            containment = n_matched / size
            yield _Match(
                size - 2 * n_matched,
                1 - containment,
                template.license,
                first,
                last,
                containment,
            )


class _LicenseScanner:
    def __init__(self, templates: list[tuple[str, str]], threshold: float, width: int):
        self._width = width
        by_stride = defaultdict(list)
        known_shingles = set()
        for license_id, text in templates:
            _, _, shingles = self._shingles(pa.array([text]))
            if not len(shingles):
                raise ValueError(
                    f"a template of {license_id} has fewer than {width} words"
                )
            shingle_set = frozenset(shingles.tolist())
            stride = 2 ** math.ceil(math.log2(_MAX_SPAN_RATIO * len(shingles)))
            min_overlap = math.ceil(to_exact_fraction(threshold) * len(shingle_set))
            by_stride[stride].append(_Template(license_id, shingle_set, min_overlap))
            known_shingles |= shingle_set
        self._indexes = [
            _BandIndex(group, stride) for stride, group in by_stride.items()
        ]
        self._known = pa.array(known_shingles, pa.uint64())

    def scan(self, texts: pa.Array) -> pa.Array:
        words, windows, shingles = self._shingles(texts)
        # Shingles that are in no template cannot affect containment, so drop them before MinHashing.
        known_idx = np.flatnonzero(pc.is_in(shingles, self._known))
        rows = windows.text[known_idx]
        positions = windows.first[known_idx]
        shingles = shingles[known_idx]

        results = [[]] * len(texts)
        for start, stop in pairwise([*find_run_starts(rows), len(rows)]):
            row = rows[start]
            query = positions[start:stop] - words.firsts[row], shingles[start:stop]
            if matches := {
                match for index in self._indexes for match in index.matches(*query)
            }:
                results[row] = self._best_apart(matches, words, row)
        return pa.array(results, pa.list_(_MATCH))

    def _shingles(self, texts: pa.Array):
        words = Words.of(texts, lower=True, word_bytes=_LETTERS_AND_DIGITS)
        windows = words.windows(self._width)
        return words, windows, windows.hashes(words.hashes())

    def _best_apart(self, matches: set[_Match], words: Words, row: int) -> list[tuple]:
        """Greedily select the best non-overlapping matches, with spans as code point offsets."""
        byte_offset = words.offsets[row]
        first_word = words.firsts[row]
        text_bytes = np.frombuffer(
            words.data[byte_offset : words.offsets[row + 1]], np.uint8
        )
        character_starts = byte_offset + np.flatnonzero(text_bytes & 0xC0 != 0x80)
        is_covered = np.zeros(words.firsts[row + 1] - first_word, bool)
        selected = []
        for match in sorted(matches):
            first = match.first
            stop = match.last + self._width
            if not is_covered[first:stop].any():
                is_covered[first:stop] = True
                byte_span = (
                    words.starts[first_word + first],
                    words.ends[first_word + stop - 1],
                )
                start, end = character_starts.searchsorted(byte_span)
                selected.append((match.license, match.containment, start, end))
        return sorted(selected, key=lambda match: match[2])
