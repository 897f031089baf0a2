"""Substring deduplication: remove passages that already appear in an earlier document."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.batches import SECOND_BASE, Words, make_text_udf
from fundcast.llm.columns import pack_rows, unpack_rows
from fundcast.llm.postings import Postings, find_repeated_hashes
from fundcast.llm.staging import scratch_tables, stored

WINDOW_WORDS = 50

# Typical for prose. Only used to choose the number of partitions for the window hashes.
_BYTES_PER_WORD = 6

_INTERVAL = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_SCHEMA = "struct<text: string, n_words: long, removed: array<struct<start: long, end: long>>>"


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each run of ``window_words`` words that also occurs in a document with a smaller id.

    Each sliding window gets a Rabin-Karp hash. Spark partitions the hashes to find duplicates, and
    each document's duplicate windows are merged into maximal intervals. Words are compared without
    normalization, ignoring the whitespace between them, and always against the original input.

    Returns every row with the remaining ``text``, the original ``n_words``, and ``removed``: the
    intervals as zero-based word positions, end exclusive. Whitespace outside them is preserved.

    Null or empty texts, texts shorter than one window, and repeats within a single document are
    left unchanged. Rows that share an id are not deduplicated against each other. Rows with a null
    id are neither modified nor matched against. Two different windows collide only if their 64-bit
    hashes are equal and an independent hash assigns them to the same partition. Texts are never
    truncated, other columns are preserved unless they share a name with an output column, and an
    empty input returns no rows.
    """
    doc_id = F.col("doc_id").cast("long")
    valid_docs = documents.select(doc_id.alias("doc_id"), "text").dropna()
    n_windows = (
        valid_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    hasher = partial(_hash_windows, window_words)
    with scratch_tables(documents.sparkSession) as materialize:
        repeats = stored(
            find_repeated_hashes(
                valid_docs, hasher, n_windows, spare_first=True, keep=materialize
            )
        )

    remove_udf = make_text_udf(
        partial(_remove_windows, window_words), _REMOVAL_RESULT_SCHEMA
    )
    rows = pack_rows(documents, doc_id).join(
        repeats, F.col("key") == F.col("owner"), "left"
    )
    rows = rows.select("row", remove_udf("row.text", "hashes").alias("cut"))
    return unpack_rows(
        rows, {name: F.col("cut")[name] for name in ("text", "n_words", "removed")}
    )


def _hash_windows(width: int, rows: pa.RecordBatch) -> tuple[Postings, np.ndarray]:
    words = Words.of(rows["text"])
    windows = words.windows(width)
    word_hashes = words.hashes()
    doc_ids = rows["doc_id"].to_numpy()[windows.text]
    return Postings(windows.hashes(word_hashes), doc_ids), windows.hashes(
        word_hashes, SECOND_BASE
    )


def _remove_windows(
    width: int, texts: pa.Array, repeats: pa.ListArray
) -> pa.StructArray:
    words = Words.of(texts)
    windows = words.windows(width)
    hashes = windows.hashes(words.hashes()).view(np.int64)
    window_offsets = np.searchsorted(windows.text, np.arange(len(texts) + 1))

    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    removed = [[]] * len(texts)
    for row in np.flatnonzero(repeats.is_valid()):
        row_slice = slice(window_offsets[row], window_offsets[row + 1])
        repeat_starts = windows.first[row_slice][
            np.isin(hashes[row_slice], repeats[row].values.to_numpy())
        ]
        if len(repeat_starts):
            starts, ends = _merge_windows(repeat_starts, width)
            retained_spans = zip(
                [words.offsets[row], *words.ends[ends - 1]],
                [*words.starts[starts], words.offsets[row + 1]],
            )
            cleaned_texts[row] = b"".join(
                words.data[start:end] for start, end in retained_spans
            )
            removed[row] = list(
                zip(starts - words.firsts[row], ends - words.firsts[row])
            )
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.string()),
            words.counts,
            pa.array(removed, pa.list_(_INTERVAL)),
        ],
        ["text", "n_words", "removed"],
    )


def _merge_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be ascending."""
    has_gap = np.diff(starts) > width
    return starts[np.append(True, has_gap)], starts[np.append(has_gap, True)] + width
