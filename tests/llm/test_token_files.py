"""Tests for token files: exact round trips, the file format and simulated corruption."""

import io
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundcast.llm import encoding
from fundcast.llm.encoding import Encoder
from fundcast.llm.seekable import CorruptFileError, FrameReader, write_frames
from fundcast.llm.token_files import read_token_files, tokenizer_path, write_token_files
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = Encoder(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x85\xa0 　\x00\x1c.,é中😀7",
    "'s",
    "'",
    "the",
    "<|endoftext|>",
]


def library_ids(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == list(map(library_ids, texts))


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 100)
    for text in (generate_text(1, 2000), generate_text(2, 2000)):
        assert encode_texts(ENCODER, [text]) == [library_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = Path(tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    texts = ["Hello  World", None, generate_text(1, 50)]
    tokenizer = Tokenizer.from_str(definition)
    assert encode_texts(Encoder(definition), texts) == [
        library_ids(text, tokenizer) for text in texts
    ]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("end_id", [0, 70_000], ids=["two bytes", "four bytes"])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, end_id):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, n)) for n in range(60, 0, -1))]
    folder = tmp_path / "token files"
    write_token_files(
        documents(spark, rows), str(folder), TOKENIZER_PATH, end_id, shard_tokens=2000
    )
    actual = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )

    expected = [(row[0], [*library_ids(row[1]), end_id]) for row in rows]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]

    shards = sorted(folder.glob("shards/*.zst"))
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(map(Path.read_bytes, shards))
    )
    all_token_ids = np.frombuffer(stream.readall(), "<u4" if end_id else "<u2")
    assert len(shards) > 3
    assert all_token_ids.tolist() == [
        token_id for row in actual for token_id in row.ids
    ]

    shards[0].write_bytes(b"not read, since no wanted document is in it")
    selected = read_token_files(
        spark, str(folder), documents(spark, [(60, None), (61, None)])
    )
    assert selected.collect() == [row for row in actual if row.doc_id == 60]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(folder), TOKENIZER_PATH, end_id)


def test_corruption_is_detected_and_isolated_to_affected_frame():
    file = io.BytesIO()
    write_frames(file, [b"first", b"", b"third"])
    reader = FrameReader(pa.BufferReader(file.getvalue().replace(b"first", b"worst")))
    assert (reader.read(2), reader.read(1)) == (b"third", b"")
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(0)
    for truncated in (file.getvalue()[:-1], b""):
        with pytest.raises(CorruptFileError, match="seek table"):
            FrameReader(pa.BufferReader(truncated))
