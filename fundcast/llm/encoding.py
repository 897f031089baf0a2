"""Encode text to token ids with the ``tokenizers`` library, caching ids per distinct word."""

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from fundcast.llm.batches import (
    counts_to_offsets,
    build_byte_mask_table,
    expand_group_indices,
    text_bytes,
)

# The cache of words and their token ids is cleared when it exceeds this many bytes.
_MEMORY_BYTES = 48 << 20

_WORDS_PER_CALL = 1000

_PRINTABLE = build_byte_mask_table(lambda byte: b"!" <= byte <= b"~")
_LEADS_TWO_BYTES = build_byte_mask_table(lambda byte: b"\xc3" <= byte <= b"\xdf")
_LETTERS = build_byte_mask_table(bytes.isalpha)
_SPACES = build_byte_mask_table(lambda byte: byte in b" \n")
_STOPS = build_byte_mask_table(lambda byte: byte in b",.")


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across word boundaries, so a text can be encoded word by word, with
    each word including its leading whitespace. Other tokenizer types encode whole texts. Any
    truncation or padding in the tokenizer config is disabled.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, with the text boundary offsets."""
        if not self._by_word:
            ids = [self._ids_of(text or "") for text in texts.to_pylist()]
            return np.concatenate(ids), counts_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, offsets = text_bytes(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        cache_idx = self._learn(_split_at_offsets(data, bounds))
        first_word_idx = np.searchsorted(bounds, offsets)
        counts = np.diff(self._id_offsets)[cache_idx]
        word_idx, positions = expand_group_indices(counts)
        return (
            self._ids[self._id_offsets[cache_idx][word_idx] + positions],
            counts_to_offsets(counts)[first_word_idx],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._id_offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every input word."""
        if (
            self._words.nbytes + self._ids.nbytes + self._id_offsets.nbytes
            > _MEMORY_BYTES
        ):
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary

        ids, offsets = [self._ids], [self._id_offsets]
        for start in range(n_cached, len(self._words), _WORDS_PER_CALL):
            # Concatenate adjacent new words wherever the tokenizer will split them anyway.
            data, bounds = text_bytes(self._words[start : start + _WORDS_PER_CALL])
            ids.append(
                self._ids_of(
                    _split_at_offsets(
                        data, bounds[~_word_boundary_mask(data)[bounds]]
                    ).to_pylist()
                )
            )
            # Byte-level tokens have one character per byte, so their lengths locate word ends.
            ends = np.searchsorted(
                counts_to_offsets(self._token_bytes[ids[-1]]), bounds[1:]
            )
            offsets.append(offsets[-1][-1] + ends)
        self._ids, self._id_offsets = np.concatenate(ids), np.concatenate(offsets)
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _ids_of(self, text_or_words: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text_or_words], isinstance(text_or_words, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, model_options))
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and all(
            re.fullmatch("((?![,.])[!-~])+", token["content"])
            and not any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in config["added_tokens"]
        )
    )


def _word_boundary_mask(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets that no token can span, leaving both ends unmarked.

    A boundary occurs between an ASCII letter and a comma or period. It also occurs before a space
    or line feed that follows a character guaranteed not to be whitespace: printable ASCII, or a
    two-byte character at or above U+00C0.
    """

    def byte_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(table), bool)

    ends_non_space = byte_mask(_PRINTABLE).copy()
    ends_non_space[1:] |= byte_mask(_LEADS_TWO_BYTES)[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_non_space[:-1] & byte_mask(_SPACES)[1:]) | (
        byte_mask(_LETTERS)[:-1] & byte_mask(_STOPS)[1:]
    )
    return is_boundary


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
