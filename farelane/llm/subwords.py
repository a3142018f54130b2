"""Batch encoding of texts to subword ids with a byte-level BPE tokenizer."""

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from farelane.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    counts_to_offsets,
)
from farelane.llm.word_index import WordIndex

# The ByteLevel pre-tokenizer's split pattern. Alternatives without lookahead are grouped to match in a single pass.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5)
_LONG_WORD_BYTES = 4096
_MAX_CACHE_BYTES = 3 << 20
_SCAN_BATCH_BYTES = 1 << 16


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SubwordEncoder:
    """Byte-level BPE encoder that produces the same ids as the ``tokenizers`` library, several times faster.

    Subwords never cross the boundary at a word's leading space, or between a letter and a full stop or comma. Each
    distinct word is therefore encoded once per batch, and frequent words are cached for later batches. BPE merges use
    ``tiktoken`` with the same vocabulary, except for words long enough that its regex engine might fail.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        )
        if config["model"]["type"] != "BPE" or not is_plain:
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")

        unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(unprintable, 0x100))
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            id_: text.translate(byte_decoder).encode("latin-1")
            for text, id_ in config["model"]["vocab"].items()
        }
        id_to_bytes |= {id_: text.encode() for text, id_ in self._special.items()}
        self.spellings: list[bytes] = [
            id_to_bytes[id_] for id_ in range(len(id_to_bytes))
        ]
        self.id_type = np.dtype("<u2" if len(id_to_bytes) < 1 << 16 else "<u4")
        self._lengths = np.array(
            [len(token_bytes) for token_bytes in self.spellings], np.int32
        )
        self._marks = [
            ord(mark)
            for mark in ".,"
            if not any(mark in text for text in self._special)
        ]
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Texts must not be null."""
        data, text_offsets = flatten_binary_column(texts)
        is_boundary = _word_start_mask(data, self._marks)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)

        ids, id_offsets = flatten_binary_column(
            self._ids_of(build_binary_column(data, word_offsets))
        )
        return (
            ids.view(self.id_type),
            id_offsets[first_word_indices] // self.id_type.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        indices = self._known.places_of(words)
        cache_misses = np.flatnonzero(indices < 0)
        new_words = words.take(cache_misses).dictionary_encode()
        indices[cache_misses] = len(self._known_ids) + new_words.indices.to_numpy()
        new_ids = self._encode_words(new_words.dictionary)
        ids = pa.concat_arrays([self._known_ids, new_ids]).take(indices)
        if self._known.words.nbytes < _MAX_CACHE_BYTES:
            is_repeated = np.bincount(new_words.indices) > 1
            self._known.add(new_words.dictionary.filter(is_repeated))
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_repeated)]
            )
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks, splitting where a word (such as a text's first) lacks a leading separator."""
        data, offsets = flatten_binary_column(words)
        chunk_starts = np.flatnonzero(
            ~_word_start_mask(data, self._marks)[offsets[:-1]] | (np.diff(offsets) == 1)
        )
        long_words = np.flatnonzero(np.diff(offsets) > _LONG_WORD_BYTES)
        chunks = [np.empty(0, self.id_type)]
        for start, end in pairwise(
            np.unique(
                np.concatenate(
                    [[0, len(words)], chunk_starts, long_words, long_words + 1]
                )
            )
        ):
            text = data[offsets[start] : offsets[end]].tobytes().decode()
            if offsets[start + 1] - offsets[start] > _LONG_WORD_BYTES:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            else:
                ids = self._merger.encode_to_numpy(text, allowed_special="all")
            chunks.append(np.asarray(ids, self.id_type))
        ids = np.concatenate(chunks)
        return build_binary_column(
            ids, np.searchsorted(counts_to_offsets(self._lengths[ids]), offsets)
        )

    @cached_property
    def _known(self) -> WordIndex:
        return WordIndex(pa.array([], pa.binary()))

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        ranks = {
            token_bytes: id_
            for id_, token_bytes in enumerate(self.spellings)
            if id_ not in self._special.values()
        }
        return tiktoken.Encoding(
            "bytes",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._definition)


def _word_start_mask(data: np.ndarray, punctuation: list[int]) -> np.ndarray:
    """Flag spaces followed by non-whitespace and punctuation after an ASCII letter, with an extra entry for the end."""
    is_start = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), _SCAN_BATCH_BYTES):
        chunk = slice(start, start + _SCAN_BATCH_BYTES)
        current_bytes = data[:-1][chunk]
        next_bytes = data[1:][chunk]
        is_space = current_bytes == ord(" ")
        is_letter = (current_bytes | 0x20) - ord("a") < 26
        for byte_range in _NON_SPACE_LEAD_BYTES:
            is_start[:-2][chunk] |= is_space & (
                next_bytes - byte_range.start < len(byte_range)
            )
        for mark in punctuation:
            is_start[1:-1][chunk] |= is_letter & (next_bytes == mark)
    return is_start
