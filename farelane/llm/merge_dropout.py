"""SentencePiece encoding with seeded BPE-dropout, and decoding.

A text starts as single characters. A priority queue holds every adjacent pair that could merge into a piece, and the
highest-scoring piece is merged first, with ties broken left to right. With dropout, a dequeued candidate is skipped
based on a hash of the seed, document, position and pair (Provilkov, Emelianenko and Voita, "BPE-dropout", 2020). Each
occurrence of a word can therefore be segmented differently, yet a retried task produces the same ids, and every
segmentation decodes to the original text.
"""

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, xxhash64

from farelane.functions.hashing import splitmix64_hash
from farelane.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    counts_to_offsets,
    split_batches_by_bytes,
    chunk_ranges,
)
from farelane.llm.frames import share, ensure_parallelism, sanitize_text

Numbers = np.ndarray | int

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
# This must encode exactly as in SentencePiece; a mismatch means the model uses unsupported normalization or merges.
_PROBE_TEXT = " Two  spaces,\ta ﬁne ① and \U0001f9ea;\nunbelievably tokenizations "
_CHARS_PER_BATCH = 1 << 17
_LONG_RUN = 128
# A queue entry packs (piece rank, position, pair index) into one integer, so the minimum is the next candidate.
_PAIR_BITS, _PLACE_BITS = 21, 21
_NO_CANDIDATE = np.iinfo(np.int64).max


def encode_documents(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id``, ``ids``, ``n_pieces`` and ``lossless`` (whether the text round-trips).

    Without dropout the ids match SentencePiece, except that a literal U+2581 is encoded as bytes so that it doesn't
    decode to a space. A dropout of 1 yields single characters. Use a new seed for each epoch.

    Null or empty text yields no ids, and long text is not truncated. Each input row produces one output row. Rows with
    the same id and text get the same ids, and a null id is treated like any other. Other columns are ignored, and
    empty input returns an empty result.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    model = share(docs.sparkSession, SentencePieceModel(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", 8 * _CHARS_PER_BATCH):
            ids = model.value.encode(
                batch["text"], batch["key"].to_numpy().view(np.uint64), dropout
            )
            lossless = pc.equal(
                model.value.decode(ids), batch["text"].cast(pa.binary())
            )
            n_pieces = ids.value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_pieces": n_pieces,
                    "lossless": lossless,
                }
            )

    doc_id = col("doc_id").cast("long")
    keyed_docs = docs.select(
        doc_id, xxhash64(lit(seed), doc_id).alias("key"), sanitize_text()
    )
    return ensure_parallelism(keyed_docs).mapInArrow(
        encode, "doc_id long, ids array<int>, n_pieces long, lossless boolean"
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Control pieces are dropped, out-of-vocabulary ids decode to the
    unknown marker, and byte pieces that aren't valid UTF-8 become replacement characters.
    """
    model = share(encoded.sparkSession, SentencePieceModel(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(
                batch["ids"].offsets.to_numpy().astype(np.int64), 8 * _CHARS_PER_BATCH
            ):
                chunk = batch.slice(start, end - start)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": model.value.decode(chunk["ids"]),
                    }
                )

    id_lists = encoded.select(
        col("doc_id").cast("long"),
        coalesce("ids", array()).cast("array<int>").alias("ids"),
    )
    decoded = id_lists.mapInArrow(decode, "doc_id long, text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def should_skip_merge(
    position_key: Numbers, pair_key: Numbers, dropout: float
) -> np.ndarray | bool:
    """Return whether dropout skips merging a pair at a position. Array arguments must be unsigned."""
    return splitmix64_hash(position_key ^ pair_key) >> 11 < round(dropout * (1 << 53))


def make_position_key(text_key: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Build a key for the character at ``position`` in a text, counting the leading space added by encoding."""
    return text_key + position.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def make_pair_key(left_id: Numbers, right_id: Numbers) -> Numbers:
    return (left_id << 32) + right_id


class SentencePieceModel:
    """A SentencePiece BPE model with byte fallback and no normalization, stored as tables for vectorized lookups."""

    def __init__(self, path: str):
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(id_).replace(_SPACE_MARK, " "): id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        }
        piece_bytes = {id_: piece.encode() for piece, id_ in vocab.items()} | {
            self._unknown: _UNKNOWN_TEXT.encode()
        }
        piece_bytes |= {
            int(id_): bytes([byte]) for byte, id_ in enumerate(self._byte_ids)
        }
        self._spellings = pa.array(
            [piece_bytes.get(id_, b"") for id_ in range(len(processor))]
        )
        self._char_ids = np.full(0x110000, self._unknown, np.int32)
        for char in (piece for piece in vocab if len(piece) == 1):
            self._char_ids[ord(char)] = vocab[char]

        # Pairs that form a piece map to its id; character pairs that only occur inside a longer piece map to -1.
        merges = {pair: -1 for piece in vocab for pair in pairwise(piece)}
        merges |= {
            (piece[:pos], piece[pos:]): id_
            for piece, id_ in vocab.items()
            for pos in range(1, len(piece))
        }
        known_pairs = [
            (vocab[a], vocab[b], id_)
            for (a, b), id_ in merges.items()
            if a in vocab and b in vocab
        ]
        left, right, self._merged = np.array(known_pairs, np.int64).T.copy()
        self._pairs = pd.Index(make_pair_key(left, right))
        self._pair_keys = self._pairs.to_numpy(np.uint64)
        rank = np.unique(
            [-processor.get_score(id_) for id_ in range(len(processor))],
            return_inverse=True,
        )[1]
        entries = rank[self._merged] << (_PLACE_BITS + _PAIR_BITS) | np.arange(
            len(known_pairs)
        )
        # The last entry is a sentinel for missing pairs, whose lookup index is -1.
        self._entries = np.append(
            np.where(self._merged < 0, _NO_CANDIDATE, entries), _NO_CANDIDATE
        )

        probe_ids = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0)[
            0
        ].as_py()
        if self._unknown in self._byte_ids or probe_ids != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} isn't a BPE model with byte fallback and without normalization"
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text to token ids, seeding dropout with the corresponding key."""
        data, byte_offsets = flatten_binary_column(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        )
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_offsets = np.searchsorted(char_starts, byte_offsets)
        symbols = self._char_ids[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ].astype(np.int64)

        # No merge spans two characters that are never adjacent in a piece, so split there into independent runs.
        pairs = self._pairs.get_indexer(make_pair_key(symbols, np.roll(symbols, -1)))
        pairs[text_offsets[text_offsets > 0] - 1] = -1
        run_offsets = np.append(0, np.flatnonzero(pairs < 0) + 1)
        for start_run, end_run in chunk_ranges(run_offsets, _CHARS_PER_BATCH):
            start, end = run_offsets[[start_run, end_run]]
            chars_per_text = np.diff(text_offsets.clip(start, end))
            positions = np.arange(start, end) - text_offsets[:-1].repeat(chars_per_text)
            position_keys = make_position_key(keys.repeat(chars_per_text), positions)
            runs = run_offsets[start_run : end_run + 1] - start
            self._merge(
                symbols[start:end], pairs[start:end], position_keys, runs, dropout
            )

        is_unknown = np.repeat(
            symbols == self._unknown, np.diff(char_starts, append=len(data))
        )
        ids = np.full(len(data), -1, np.int32)
        ids[char_starts] = symbols
        ids[is_unknown] = self._byte_ids[data[is_unknown]]
        token_starts = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, byte_offsets), ids[token_starts]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, stripping the leading space added by encoding."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, offsets = flatten_binary_column(self._spellings.take(ids))
        decoded = build_binary_column(
            data, offsets[counts_to_offsets(id_lists.value_lengths().to_numpy())]
        )
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    def _merge(
        self,
        symbols: np.ndarray,
        pairs: np.ndarray,
        position_keys: np.ndarray,
        run_offsets: np.ndarray,
        dropout: float,
    ) -> None:
        """Apply merges in place to all runs at once, one candidate per run per step. Absorbed symbols become -1."""
        for run in np.flatnonzero(np.diff(run_offsets) > _LONG_RUN):
            span = slice(*run_offsets[run : run + 2])
            symbols[span] = self._merge_long_run(
                symbols[span].tolist(), position_keys[span].tolist(), dropout
            )
            pairs[span] = -1

        # An extra trailing position is the boundary sentinel for every run; its symbol never merges.
        sentinel = len(symbols)
        indices = np.arange(sentinel + 1)
        ids = np.append(symbols, self._unknown)
        queue = self._entries[np.append(pairs, -1)] | indices << _PAIR_BITS
        prev_pos, next_pos = indices - 1, indices + 1
        prev_pos[run_offsets[:-1]] = next_pos[run_offsets[1:] - 1] = sentinel
        runs = np.column_stack([run_offsets[:-1], run_offsets[1:]])
        while len(runs):
            entry = np.minimum.reduceat(queue, runs.ravel())[::2]
            active = np.flatnonzero(entry != _NO_CANDIDATE)
            runs = runs.take(active, axis=0)
            entry = entry[active]
            pos = entry >> _PAIR_BITS & (1 << _PLACE_BITS) - 1
            pair = entry & (1 << _PAIR_BITS) - 1
            queue[pos] = _NO_CANDIDATE
            accepted = np.flatnonzero(
                ~should_skip_merge(position_keys[pos], self._pair_keys[pair], dropout)
            )
            pos = pos[accepted]
            merged = self._merged[pair[accepted]]

            absorbed = next_pos[pos]
            left, right = prev_pos[pos], next_pos[absorbed]
            ids[pos], ids[absorbed], queue[absorbed] = merged, -1, _NO_CANDIDATE
            next_pos[pos], prev_pos[right] = right, pos
            for pair_pos, key in (
                (left, make_pair_key(ids[left], merged)),
                (pos, make_pair_key(merged, ids[right])),
            ):
                queue[pair_pos] = (
                    self._entries[self._pairs.get_indexer(key)] | pair_pos << _PAIR_BITS
                )
        symbols[:] = ids[:-1]

    def _merge_long_run(
        self, ids: list[int], position_keys: list[int], dropout: float
    ) -> list[int]:
        """Apply merges to one long run using a heap, since scanning it for each candidate would take quadratic time."""
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def get_pair_key(pos: int) -> int:
            return (
                make_pair_key(ids[pos], ids[next_pos[pos]])
                if pos >= 0 and next_pos[pos] < len(ids)
                else -1
            )

        def push_candidate(pos: int) -> None:
            if (key := get_pair_key(pos)) in self._ranks_and_pieces:
                rank, merged = self._ranks_and_pieces[key]
                heapq.heappush(heap, (rank, pos, key, merged))

        for pos in range(len(ids)):
            push_candidate(pos)
        while heap:
            _, pos, key, merged = heapq.heappop(heap)
            if key == get_pair_key(pos) and not should_skip_merge(
                position_keys[pos], key, dropout
            ):
                absorbed = next_pos[pos]
                ids[pos], ids[absorbed] = merged, -1
                next_pos[pos], prev_pos[next_pos[absorbed]] = next_pos[absorbed], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return ids

    @cached_property
    def _ranks_and_pieces(self) -> dict[int, list[int]]:
        merges = np.flatnonzero(self._merged >= 0)
        ranks_and_ids = np.column_stack(
            [self._entries[merges] >> (_PLACE_BITS + _PAIR_BITS), self._merged[merges]]
        )
        return dict(
            zip(self._pair_keys[merges].tolist(), ranks_and_ids.tolist(), strict=True)
        )
