"""Order-preserving packing of documents into training sequences, with splits chosen by dynamic programming.

Documents are concatenated in id order. A window may end at a document or sentence boundary. Its cost is its padding,
plus a penalty if it truncates a document, and the splits with the minimum total cost are found in a single pass with
a monotonic queue. The stream is divided into blocks of whole documents, which are packed in parallel.
"""

import math
import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farelane.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    iter_group_chunks,
    split_batches_by_bytes,
    expand_counts,
)
from farelane.llm.frames import share, ensure_parallelism, sanitize_text
from farelane.llm.subwords import SubwordEncoder
from farelane.operators.ordered import with_range_buckets, with_running_total
from farelane.sources.scratch import materialize_with_metrics, scratch_scope

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ID_TYPE = np.dtype("<u4")
_SENTENCE_END = re.compile(rb"[.!?][\"')\]]*\Z")
_TEXT_BATCH_BYTES = 8 << 20
# Sort order of the stream. The text hash spreads rows with duplicate or null ids across blocks.
_SORT_COLUMNS = ["rank", "text_hash"]
# The block size grows to stay within this count, which caps the list of block boundaries at 16 MB.
_MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Each penalty is the number of padding tokens worth adding to avoid that kind of split.

    A sentence may only be split internally if it exceeds ``long_sentence`` tokens or doesn't fit in the window.
    """

    window: int = 1024
    end_id: int = 0
    between_sentences_penalty: int = 8
    within_sentence_penalty: int = 48
    long_sentence: int = 64
    block_bytes: int = 4 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, rules: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each ``text``, append the end id, and split the tokens into pieces packed into sequences.

    Returns one row per piece: the ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit
    integers. Sequence ids increase with document ids, with a gap after each block. The result doesn't depend on how
    the input is partitioned.

    Null or empty text yields only the end id, and long text spans as many sequences as needed. Rows with a null id
    sort first. Rows that share an id are all packed consecutively. Ties between equal-cost splits go to the latest
    one. Other columns are ignored, and empty input returns an empty result.
    """
    doc_id = col("doc_id").cast("long")
    rank = coalesce(doc_id, lit(np.iinfo(np.int64).min))
    docs = docs.select(
        rank.alias("rank"), xxhash64("text").alias("text_hash"), doc_id, sanitize_text()
    )
    encoder, (starts, block_bytes) = SubwordEncoder(
        tokenizer_path
    ), _compute_block_boundaries(docs, rules.block_bytes)
    encoder_bc = share(docs.sparkSession, encoder)
    block_starts_bc = share(docs.sparkSession, starts)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
            ids, offsets = encoder_bc.value.encode(batch["text"])
            terminated_ids = build_binary_column(
                np.insert(ids, offsets[1:], rules.end_id),
                offsets + np.arange(len(offsets)),
            )
            block = pa.array(
                np.searchsorted(block_starts_bc.value, _get_sort_keys(batch), "right")
            )
            yield batch.drop_columns(["text"]).append_column(
                "block", block
            ).append_column("ids", terminated_ids)

    return (
        ensure_parallelism(docs)
        .mapInArrow(
            tokenize, "rank long, text_hash long, doc_id long, block long, ids binary"
        )
        .repartition("block")
        .sortWithinPartitions("block", *_SORT_COLUMNS, "doc_id")
        .mapInArrow(_BlockPacker(encoder, rules, block_bytes), _PIECES_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, rules: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate each sequence's pieces and pad to the window with end ids, unless the length is a power of two."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(rules.window)
        .cast("int")
    )
    padded = rpad(
        ids, length * _ID_TYPE.itemsize, lit(np.array(rules.end_id, _ID_TYPE).tobytes())
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        padded.alias("ids"),
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Find the minimum-cost path from the first to the last of ascending ``positions``, in steps of at most ``window``.

    A step from i to j costs ``window - (positions[j] - positions[i]) + penalties[j]``. The term that depends on i, its
    own cost plus its position, is independent of j. The best i is therefore a sliding-window minimum, maintained with
    a monotonic queue.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0]
    for idx in range(1, len(positions)):
        position = positions[idx]
        while queue[0][1] < position - window:
            queue.popleft()
        best_value, _, best_idx = queue[0]
        predecessors.append(best_idx)
        cost_plus_position = best_value + window + penalties[idx]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, position, idx))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[idx] for idx in reversed(path)]


def _compute_block_boundaries(
    docs: DataFrame, block_bytes: int
) -> tuple[np.ndarray, int]:
    """Return the start keys of roughly equal-sized blocks, excluding the first, and the effective block size."""
    with scratch_scope():
        sizes = docs.groupBy(*_SORT_COLUMNS).agg(
            F.sum(octet_length("text") + 1).alias("size")
        )
        sizes, metrics = materialize_with_metrics(sizes, "sizes", size=F.sum("size"))
        block_bytes = max(block_bytes, math.ceil((metrics["size"] or 0) / _MAX_BLOCKS))
        offsets = with_running_total(
            with_range_buckets(sizes, _SORT_COLUMNS), "size", _SORT_COLUMNS
        ).filter(col("before") >= block_bytes)
        starts = offsets.groupBy(expr(f"before div {block_bytes}")).agg(
            F.min(struct(*_SORT_COLUMNS)).alias("start")
        )
        return np.sort(_get_sort_keys(starts.select("start.*").toArrow())), block_bytes


def _get_sort_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.rec.fromarrays(
        [rows[name].to_numpy() for name in _SORT_COLUMNS], names=_SORT_COLUMNS
    )


class _BlockPacker:
    def __init__(self, encoder: SubwordEncoder, rules: PackingConfig, block_bytes: int):
        self._rules = rules
        self._id_type = encoder.id_type
        self._most_tokens_held = 2 * block_bytes
        self._ends_line = np.array(
            [token.endswith(b"\n") for token in encoder.spellings]
        )
        self._ends_sentence = np.array(
            [bool(_SENTENCE_END.search(token)) for token in encoder.spellings]
        )
        self._opens_with_space = np.array(
            [token[:1].isspace() for token in encoder.spellings]
        )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_group_chunks(batches, ["block"]):
            next_id = None
            for docs in self._bounded(block):
                yield (
                    pieces := self._pieces(
                        docs, next_id or docs["block"][0].as_py() << 32
                    )
                )
                next_id = pieces["sequence_id"][-1].as_py() + 1

    def _bounded(self, block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the block as one batch, or in chunks if duplicate rows push it past the token buffer limit."""
        buffered, n_tokens = [], 0
        for docs in block:
            if n_tokens > self._most_tokens_held:
                yield pa.concat_batches(buffered)
                buffered, n_tokens = [], 0
            buffered.append(docs)
            n_tokens += (
                len(flatten_binary_column(docs["ids"])[0]) // self._id_type.itemsize
            )
        yield pa.concat_batches(buffered)

    def _pieces(self, block: pa.RecordBatch, first_sequence_id: int) -> pa.RecordBatch:
        data, byte_offsets = flatten_binary_column(block["ids"])
        ids = data.view(self._id_type)
        doc_offsets = byte_offsets // self._id_type.itemsize
        splits = np.array(
            find_optimal_splits(
                *self._possible_cuts(ids, doc_offsets), self._rules.window
            )
        )
        piece_offsets = np.union1d(splits, doc_offsets)
        starts = piece_offsets[:-1]
        doc_idx, sequence_idx = (
            np.searchsorted(bounds, starts, "right") - 1
            for bounds in (doc_offsets, splits)
        )
        return pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "start": starts - doc_offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_idx],
                "sequence_id": first_sequence_id + sequence_idx,
                "offset": starts - splits[sequence_idx],
                "ids": build_binary_column(ids.astype(_ID_TYPE), piece_offsets),
            }
        )

    def _possible_cuts(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        rules = self._rules
        penalty = np.full(len(ids) + 1, -1, np.int32)
        is_sentence_end = self._ends_line[ids[:-1]] | (
            self._ends_sentence[ids[:-1]] & self._opens_with_space[ids[1:]]
        )
        penalty[1:-1][is_sentence_end] = rules.between_sentences_penalty
        penalty[doc_offsets] = 0

        sentence_offsets = np.flatnonzero(penalty >= 0)
        lengths = np.diff(sentence_offsets)
        max_unsplit_length = min(rules.long_sentence, rules.window)
        step = max(1, max_unsplit_length // 8)
        sentence_idx, split_idx = expand_counts(
            np.where(lengths > max_unsplit_length, (lengths - 1) // step, 0)
        )
        penalty[sentence_offsets[sentence_idx] + (split_idx + 1) * step] = (
            rules.within_sentence_penalty
        )
        positions = np.flatnonzero(penalty >= 0)
        return positions.tolist(), penalty[positions].tolist()
