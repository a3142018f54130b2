"""Executor-side helpers for limiting batch sizes and converting between Arrow columns and flat NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert per-item element counts to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-item element counts into each element's parent index and position within that parent."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - counts_to_offsets(counts)[parent_idx],
    )


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield half-open ranges of items whose total size is at most ``max_size``. A larger item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a string or binary column holds about ``max_bytes`` per slice. Rows are never split."""
    for batch in batches:
        for start, end in chunk_ranges(
            flatten_binary_column(batch[column])[1], max_bytes
        ):
            yield batch.slice(start, end - start)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batch slices for each group. Input must be sorted by ``key_cols``, with no null keys."""

    def iter_keyed_chunks() -> Iterator[tuple[list[pa.Scalar], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_changes = [
                np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
                for name in key_cols
            ]
            for start, end in pairwise(
                [
                    0,
                    *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist(),
                    len(batch),
                ]
            ):
                yield [batch[name][start] for name in key_cols], batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_keyed_chunks(), itemgetter(0)):
        yield map(itemgetter(1), group)


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each group from `iter_group_chunks` as one batch. The caller must ensure each group fits in memory."""
    for chunks in iter_group_chunks(batches, key_cols):
        yield pa.concat_batches(list(chunks))


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column, which must not contain nulls."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values of any byte width and their offsets. Inverts `flatten_binary_column`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return the flattened words and each word's row index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        word_lists.value_parent_indices().filter(is_nonempty).to_numpy(),
    )
