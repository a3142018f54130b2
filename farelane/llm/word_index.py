"""A hash index for looking up successive batches of words in a task's vocabulary."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm.arrays import flatten_binary_column

_PREFIX_BYTES = 16
_PREFIX_MASKS = (255 * np.tri(_PREFIX_BYTES + 1, _PREFIX_BYTES, -1, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SLOT_BITS = 22
_WORDS_PER_BATCH = 1 << 14


class WordIndex:
    """An index of distinct ``words`` in insertion order. The caller is responsible for bounding its size.

    Arrow's ``index_in`` would rehash the vocabulary for each batch. Here a short word is assigned a hash slot once and
    matched by its bytes. Only long words, and those that collide with an earlier word, fall back to Arrow.
    """

    def __init__(self, words: pa.Array):
        self.words = words[:0]
        self._without_slot = np.empty(0, np.int64)
        # An empty slot holds -1, which points to a sentinel prefix at the end of _heads.
        self._in_slot = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._heads = np.zeros((1, 2), np.uint64)
        self.add(words)

    def add(self, words: pa.Array) -> None:
        """Append ``words``, which must be distinct and not yet indexed."""
        prefixes = np.concatenate(
            [self._heads[:0], *(prefixes for _, prefixes in _heads(words))]
        )
        slots = _hash_slots(prefixes)
        indices = len(self.words) + np.arange(len(words))
        is_short = pc.binary_length(words).to_numpy() < _PREFIX_BYTES
        reversed_candidates = np.flatnonzero(
            is_short & (self._in_slot.take(slots) < 0)
        )[::-1]
        self._in_slot[slots[reversed_candidates]] = indices[reversed_candidates]
        self._without_slot = np.append(
            self._without_slot, indices[self._in_slot.take(slots) != indices]
        )
        self._heads = np.concatenate([self._heads[:-1], prefixes, self._heads[-1:]])
        self.words = pa.concat_arrays([self.words, words])

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each word, or -1 if it is not found."""
        indices = np.empty(len(words), np.int64)
        for batch_slice, prefixes in _heads(words):
            matches = self._in_slot.take(_hash_slots(prefixes))
            is_mismatch = (self._heads.take(matches, axis=0) != prefixes).view(
                np.uint16
            )[:, 0]
            indices[batch_slice] = np.where(is_mismatch, -1, matches)
        misses = np.flatnonzero(indices < 0)
        matches = pc.index_in(
            words.take(misses), self.words.take(self._without_slot)
        ).fill_null(-1)
        indices[misses] = np.append(self._without_slot, -1).take(matches.to_numpy())
        return indices


def _heads(words: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield, in batches, each word's prefix and length packed into two uint64s. These fully encode a short word."""
    data, offsets = flatten_binary_column(words)
    windows = np.ndarray(
        len(data) + 1,
        f"V{_PREFIX_BYTES}",
        np.append(data, np.zeros(_PREFIX_BYTES, np.uint8)),
        strides=1,
    )
    for batch_start in range(0, len(words), _WORDS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _WORDS_PER_BATCH)
        starts = offsets[:-1][batch_slice]
        lengths = np.minimum(offsets[1:][batch_slice] - starts, _PREFIX_BYTES)
        prefixes = windows[starts].view(np.uint64).reshape(-1, 2) & _PREFIX_MASKS.take(
            lengths, axis=0
        )
        prefixes.view(np.uint8)[:, -1] = lengths
        yield batch_slice, prefixes


def _hash_slots(prefixes: np.ndarray) -> np.ndarray:
    return (
        (prefixes[:, 0] * _HASH_MULTIPLIERS[0] + prefixes[:, 1] * _HASH_MULTIPLIERS[1])
        >> (64 - _SLOT_BITS)
    ).view(np.int64)
