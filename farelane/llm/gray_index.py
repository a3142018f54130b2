"""A hierarchical index for Hamming distance search over 64-bit fingerprints.

Fingerprints adjacent in Gray code order differ in few bits, so a consecutive run has many bits in common. Each tree
node stores the bits common to its run that its ancestors don't already cover. A search accumulates the Hamming distance
to these patterns as it descends, and prunes a subtree once the distance exceeds the limit (Tang et al., "Efficient
processing of Hamming-distance-based similarity-search queries over MapReduce", 2015).
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_VISITS_PER_BATCH = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """Finds fingerprints that match a query exactly on the ``band`` bits and within a Hamming distance on the rest."""

    def __init__(self, fingerprints: np.ndarray, band: int = 0):
        self._band = np.uint64(band)
        self._order = np.lexsort(
            [gray_rank(fingerprints), gray_rank(fingerprints & self._band)]
        )
        ones = fingerprints[self._order]
        zeros = ~ones
        # Levels are stored bottom-up. Each node has a mask of the common bits its parent lacks, and their values.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ones) > 1:
            starts = np.arange(0, len(ones), _FAN_OUT)
            parent_ones = np.bitwise_and.reduceat(ones, starts)
            parent_zeros = np.bitwise_and.reduceat(zeros, starts)
            mask = (ones | zeros) & ~np.repeat(parent_ones | parent_zeros, _FAN_OUT)[
                : len(ones)
            ]
            self._levels.append((mask, ones & mask))
            ones, zeros = parent_ones, parent_zeros
        self._levels.append((ones | zeros, ones))

    def search(
        self, queries: np.ndarray, max_dist: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and fingerprint indices of all pairs within ``max_dist`` bits, in bounded batches."""
        initial_state = (
            np.arange(len(queries)),
            np.zeros(len(queries), np.int64),
            np.zeros(len(queries), np.uint8),
        )
        yield from self._descend(
            queries, max_dist, len(self._levels) - 1, *initial_state
        )

    def _descend(
        self,
        queries: np.ndarray,
        max_dist: int,
        level: int,
        query_idx: np.ndarray,
        node: np.ndarray,
        dist: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        mask, pattern = self._levels[level]
        diff_bits = (queries[query_idx] & mask.take(node, mode="clip")) ^ pattern.take(
            node, mode="clip"
        )
        dist = dist + np.bitwise_count(diff_bits)
        is_candidate = (
            (node < len(mask)) & (dist <= max_dist) & (diff_bits & self._band == 0)
        )
        query_idx = query_idx[is_candidate]
        node = node[is_candidate]
        dist = dist[is_candidate]
        if level == 0:
            yield query_idx, self._order[node]
            return
        for start in range(0, len(node), _VISITS_PER_BATCH):
            batch = slice(start, start + _VISITS_PER_BATCH)
            children = (node[batch, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            child_state = (
                query_idx[batch].repeat(_FAN_OUT),
                children,
                dist[batch].repeat(_FAN_OUT),
            )
            yield from self._descend(queries, max_dist, level - 1, *child_state)
