"""Successor path traversal within one block of rows, using pointer doubling on arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Merging paths duplicate their shared rows, so a block's paths can be far larger in total than the block itself.
_MEMBERS_PER_BATCH = 200_000


class Paths(NamedTuple):
    """A flattened batch of paths: path ``i`` consists of the rows ``members[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    members: np.ndarray
    # Number of steps from the head of the path to each member.
    depth: np.ndarray

    @property
    def heads(self) -> np.ndarray:
        return self.members[self.bounds[:-1]]

    @property
    def tails(self) -> np.ndarray:
        return self.members[self.bounds[1:] - 1]


class BlockPaths:
    """A graph in which row ``i`` points to row ``successor[i]``. The row count is the sentinel for "no successor"."""

    def __init__(self, successor: np.ndarray):
        sentinel = len(successor)
        # _jumps[k][i] is the row 2^k steps after row i. The sentinel row points to itself.
        self._jumps = [np.append(successor, sentinel).astype(np.int32)]
        for _ in range(sentinel.bit_length()):
            self._jumps.append(self._jumps[-1][self._jumps[-1]])

        # After more steps than there are rows, every path has either terminated or entered its cycle.
        last_jump = self._jumps[-1]
        cycle_ids = np.full(sentinel + 1, sentinel)
        cycle_ids[last_jump] = last_jump
        steps_to_cycle = np.append(cycle_ids[:-1] == sentinel, False).astype(np.int64)
        for jump in self._jumps[:-1]:
            cycle_ids = np.minimum(cycle_ids, cycle_ids[jump])
            steps_to_cycle = steps_to_cycle + steps_to_cycle[jump]

        self.n_predecessors: np.ndarray = np.bincount(successor, minlength=sentinel)[
            :sentinel
        ]
        self.on_cycles: np.ndarray = np.flatnonzero(steps_to_cycle[:-1] == 0)
        # For each row in on_cycles, the lowest row index in its cycle.
        self.cycle_heads: np.ndarray = cycle_ids[self.on_cycles]
        self._path_size = (
            steps_to_cycle
            + np.bincount(self.cycle_heads, minlength=sentinel + 1)[
                cycle_ids[last_jump]
            ]
        )

    def follow(self, heads: np.ndarray) -> Iterator[Paths]:
        """Yield the path from each head, in batches. A path ends at a row with no successor or before a row repeats."""
        split_indices = (
            np.flatnonzero(
                np.diff(self._path_size[heads].cumsum() // _MEMBERS_PER_BATCH)
            )
            + 1
        )
        for batch in filter(len, np.split(heads, split_indices)):
            sizes = self._path_size[batch]
            bounds = np.append(0, sizes.cumsum())
            members = batch.repeat(sizes)
            depth = np.arange(bounds[-1]) - bounds[:-1].repeat(sizes)
            for bit in range(int(sizes.max()).bit_length()):
                to_advance = np.flatnonzero(depth & (1 << bit))
                members[to_advance] = self._jumps[bit][members[to_advance]]
            yield Paths(bounds, members, depth)
