"""Vectorized integer hashing for executor-side code."""

import numpy as np

_ALL_BITS = 2**64 - 1


def splitmix64_hash(keys: np.ndarray | int) -> np.ndarray | int:
    """Hash an unsigned 64-bit key, or an array of keys, with the SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9 & _ALL_BITS
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB & _ALL_BITS
    return keys ^ (keys >> 31)
