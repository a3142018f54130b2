"""Term features for latent semantic analysis: words, character shapes and repetition patterns."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from farelane.functions.hashing import splitmix64_hash
from farelane.llm.arrays import flatten_binary_column, expand_counts

# Byte classes. Unlisted bytes, including lowercase and non-ASCII letters, belong to class 0.
_BYTE_CLASSES = (
    b"",
    b" \t\n\v\f\r",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = np.array(
    [
        max(
            class_id * (byte in members)
            for class_id, members in enumerate(_BYTE_CLASSES)
        )
        for byte in range(256)
    ],
    "u1",
)
_SPACE_CLASS = 1
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_POSITION_WEIGHTS = splitmix64_hash(np.arange(1, 65, dtype=np.uint64))
_N_SHAPES = len(_BYTE_CLASSES) ** 3
_N_WORDS = 1 << 16
_N_STEPS = 24
_WORD_TERM_OFFSET = _N_SHAPES + 3 * _N_STEPS
N_TERMS = _WORD_TERM_OFFSET + _N_WORDS
# Weights are quantized to integers up to this value so that sums over a corpus are exact.
WEIGHT_SCALE = 1000


def compute_term_weights(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct terms, weighted by the square root of their relative frequency per feature group.

    The groups are byte-class trigrams, hashed words, word lengths, and the distances to the previous occurrence of
    each word and each word bigram. A text without words has no weights.
    """
    data, offsets = flatten_binary_column(texts)
    classes = _BYTE_TO_CLASS[data]
    byte_text_index = np.repeat(np.arange(len(texts)), np.diff(offsets))
    is_same_text = byte_text_index[:-2] == byte_text_index[2:]
    shapes = (classes[:-2] * len(_BYTE_CLASSES) + classes[1:-1]) * len(
        _BYTE_CLASSES
    ) + classes[2:]

    in_word = classes != _SPACE_CLASS
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    text_index = byte_text_index[starts]
    weighted_bytes = (
        _LOWERCASE_TABLE[data[in_word]]
        * _POSITION_WEIGHTS[expand_counts(lengths)[1] & 63]
    )
    word_hashes = splitmix64_hash(
        np.add.reduceat(weighted_bytes, np.cumsum(lengths) - lengths)
    )

    feature_groups = (
        (byte_text_index[2:][is_same_text], shapes[is_same_text], _N_SHAPES),
        (text_index, np.minimum(lengths, _N_STEPS) - 1, _N_STEPS),
        (text_index, _repeat_distance_bins(text_index, word_hashes), _N_STEPS),
        (
            text_index,
            _repeat_distance_bins(
                text_index,
                word_hashes
                + splitmix64_hash(np.roll(word_hashes, 1))
                * (np.diff(text_index, prepend=-1) == 0),
            ),
            _N_STEPS,
        ),
    )
    group_weights = []
    for rows, group_terms, n_terms in feature_groups:
        counts = np.bincount(
            rows * n_terms + group_terms, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)
        group_weights.append(
            np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        )
    n_words = np.bincount(text_index, minlength=len(texts))
    style_weights = np.hstack(group_weights) * (n_words > 0)[:, None]
    rows, style_terms = np.nonzero(style_weights)
    flat_word_indices, counts = np.unique(
        text_index * N_TERMS + (word_hashes % _N_WORDS).astype(np.int64),
        return_counts=True,
    )
    flat_indices = np.concatenate(
        [rows * N_TERMS + style_terms, flat_word_indices + _WORD_TERM_OFFSET]
    )
    weights = np.concatenate(
        [
            style_weights[rows, style_terms],
            np.sqrt(counts / n_words[flat_word_indices // N_TERMS]),
        ]
    )
    order = np.argsort(flat_indices, kind="stable")
    (rows, terms), quantized_weights = np.divmod(flat_indices[order], N_TERMS), np.rint(
        weights[order] * WEIGHT_SCALE
    )
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
    return [
        (terms[start:end], quantized_weights[start:end])
        for start, end in pairwise(bounds)
    ]


def _repeat_distance_bins(text_index: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Bin each key by the bit length of the distance to its previous occurrence in the same text, or 0 if none."""
    order = np.argsort(keys, kind="stable")
    previous, current = order[:-1], order[1:]
    is_repeat = (keys[previous] == keys[current]) & (
        text_index[previous] == text_index[current]
    )
    bins = np.zeros(len(keys), np.int64)
    bins[current[is_repeat]] = np.frexp((current - previous)[is_repeat])[1]
    return np.minimum(bins, _N_STEPS - 1)
