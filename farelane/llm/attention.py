"""A small causal self-attention language model in NumPy, with manual backpropagation.

A single attention head with a residual connection reads a window of subwords and predicts the next subword's class.
A subword's probability is its class probability times its within-class probability, which `context_counts` refines
(Goodman, "Classes for fast maximum entropy training", 2001). This avoids a softmax over the full vocabulary, making the
model cheap enough to train on every token. With a single head, the key projection can be folded into the query
projection, and the value projection can be applied after the weighted sum, giving an equivalent model at half the cost.

A mid-word subword carries little information on its own, and one head lacks the capacity to also compose words.
Frequent within-word pairs therefore get their own embedding (Roy et al., "N-Grammer", 2022), at the cost of a lookup.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farelane.llm.arrays import counts_to_offsets, expand_counts

# Logits are clipped to this magnitude to prevent overflow in exp.
_MAX_LOGIT = 30
# Pairs below this count have too few examples to learn from.
MIN_PAIR_COUNT = 20
# Approximate number of windows per block, chosen so that activations fit in the CPU cache.
_BLOCK_WINDOWS = 128
_MAX_CACHED_BLOCKS = 4
_BATCHES_PER_READ = 16
_CACHE_LINE_BYTES = 64
_UFUNC_BUFFER_SIZE = 1024


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Windows overlap: each scores its last ``stride`` subwords and uses the rest as context only.

    The ``n_embedded`` most frequent subwords have their own embedding; the others share their class's embedding.
    A subword that completes one of the ``n_pairs`` most frequent within-word pairs uses the pair's embedding.
    """

    window: int = 16
    stride: int = 12
    width: int = 16
    n_classes: int = 32
    n_embedded: int = 1024
    n_pairs: int = 3072

    def __post_init__(self):
        if not 0 < self.stride <= self.window or self.width % 2:
            raise ValueError(
                "stride must be between 1 and the window, and width must be even"
            )


class Vocabulary:
    """Maps subword ids to classes and embedding rows. An extra end-of-text id also marks the start of a text.

    Classes are lexicographic ranges with roughly equal total counts. A class therefore captures how a subword begins
    (for example, with a space), which is what its context predicts best.

    Each frequent subword has its own embedding *row*, while rare subwords share one row per class. The *context* id
    at a position is its subword's row, or a separate pair id if that subword completes a frequent pair.
    """

    def __init__(
        self, subwords: Sequence[bytes], counts: np.ndarray, shape: ModelShape
    ):
        self.end_id = len(subwords)
        self.n_sightings = int(counts.sum())
        # Reserve one pseudo-count per distinct observed subword to cover unseen ones (Witten and Bell, 1991).
        smoothed = counts + max(np.count_nonzero(counts), 1) / len(counts)
        sorted_ids = np.array(
            [self.end_id, *sorted(range(len(subwords)), key=subwords.__getitem__)]
        )
        midpoints = np.cumsum(smoothed[sorted_ids]) - smoothed[sorted_ids] / 2
        self.classes = np.empty(len(counts), np.int64)
        self.classes[sorted_ids] = np.unique(
            midpoints * shape.n_classes // smoothed.sum(), return_inverse=True
        )[1]
        self.n_classes = int(self.classes.max()) + 1

        frequent_ids = np.argsort(-counts, kind="stable")[: shape.n_embedded]
        self.rows = self.classes.copy()
        self.rows[frequent_ids] = self.n_classes + np.arange(len(frequent_ids))
        self.rows[self.end_id] = self.n_classes + len(frequent_ids)
        _, first_id_by_row, rows = np.unique(
            self.rows, return_index=True, return_inverse=True
        )
        self.rows = rows.astype(np.int32)
        self.n_rows = len(first_id_by_row)
        self.shares = smoothed / np.bincount(self.classes, smoothed)[self.classes]
        self.continues_word = np.array(
            [*(not subword[:1].isspace() for subword in subwords), False]
        )
        self._row_continues_word = self.continues_word[first_id_by_row]
        self._most_pairs = shape.n_pairs
        self.learn_pairs(np.zeros(self.n_rows**2))

    def contexts(self, ids: np.ndarray) -> np.ndarray:
        """Return the context id at each position. Sequences run along the last axis."""
        context_ids = self.rows.take(ids)
        context_ids[..., 1:] = self._context_of_pair.take(
            context_ids[..., :-1] * self.n_rows + context_ids[..., 1:]
        )
        return context_ids

    def count_pairs(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count bigrams of embedding rows in the given texts, as input for `learn_pairs`."""
        ids = np.insert(ids, offsets, self.end_id)
        return self.add_up_pairs(ids[:-1], ids[1:], 1)

    def add_up_pairs(
        self, first_ids: np.ndarray, second_ids: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        """Aggregate subword bigram counts by embedding row, in the same format as `count_pairs`."""
        pair_counts = np.zeros(self.n_rows**2, np.int64)
        np.add.at(
            pair_counts,
            self.rows.take(first_ids) * self.n_rows + self.rows.take(second_ids),
            counts,
        )
        return pair_counts

    def learn_pairs(self, pair_counts: np.ndarray) -> None:
        """Select the most frequent within-word pairs and give each its own embedding."""
        in_word_counts = pair_counts * np.tile(self._row_continues_word, self.n_rows)
        top_pairs = np.flatnonzero(in_word_counts >= MIN_PAIR_COUNT)
        top_pairs = top_pairs[
            np.argsort(-in_word_counts[top_pairs], kind="stable")[: self._most_pairs]
        ]
        self._context_of_pair = np.tile(
            np.arange(self.n_rows, dtype=self.rows.dtype), self.n_rows
        )
        self._context_of_pair[top_pairs] = self.n_rows + np.arange(len(top_pairs))
        self.n_contexts = self.n_rows + len(top_pairs)


class ContextWindows:
    """Overlapping windows over a set of texts. Each subword and end-of-text token is a target in exactly one window."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, shape: ModelShape, end_id: int
    ):
        lengths = np.diff(offsets)
        overlap = shape.window - shape.stride
        n_windows = lengths // shape.stride + 1
        starts = counts_to_offsets(overlap + 1 + n_windows * shape.stride)
        padded = np.full(starts[-1] + shape.window + 1, end_id, ids.dtype)
        for dest_start, start, end in zip(
            starts[:-1] + overlap + 1, offsets[:-1], offsets[1:], strict=True
        ):
            padded[dest_start : dest_start + end - start] = ids[start:end]
        self.text, window_idx = expand_counts(n_windows)
        self._starts = starts[self.text] + window_idx * shape.stride
        self._n_targets = lengths[self.text] + 1 - window_idx * shape.stride
        self._spans = sliding_window_view(padded, shape.window + 1)
        self._stride = shape.stride

    def __len__(self) -> int:
        return len(self.text)

    def __getitem__(
        self, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected windows' inputs, flattened targets, and a target mask that is False for padding."""
        spans = self._spans[self._starts[indices]].astype(np.int64)
        mask = np.arange(self._stride) < self._n_targets[indices, None]
        return spans[:, :-1], spans[:, -self._stride :].ravel(), mask.ravel()


class _BlockWorkspace:
    """Runs the forward and backward passes for a fixed number of windows, reusing preallocated buffers.

    Buffers have two views: a 3D view with one matrix per window, and a 2D view of all rows.
    """

    def __init__(
        self, n_windows: int, shape: ModelShape, n_classes: int, dtype: np.dtype
    ):
        window = shape.window
        stride = shape.stride
        width = shape.width

        def alloc_buffer(n_rows: int, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
            buffer = _aligned_zeros((n_windows, n_rows, n_columns), dtype)
            return buffer, buffer.reshape(-1, n_columns)

        self._embedded = alloc_buffer(window, width)[0]
        self._keys = alloc_buffer(width, window)[0]
        self._asking, self._queries, self._mixed, self._state = (
            alloc_buffer(stride, width) for _ in range(4)
        )
        self._attention, self._scored = (
            alloc_buffer(stride, window),
            self._embedded[:, -stride:],
        )
        # The attention gradients reuse the memory of the class scores, which are no longer needed by then.
        scratch = _aligned_zeros(
            (max(n_classes, 2 * window), n_windows * stride), dtype
        )
        self._odds = scratch[:n_classes]
        halves = scratch[: 2 * window].reshape(2, n_windows, stride, window)
        self._d_affinity = (halves[0], halves[0].reshape(-1, window))
        self._weighted = halves[1].reshape(-1, window)
        self._causal = np.tri(stride, window, window - stride, dtype)
        # Multiplying by a vector of ones is several times faster than summing along the last axis.
        self._ones_of_keys = np.ones(window, dtype)
        self._ones_of_targets = np.ones(n_windows * stride, dtype)
        self._targets = np.arange(n_windows * stride)

    def forward(
        self, params: dict[str, np.ndarray], contexts: np.ndarray
    ) -> np.ndarray:
        """Return unnormalized class probabilities, with one column per target."""
        (query_in, query_in_2d), (queries, queries_2d), (attn_out, attn_out_2d) = (
            self._asking,
            self._queries,
            self._mixed,
        )
        (attention, attention_2d), (_, hidden_2d) = self._attention, self._state
        # All context ids are in range; mode="clip" only avoids the output buffering of `take`'s default mode.
        embedded = params["embedding"].take(
            contexts, axis=0, out=self._embedded, mode="clip"
        )
        embedded += params["position"]
        query_in[:] = self._scored

        np.matmul(query_in_2d, params["query"], out=queries_2d)
        # Batched matmul of small matrices is three times as fast when the second operand isn't a transposed view.
        self._keys[:] = embedded.mT
        _exp_in_place(np.matmul(queries, self._keys, out=attention))
        attention *= self._causal
        attention_2d *= np.reciprocal(attention_2d @ self._ones_of_keys)[:, None]
        np.matmul(attention, embedded, out=attn_out)

        np.matmul(attn_out_2d, params["value"], out=hidden_2d)
        hidden_2d += query_in_2d
        logits = np.matmul(params["output_transposed"].T, hidden_2d.T, out=self._odds)
        logits += params["output_bias"]
        return _exp_in_place(logits)

    def backward(
        self, params: dict, classes: np.ndarray, loss_weights: np.ndarray, grads: dict
    ) -> np.ndarray:
        """Accumulate all parameter gradients except the embedding's into ``grads``, and return the input gradient.

        Must be called after `forward`. Gradients overwrite activations that are no longer needed.
        """
        (_, query_in_2d), (queries, _), (attn_out, attn_out_2d) = (
            self._asking,
            self._queries,
            self._mixed,
        )
        (attention, attention_2d), (hidden, hidden_2d) = self._attention, self._state
        (d_attn_scores, d_attn_scores_2d), embedded = self._d_affinity, self._embedded

        d_logits = self._odds
        d_logits *= loss_weights / np.add.reduce(d_logits)
        np.subtract.at(d_logits.ravel(), self.places_of(classes), loss_weights)
        grads["output"] += d_logits @ hidden_2d
        grads["output_bias"] += (d_logits @ self._ones_of_targets)[:, None]
        d_hidden = hidden
        d_hidden_2d = np.matmul(d_logits.T, params["output"], out=hidden_2d)
        grads["value"] += attn_out_2d.T @ d_hidden_2d
        d_attn_out = np.matmul(
            d_hidden_2d, params["value_transposed"], out=attn_out_2d
        ).reshape(attn_out.shape)

        np.matmul(d_attn_out, self._keys, out=d_attn_scores)
        d_values = np.matmul(
            attention.mT, d_attn_out, out=self._keys.reshape(embedded.shape)
        )
        np.multiply(d_attn_scores_2d, attention_2d, out=self._weighted)
        d_attn_scores_2d -= (self._weighted @ self._ones_of_keys)[:, None]
        d_attn_scores_2d *= attention_2d
        d_queries_2d = np.matmul(d_attn_scores, embedded, out=d_attn_out).reshape(
            attn_out_2d.shape
        )
        grads["query"] += query_in_2d.T @ d_queries_2d

        d_hidden_2d += np.matmul(
            d_queries_2d, params["query_transposed"], out=query_in_2d
        )
        d_embedded = np.matmul(d_attn_scores.mT, queries, out=embedded)
        d_embedded += d_values
        self._scored += d_hidden
        grads["position"] += np.add.reduce(d_embedded)
        return d_embedded

    def places_of(self, classes: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in the flattened output of `forward`."""
        return classes * len(classes) + self._targets


class AttentionModel:
    """Attention model with all parameters in one flat ``weights`` vector, so they are updated and averaged together."""

    def __init__(
        self,
        shape: ModelShape,
        vocabulary: Vocabulary,
        weights: np.ndarray | None = None,
        seed: int = 0,
    ):
        self.shape, self.vocabulary = shape, vocabulary
        width = shape.width
        # Each parameter's shape, and the standard deviation used to initialize it.
        self._layout = {
            "embedding": ((vocabulary.n_contexts, width), 0.03),
            "position": ((shape.window, width), 0.3),
            "query": ((width, width), width**-0.5),
            "value": ((width, width), width**-0.5),
            "output": ((vocabulary.n_classes, width), width**-1.0),
            "output_bias": ((vocabulary.n_classes, 1), 0.0),
        }
        if weights is None:
            rng = np.random.default_rng(seed)
            initial_params = [
                rng.normal(0, std, size).ravel() for size, std in self._layout.values()
            ]
            weights = np.concatenate(initial_params).astype(np.float32)
        self.weights = _aligned_zeros(weights.shape, weights.dtype)
        self.weights[:] = weights
        self._causal = np.tri(
            shape.stride, shape.window, shape.window - shape.stride, weights.dtype
        )
        self._cells = np.arange(vocabulary.n_contexts * width // 2).reshape(
            vocabulary.n_contexts, -1
        )
        self._block_of_size: dict[int, _BlockWorkspace] = {}

    def log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray, batch_windows: int = 512
    ) -> np.ndarray:
        """Return the natural log-probability of each text, including its end-of-text token."""
        windows = ContextWindows(ids, offsets, self.shape, self.vocabulary.end_id)
        window_log_probs = np.empty(len(windows))
        for start in range(0, len(windows), batch_windows):
            inputs, targets, mask = windows[start : start + batch_windows]
            target_log_probs = self.log_probabilities_of_targets(inputs, targets) * mask
            window_log_probs[start : start + batch_windows] = target_log_probs.reshape(
                len(inputs), -1
            ).sum(axis=1)
        return np.bincount(windows.text, window_log_probs, len(offsets) - 1)

    def log_probabilities_of_targets(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        contexts = self.vocabulary.contexts(inputs)
        classes = self.vocabulary.classes.take(targets)
        params = self._factors()
        class_probs = np.empty(len(targets), self.weights.dtype)
        with _small_ufunc_buffers():
            for block, window_slice, target_slice in self._blocks(len(inputs)):
                scores = block.forward(params, contexts[window_slice])
                class_probs[target_slice] = scores.take(
                    block.places_of(classes[target_slice])
                ) / np.add.reduce(scores)
        return np.log(class_probs * self.vocabulary.shares.take(targets))

    def train(
        self,
        windows: ContextWindows,
        batches: Iterable[np.ndarray],
        learning_rates: np.ndarray,
    ) -> None:
        """Run one Adam step per batch of window indices, using the corresponding learning rate."""
        moment1, moment2, grad, scratch = (
            _aligned_zeros(self.weights.shape, self.weights.dtype) for _ in range(4)
        )
        for step, (lr, batch) in enumerate(
            zip(learning_rates.tolist(), self._read(windows, batches), strict=True), 1
        ):
            self._write_gradient(grad, *batch)
            _update_moving_average(moment1, grad, 0.1, scratch)
            _update_moving_average(moment2, np.square(grad, out=grad), 0.01, scratch)
            np.sqrt(moment2, out=scratch)
            scratch += 1e-8
            update = np.multiply(
                moment1, lr * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step), out=grad
            )
            update /= scratch
            self.weights -= update

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood over non-padding targets."""
        grad = np.empty_like(self.weights)
        self._write_gradient(
            grad,
            self.vocabulary.contexts(inputs),
            self.vocabulary.classes.take(targets),
            mask,
        )
        return grad

    def _read(
        self, windows: ContextWindows, batches: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the context ids, target classes and target mask of each batch."""
        for chunk in batched(batches, _BATCHES_PER_READ):
            inputs, targets, mask = windows[np.concatenate(chunk)]
            contexts = self.vocabulary.contexts(inputs)
            classes = self.vocabulary.classes.take(targets)
            for start, end in pairwise(
                counts_to_offsets([len(batch) for batch in chunk]).tolist()
            ):
                target_slice = slice(start * self.shape.stride, end * self.shape.stride)
                yield contexts[start:end], classes[target_slice], mask[target_slice]

    def _write_gradient(
        self,
        out: np.ndarray,
        contexts: np.ndarray,
        classes: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        out.fill(0)
        params, grads = self._factors(), self._parts(out)
        loss_weights = mask * out.dtype.type(1 / np.count_nonzero(mask))
        with _small_ufunc_buffers():
            for block, window_slice, target_slice in self._blocks(len(contexts)):
                block.forward(params, contexts[window_slice])
                d_embedded = block.backward(
                    params, classes[target_slice], loss_weights[target_slice], grads
                )
                _scatter_add_rows(
                    grads["embedding"],
                    self._cells.take(contexts[window_slice], axis=0),
                    d_embedded,
                )

    def _blocks(self, n_windows: int) -> Iterator[tuple[_BlockWorkspace, slice, slice]]:
        """Split a batch evenly into one or more blocks, yielding (workspace, window slice, target slice) for each."""
        n_blocks = (
            round(n_windows / _BLOCK_WINDOWS) if n_windows >= 2 * _BLOCK_WINDOWS else 1
        )
        stride = self.shape.stride
        for start, end in pairwise(
            n_windows * i // n_blocks for i in range(n_blocks + 1)
        ):
            yield self._block_for(end - start), slice(start, end), slice(
                start * stride, end * stride
            )

    def _block_for(self, n_windows: int) -> _BlockWorkspace:
        """Get or create the workspace for this block size, using an LRU cache."""
        cache = self._block_of_size
        n_classes = self.vocabulary.n_classes
        cache[n_windows] = cache.pop(n_windows, None) or _BlockWorkspace(
            n_windows, self.shape, n_classes, self.weights.dtype
        )
        if len(cache) > _MAX_CACHED_BLOCKS:
            del cache[next(iter(cache))]
        return cache[n_windows]

    def _factors(self) -> dict[str, np.ndarray]:
        """Return named views of the weights, plus transposed copies laid out for faster matmul."""
        params = self._parts(self.weights)
        return params | {
            f"{name}_transposed": params[name].T.copy()
            for name in ("query", "value", "output")
        }

    def _parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        views, start = {}, 0
        for name, ((n_rows, n_columns), _) in self._layout.items():
            views[name] = vector[start : start + n_rows * n_columns].reshape(
                n_rows, n_columns
            )
            start += n_rows * n_columns
        return views


@contextmanager
def _small_ufunc_buffers() -> Iterator[None]:
    """Shrink the ufunc buffer: NumPy copies rows shorter than it (like a block's class scores) when broadcasting."""
    previous_size = np.setbufsize(_UFUNC_BUFFER_SIZE)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _aligned_zeros(size: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array, so that SIMD loads and stores don't span two cache lines."""
    n_bytes = math.prod(size) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(size)
    )


def _scatter_add_rows(
    table: np.ndarray, cells: np.ndarray, updates: np.ndarray
) -> None:
    """Scatter-add into rows that may repeat. ``cells`` indexes a complex view, so two columns are added at once."""
    complex_view = table.view(np.result_type(table, np.complex64))
    np.add.at(
        complex_view.ravel(), cells.ravel(), updates.view(complex_view.dtype).ravel()
    )


def _update_moving_average(
    average: np.ndarray, values: np.ndarray, alpha: float, scratch: np.ndarray
) -> None:
    np.subtract(values, average, out=scratch)
    scratch *= alpha
    # Keep the moments of unused rows from decaying into denormal numbers, which are slow.
    scratch += 1e-20
    average += scratch
