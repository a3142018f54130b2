"""A k-nearest-neighbour quality classifier in a latent semantic space.

The space is fitted on all documents: its axes are the leading singular vectors of their sparse tf-idf matrix, computed
by randomized SVD with one pass over the corpus per matrix product (Halko, Martinsson and Tropp, "Finding structure with
randomness", 2011). A bounded sample of labelled documents is embedded and broadcast. Every document is then compared
with the entire sample by brute force, one block at a time, and its nearest neighbours cast similarity-weighted votes.
No text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from farelane.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    iter_group_chunks,
    split_batches_by_bytes,
)
from farelane.llm.frames import (
    bounded_sample,
    share,
    repartition_and_sort,
    ensure_parallelism,
    sum_vectors,
    sanitize_text,
)
from farelane.llm.text_terms import N_TERMS, compute_term_weights
from farelane.llm.vectors import as_matrix
from farelane.sources.scratch import materialize, scratch_scope

_TEXT_BATCH_BYTES = 1 << 19
_BLOCK_ROWS = 256
_SIMILARITY_TOLERANCE = 1e-12
_SVD_OVERSAMPLES = 8
_POWER_ITERATIONS = 2
_TERMS_PER_BLOCK = 64
# Bases and coordinates are quantized to integer multiples of these units, making sums order-independent.
_BASIS_UNIT, _COORDINATE_UNIT = 2.0**-18, 2.0**-4


@dataclass(frozen=True)
class ClassifierConfig:
    """``most_examples`` caps the labelled sample and, together with ``n_axes``, bounds the broadcast size."""

    n_axes: int = 48
    n_neighbours: int = 9
    most_examples: int = 8192
    threshold: float = 0.7


class QualityClassifier:
    """Classifier trained on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    A score depends only on the text, which is never truncated. It ranges from 0 to 1 and is the fraction of neighbours
    labelled 1, weighted by cosine similarity. All examples tied with the k-th neighbour are included.

    Null, empty or blank text scores 0. Any other text scores 1 if it has no similar example, such as when there are no
    labels, so that nothing is rejected without evidence. Labels that are null, have a null id or match no document are
    ignored, and multiple labels for one document are averaged.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        rules: ClassifierConfig = ClassifierConfig(),
    ):
        self._threshold = rules.threshold
        docs = docs.select("doc_id", "text")
        axes = _fit_latent_axes(docs, rules.n_axes)
        self._voters = share(
            docs.sparkSession,
            VotingModel(
                axes, *_sample_examples(docs, labels, axes, rules), rules.n_neighbours
            ),
        )

    def score(self, text_col: str = "text") -> Column:
        """Return the quality score expression for a text column."""
        model = self._voters

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text", _TEXT_BATCH_BYTES
            )
            return pa.array(
                np.concatenate(
                    [[], *(model.value.vote(batch["text"]) for batch in batches)]
                )
            )

        return score_texts(sanitize_text(text_col))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and the ``predicted`` label for every row, including duplicates and null ids."""
        scored = ensure_parallelism(docs.select("doc_id", "text")).select(
            "doc_id", self.score().alias("score")
        )
        return scored.withColumn(
            "predicted", (col("score") >= self._threshold).cast("int")
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to rows scoring at or above the threshold, preserving all columns."""
        return ensure_parallelism(docs).filter(self.score() >= self._threshold)


@dataclass(frozen=True)
class VotingModel:
    """The labelled examples as unit vectors, and the axes that project term weights into the same space."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def vote(self, texts: pa.Array) -> np.ndarray:
        vectors = embed_texts(texts, self.axes)
        scores = vectors.any(axis=1).astype(np.float64)
        k = min(self.n_neighbours, len(self.labels))
        for start in range(0, len(vectors) if k else 0, _BLOCK_ROWS):
            cosines = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(cosines, -k, axis=1)[:, -k] - _SIMILARITY_TOLERANCE,
                _SIMILARITY_TOLERANCE,
            )
            text_idx, neighbour_idx = np.nonzero(cosines >= cutoff[:, None])
            weights = cosines[text_idx, neighbour_idx]
            total_weight = np.bincount(text_idx, weights, len(cosines))
            positive_weight = np.bincount(
                text_idx, weights * self.labels[neighbour_idx], len(cosines)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores


def embed_texts(texts: pa.Array, axes: np.ndarray) -> np.ndarray:
    """Project each text onto ``axes`` and normalize to unit length. Text with no words yields a zero vector."""
    vectors = np.array(
        [weights @ axes[terms] for terms, weights in compute_term_weights(texts)]
    ).reshape(-1, axes.shape[1])
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _fit_latent_axes(docs: DataFrame, n_axes: int) -> np.ndarray:
    """Compute the leading singular vectors of the full corpus's tf-idf matrix, scaled by the idf."""
    texts = ensure_parallelism(docs.select(sanitize_text()))

    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
            term_ids = np.concatenate(
                [terms for terms, _ in compute_term_weights(batch["text"])]
            )
            yield np.append(len(batch), np.bincount(term_ids, minlength=N_TERMS))

    n_docs, doc_freq = np.split(sum_vectors(texts, count_doc_freq, 1 + N_TERMS), [1])
    idf = 1 + np.log((1 + n_docs) / (1 + doc_freq))[:, None]
    basis = np.random.default_rng(0).normal(
        0, N_TERMS**-0.5, (N_TERMS, n_axes + _SVD_OVERSAMPLES)
    )
    for _ in range(_POWER_ITERATIONS if doc_freq.any() else 0):
        basis = _left_singular_vectors(idf * _gram_product(texts, idf * basis))
    return (idf * basis[:, :n_axes]).astype(np.float32)


def _left_singular_vectors(tall_matrix: np.ndarray) -> np.ndarray:
    """Return the left singular vectors by descending singular value, dropping those that are only rounding noise."""
    eigenvalues, eigenvectors = np.linalg.eigh(tall_matrix.T @ tall_matrix)
    significant_idx = np.flatnonzero(eigenvalues > 1e-14 * eigenvalues[-1])[::-1]
    return tall_matrix @ (
        eigenvectors[:, significant_idx] / np.sqrt(eigenvalues[significant_idx])
    )


def _gram_product(texts: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``W.T @ W @ basis`` up to a scale factor, where W is the document-term weight matrix."""
    spark, n_dims = texts.sparkSession, basis.shape[1]
    basis_bc = spark.sparkContext.broadcast(
        np.rint(basis / _BASIS_UNIT).astype(np.float32)
    )

    def to_record_batch(start: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "first": [start],
                "sums": build_binary_column(sums.ravel(), np.array([0, sums.size])),
            }
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_TERMS, n_dims), np.int64)
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
            for terms, weights in compute_term_weights(batch["text"]):
                coordinates = np.rint(
                    weights @ basis_bc.value[terms] * (_BASIS_UNIT / _COORDINATE_UNIT)
                )
                total[terms] += np.outer(
                    weights.astype(np.int64), coordinates.astype(np.int64)
                )
        for start in range(0, N_TERMS, _TERMS_PER_BLOCK):
            if (block := total[start : start + _TERMS_PER_BLOCK]).any():
                yield to_record_batch(start, block)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in iter_group_chunks(batches, ["first"]):
            total = 0
            for chunk in chunks:
                total += (
                    flatten_binary_column(chunk["sums"])[0]
                    .view(np.int64)
                    .reshape(len(chunk), -1)
                    .sum(axis=0)
                )
            yield to_record_batch(chunk["first"][0].as_py(), total)

    # Each task's partial sums are as large as the basis regardless of input size, so coalesce to one task per core.
    schema = "first long, sums binary"
    partial_sums = texts.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        compute_partial_sums, schema
    )
    blocks = (
        repartition_and_sort(partial_sums, ["first"])
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    basis_bc.destroy()
    product = np.zeros(basis.shape)
    for start, sums in zip(blocks["first"].to_pylist(), blocks["sums"], strict=True):
        product[start : start + _TERMS_PER_BLOCK] = np.frombuffer(
            sums.as_py(), np.int64
        ).reshape(-1, n_dims)
    return product


def _sample_examples(
    docs: DataFrame, labels: DataFrame, axes: np.ndarray, rules: ClassifierConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``most_examples`` labelled documents and return their vectors and labels."""

    @arrow_udf("array<double>")
    def embed(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _TEXT_BATCH_BYTES
        )
        components = np.concatenate(
            [[], *(embed_texts(batch["text"], axes).ravel() for batch in batches)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * axes.shape[1], components
        )

    avg_labels = (
        labels.select("doc_id", "quality")
        .filter("quality in (0, 1)")
        .groupBy("doc_id")
        .avg("quality")
    )
    with scratch_scope():
        avg_labels = materialize(
            avg_labels.toDF("doc_id", "label").join(
                docs.select("doc_id"), "doc_id", "left_semi"
            ),
            "labels",
        )
        sampled_labels = broadcast(
            bounded_sample(avg_labels, "doc_id", rules.most_examples)
        )
        embedded = docs.join(sampled_labels, "doc_id").select(
            "doc_id", "label", embed(sanitize_text()).alias("vector")
        )
        examples = (
            embedded.groupBy("doc_id", "label")
            .agg(F.max("vector").alias("vector"))
            .toArrow()
            .sort_by("doc_id")
        )
    return (
        as_matrix(examples["vector"].combine_chunks(), axes.shape[1]),
        examples["label"].to_numpy(),
    )
