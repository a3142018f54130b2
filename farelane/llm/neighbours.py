"""Approximate nearest neighbours by Euclidean distance, using a forest of random-projection trees.

The forest is built on a bounded sample and broadcast. Rows are hash-partitioned into shards, so each is shuffled once
and duplicate vectors don't cause skew. Each shard indexes its rows by their leaf in each tree. Every query is
replicated to all shards along with the leaves selected by the forest's priority queue. The rows in those leaves are
ranked by exact distance, and each shard emits only its top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from farelane.llm.arrays import iter_group_chunks, counts_to_offsets, chunk_ranges
from farelane.llm.frames import bounded_sample, share
from farelane.llm.projection_forest import ProjectionForest
from farelane.llm.vectors import as_matrix, is_valid_vector

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_ELEMENTS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ForestConfig:
    """The forest is built on at most ``sample_rows`` rows, with at least ``leaf_rows`` of them per leaf.

    Searches probe as many leaves as were needed to reach ``recall`` on that sample. The full table is denser, so its
    neighbours are closer and no harder to find. A shard holds about ``shard_bytes`` of vectors, which only affects
    performance.
    """

    n_trees: int = 8
    sample_rows: int = 1 << 14
    leaf_rows: int = 64
    recall: float = 0.98
    shard_bytes: int = 64 << 20
    seed: int = 0


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    rules: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each query's ``k`` nearest matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The search is approximate, but the score is the exact Euclidean
    distance in double precision, with ties broken by the smaller id. Rows with the query's own id are excluded. If
    there are fewer than k candidates, all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or non-finite
    component. Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping the minimum distance.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = embeddings.sparkSession
    rows, queries = (
        df.select(col("vec_id").cast("long"), "embedding").filter(
            isnotnull("vec_id") & is_valid_vector("embedding")
        )
        for df in (embeddings, queries)
    )
    sample = (
        bounded_sample(rows, "vec_id", rules.sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    rows, queries = rows.withColumn("is_query", lit(False)), queries.withColumn(
        "is_query", lit(True)
    )
    n_rows, n_dims = (
        rows.unionByName(queries)
        .agg(count_if(~col("is_query")), F.max(size("embedding")))
        .first()
    )
    sample = np.unique(as_matrix(sample, n_dims), axis=0)
    forest = ProjectionForest(sample, rules.n_trees, rules.leaf_rows, rules.seed)
    n_leaves = forest.leaves_needed(sample, k, rules.recall)
    forest_bc = share(spark, forest)

    @arrow_udf("array<int>")
    def select_leaves(vectors: pa.Array) -> pa.Array:
        leaves = [
            forest_bc.value.leaves_to_search(query, n_leaves, k)
            for query in as_matrix(vectors, n_dims)
        ]
        return pa.array(leaves, pa.list_(pa.int32()))

    n_shards = max(
        math.ceil(8 * n_dims * n_rows / rules.shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sharded_rows = rows.withColumn(
        "shard", pmod(xxhash64("vec_id", "embedding"), lit(n_shards)).cast("int")
    )
    all_shards = explode(sequence(lit(0), lit(n_shards - 1)))
    replicated_queries = queries.withColumn(
        "leaves", select_leaves("embedding")
    ).withColumn("shard", all_shards)
    matches = (
        sharded_rows.unionByName(replicated_queries, allowMissingColumns=True)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", "is_query", "vec_id")
        .mapInArrow(
            lambda batches: _search_shards(batches, forest_bc.value, k), _MATCHES_SCHEMA
        )
    )

    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    deduped = matches.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _ShardIndex:
    """One shard's rows, sorted by id and indexed by their leaf in each tree."""

    def __init__(self, rows: pa.RecordBatch, forest: ProjectionForest):
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = as_matrix(rows["embedding"], forest.width)
        self._rows_in = _group_by_leaf(
            forest.leaves_of(self._vectors).ravel(),
            np.arange(len(rows)).repeat(forest.n_trees),
        )

    def search(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's k nearest ids within its ``leaves``, processing queries in bounded chunks."""
        n_probes = queries["leaves"].value_lengths().to_numpy()
        for start, end in chunk_ranges(
            counts_to_offsets(n_probes), _ELEMENTS_PER_BATCH // k
        ):
            if matches := list(self._best_of_leaves(queries[start:end], k)):
                yield _select_top_k(
                    *(
                        column.to_numpy()
                        for column in pa.concat_batches(matches).columns
                    ),
                    k,
                )

    def _best_of_leaves(
        self, queries: pa.RecordBatch, k: int
    ) -> Iterator[pa.RecordBatch]:
        query_ids = queries["vec_id"].to_numpy()
        points = as_matrix(queries["embedding"], self._vectors.shape[1])
        query_indices = np.arange(len(queries)).repeat(
            queries["leaves"].value_lengths().to_numpy()
        )
        queries_by_leaf = _group_by_leaf(
            queries["leaves"].flatten().to_numpy(), query_indices
        )
        bounds = np.full(len(queries), np.inf)
        for leaf in queries_by_leaf.keys() & self._rows_in.keys():
            ids = self._ids[self._rows_in[leaf]]
            vectors = self._vectors[self._rows_in[leaf]]
            chunk_size = max(1, _ELEMENTS_PER_BATCH // len(ids))
            for start in range(0, len(queries_by_leaf[leaf]), chunk_size):
                chunk = queries_by_leaf[leaf][start : start + chunk_size]
                query_idx, row_idx, bounds[chunk] = _find_candidate_pairs(
                    query_ids[chunk], points[chunk], ids, vectors, k, bounds[chunk]
                )
                if len(query_idx):
                    score = _compute_distances(
                        points[chunk], vectors, query_idx, row_idx
                    )
                    yield _select_top_k(
                        query_ids[chunk][query_idx], ids[row_idx], score, k
                    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], forest: ProjectionForest, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer and index each shard's rows, which arrive first, then stream any number of queries against the index."""
    for chunks in iter_group_chunks(batches, ["shard"]):
        buffered, index = [], None
        for chunk in chunks:
            if n_rows := chunk["is_query"].false_count:
                buffered.append(chunk[:n_rows])
            if buffered and n_rows < len(chunk):
                index = index or _ShardIndex(pa.concat_batches(buffered), forest)
                yield from index.search(chunk[n_rows:], k)


def _group_by_leaf(leaves: np.ndarray, members: np.ndarray) -> dict[int, np.ndarray]:
    """Map each non-empty leaf to its members, preserving input order."""
    order = np.argsort(leaves, kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return dict(
        zip(unique_leaves.tolist(), np.split(members[order], starts[1:]), strict=True)
    )


def _find_candidate_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query and row indices of top-k candidates, using a matrix product with a rounding tolerance.

    ``bounds`` holds the squared distance within which each query is known to have k ids. It is also returned,
    tightened using these rows. ``ids`` must be sorted.
    """
    query_sq_norms = np.einsum("ij,ij->i", queries, queries)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    approx_scores = sq_norms - 2 * queries @ vectors.T
    is_other = query_ids[:, None] != ids
    approx_scores[~is_other] = np.inf
    tolerance = (
        4
        * (vectors.shape[1] + 2)
        * np.finfo(float).eps
        * (query_sq_norms + sq_norms.max())
    )
    if (kth := k - 1 + np.count_nonzero(ids[1:] == ids[:-1])) < len(ids):
        bounds = np.fmin(
            bounds,
            np.partition(approx_scores, kth, axis=1)[:, kth]
            + query_sq_norms
            + tolerance,
        )
    return (
        *np.nonzero(
            is_other & ~(approx_scores > (bounds - query_sq_norms + tolerance)[:, None])
        ),
        bounds,
    )


def _compute_distances(
    queries: np.ndarray, vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(query_idx))
    chunk_size = max(1, _ELEMENTS_PER_BATCH // vectors.shape[1])
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = np.linalg.norm(
            queries[query_idx[chunk]] - vectors[row_idx[chunk]], axis=1
        )
    return distances


def _select_top_k(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> pa.RecordBatch:
    """Select each query's k nearest ids, deduplicating pairs by keeping the minimum distance."""
    order = np.lexsort([score, vec_id, query_id])
    deduped = order[
        np.append(True, (np.diff(query_id[order]) != 0) | (np.diff(vec_id[order]) != 0))
    ]
    deduped = deduped[np.lexsort([score[deduped], query_id[deduped]])]
    top_k = deduped[
        np.arange(len(deduped)) - np.searchsorted(query_id[deduped], query_id[deduped])
        < k
    ]
    return pa.record_batch(
        {"query_id": query_id[top_k], "vec_id": vec_id[top_k], "score": score[top_k]}
    )
