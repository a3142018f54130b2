"""Near-duplicate detection for embeddings, using binary quantization to select candidates for exact cosine checks.

Identical vectors are deduplicated first and materialized with their binary code and correction factor. Each task takes
a tile of one label's vectors, estimates their inner products from the codes, and computes the exact cosine for pairs
whose confidence bound reaches the threshold. It emits only link counts and a spanning forest, never the full pair list.

Large labels are bucketed with random-hyperplane LSH, using enough hash tables that the false negative rate is no higher
than that of the confidence bound. This keeps the cost far below quadratic in the label's size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelane.llm.arrays import build_binary_column, flatten_binary_column
from farelane.llm.binary_codes import BinaryQuantizer
from farelane.llm.linking import SpanningForest, search_tiles, with_component_ids
from farelane.llm.vectors import as_matrix, is_valid_vector
from farelane.operators.keyed import join_group_aggregates
from farelane.sources.scratch import materialize

_STRIPE_ROWS = 256
_MAX_HYPERPLANES = 40


@dataclass(frozen=True)
class CosineDedupConfig:
    """``risk`` bounds the per-link false negative probability at any scale. ``part_rows`` bounds task memory."""

    threshold: float = 0.93
    risk: float = 1e-9
    seed: int = 0
    part_rows: int = 4096

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.risk < 1):
            raise ValueError("threshold and risk must be between 0 and 1")

    def n_tables(self, n_planes: int) -> int:
        """Return the number of LSH tables that limits the miss rate for pairs at the threshold to ``risk / 2``."""
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self.risk / 2) / math.log(miss_prob)) if miss_prob else 1
        )

    def n_planes(self, n_vectors: Column) -> Column:
        """Return the cheapest hyperplane count, assuming that shuffling a row costs ``part_rows / 2`` estimates."""
        cost = [
            (n_vectors / 2**k + self.part_rows / 2) * float(self.n_tables(k))
            for k in range(_MAX_HYPERPLANES + 1)
        ]
        return (array_position(array(*cost), least(*cost)) - 1).cast("int")


def group_similar_embeddings(
    embeddings: DataFrame, rules: CosineDedupConfig = CosineDedupConfig()
) -> DataFrame:
    """Link ``embedding``s with the same ``label`` whose double-precision cosine similarity reaches the threshold.

    For each ``vec_id``, return ``n_links`` (the number of other rows directly linked to it), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether it has that id). There are no false positives.

    Rows with a null id or label are never linked, nor are vectors that are null, empty or zero or contain a null or
    non-finite value. Vectors of different dimensions are not compared. The output has one row per input row, and
    duplicate rows link to each other. Other columns are ignored, and empty input gives empty output.
    """
    df = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_valid_vector("embedding")
    )
    valid = df.filter(is_valid).withColumn("hash", xxhash64("label", "embedding"))
    vector_key = ["hash", "label", "embedding"]
    distinct = valid.groupBy(*vector_key).agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    distinct = distinct.withColumns(
        {"node": monotonically_increasing_id(), "width": size("embedding")}
    )
    nodes = materialize(with_binary_codes(distinct, rules.seed), "codes")

    matches = search_tiles(
        _assign_lsh_buckets(nodes.drop("hash", "first_id"), rules),
        ["label", "width", "table", "bucket"],
        _TileSearch(rules),
        "u long, v long, n_links long",
        rules.part_rows,
    )
    matches = materialize(matches, "found")
    grouped = with_component_ids(nodes, matches.filter("u != v")).join(
        matches.groupBy(col("v").alias("node")).agg(F.sum("n_links").alias("n_links")),
        "node",
        "left",
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    vector_stats = grouped.select(*vector_key, n_links.alias("n_links"), "component_id")
    linked = join_group_aggregates(valid, vector_stats, vector_key)
    invalid = df.filter(~is_valid).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    return (
        linked.select(*invalid.columns)
        .unionByName(invalid)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def with_binary_codes(vectors: DataFrame, seed: int) -> DataFrame:
    """Add the binary ``code`` and correction ``factor``. Each ``embedding`` must be valid and of length ``width``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_quantizer = cache(BinaryQuantizer)
        for width, batch in _split_by_value(batches, "width"):
            codes, factors = get_quantizer(width, seed).encode(
                _to_unit_vectors(batch, width)
            )
            code = build_binary_column(
                codes.ravel(), np.arange(len(batch) + 1) * codes.shape[1]
            )
            yield batch.append_column("code", code).append_column(
                "factor", pa.array(factors)
            )

    return vectors.mapInArrow(
        encode,
        StructType(list(vectors.schema)).add("code", "binary").add("factor", "double"),
    )


def _assign_lsh_buckets(nodes: DataFrame, rules: CosineDedupConfig) -> DataFrame:
    """Emit one row per vector and LSH ``table`` with its ``bucket``. Small labels use one table and no hyperplanes."""

    def bucketize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, width_batch in _split_by_value(batches, "width"):
            for n_planes, batch in _split_by_value([width_batch], "n_planes"):
                unit_vecs = _to_unit_vectors(batch, width)
                for table in range(rules.n_tables(n_planes)):
                    bucket = pa.array(
                        _compute_lsh_buckets(unit_vecs, n_planes, table, rules.seed)
                    )
                    yield batch.append_column(
                        "table", pa.repeat(table, len(batch))
                    ).append_column("bucket", bucket)

    sizes = nodes.groupBy("label", "width").count()
    plane_counts = sizes.select(
        "label", "width", rules.n_planes(col("count")).alias("n_planes")
    )
    joined = join_group_aggregates(nodes, plane_counts, ["label", "width"])
    return joined.mapInArrow(
        bucketize,
        StructType(list(joined.schema)).add("table", "long").add("bucket", "long"),
    )


class _TileSearch:
    """Emit each linked vector ``v`` in a tile with its component root ``u`` and link count, including duplicates."""

    def __init__(self, rules: CosineDedupConfig):
        self._rules = rules
        self._coders: dict[int, BinaryQuantizer] = {}

    def __call__(
        self, tile: pa.RecordBatch, left: slice, right: slice
    ) -> Iterator[pa.RecordBatch]:
        copies = tile["copies"].to_numpy()
        node = tile["node"].to_numpy()
        forest = SpanningForest(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        for src, dst in self._linked_pairs(tile, left, right):
            forest.add(src, dst)
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
        yield pa.record_batch(
            {"u": node[forest.root], "v": node, "n_links": n_links}
        ).filter(n_links > 0)

    def _linked_pairs(
        self, tile: pa.RecordBatch, left: slice, right: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rules = self._rules
        width, n_planes, table = (
            tile[name][0].as_py() for name in ("width", "n_planes", "table")
        )
        if width not in self._coders:
            self._coders[width] = BinaryQuantizer(width, rules.seed)
        quantizer = self._coders[width]
        unit_vecs = _to_unit_vectors(tile, width)
        codes = flatten_binary_column(tile["code"])[0].reshape(len(tile), -1)[right]
        factors = tile["factor"].to_numpy()[right]
        estimators = quantizer.estimators(codes, factors)
        cutoffs = quantizer.lowest_estimate(
            factors, rules.threshold, rules.risk / 2
        ).astype(np.float32)
        get_buckets = cache(
            lambda prev_table: _compute_lsh_buckets(
                unit_vecs, n_planes, prev_table, rules.seed
            )
        )

        for start in range(left.start, left.stop, _STRIPE_ROWS):
            is_candidate = (
                quantizer.rotate(
                    unit_vecs[start : min(start + _STRIPE_ROWS, left.stop)]
                )
                @ estimators
                >= cutoffs
            )
            if left == right:
                is_candidate = np.triu(is_candidate, start + 1)
            src = np.flatnonzero(is_candidate.any(axis=1))
            dst = np.flatnonzero(is_candidate.any(axis=0))
            is_link = is_candidate[np.ix_(src, dst)]
            src, dst = src + start, dst + right.start
            is_link &= unit_vecs[src] @ unit_vecs[dst].T >= rules.threshold
            # Count each link only in the first table where its two vectors share a bucket.
            for prev_table in range(table):
                if not is_link.any():
                    break
                is_link &= (
                    get_buckets(prev_table)[src, None] != get_buckets(prev_table)[dst]
                )
            src_idx, dst_idx = np.nonzero(is_link)
            yield src[src_idx], dst[dst_idx]


def _compute_lsh_buckets(
    unit_vecs: np.ndarray, n_planes: int, table: int, seed: int
) -> np.ndarray:
    normals = np.random.default_rng(
        [seed, unit_vecs.shape[1], table + 1]
    ).standard_normal((unit_vecs.shape[1], n_planes))
    return (unit_vecs @ normals > 0) @ (1 << np.arange(n_planes))


def _to_unit_vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    vectors = as_matrix(batch["embedding"], width)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_by_value(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for value in batch[column].unique():
            yield value.as_py(), batch.filter(pc.equal(batch[column], value))
