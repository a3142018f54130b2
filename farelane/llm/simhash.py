"""Near-duplicate document detection using SimHash and exact search over a Gray-order index.

Fingerprints are deduplicated first, so a text with a billion copies is a single entry. Fingerprints within the
Hamming distance threshold match on at least one band of bits, so each band's entries are bucketed by those bits and
each bucket is indexed and searched independently. Tasks emit only spanning forest edges.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from farelane.llm.arrays import (
    flatten_binary_column,
    split_lowercase_words,
    counts_to_offsets,
    split_batches_by_bytes,
    expand_counts,
)
from farelane.llm.frames import ensure_parallelism, sanitize_text
from farelane.llm.gray_index import GrayIndex
from farelane.llm.linking import SpanningForest, search_tiles, with_component_ids
from farelane.operators.keyed import join_group_aggregates
from farelane.sources.scratch import materialize, materialize_with_metrics

_SHINGLE_SEED = 42
_TEXT_BATCH_BYTES = 1 << 20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_MAX_BLOCKS_PER_BAND = 3


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    bucket_rows: int = 1 << 15,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` (16 hex digits) and the ``component_id`` of its group.

    Words are split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set in more than half
    of the shingles' XXH64 hashes, so ties give 0. Fingerprints within Hamming distance ``max_bits`` are linked, and
    each connected component is identified by its smallest document id. ``bucket_rows`` only affects performance.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null, empty and blank texts
    have fingerprint zero and are linked as usual. Each input row produces one output row, including duplicates. A null
    id is never the component id if the group has a non-null id. Other columns are ignored, and empty input produces
    empty output.
    """
    fingerprint = lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return _assign_components(docs, shingle_words, max_bits, bucket_rows).select(
        "doc_id", fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    bucket_rows: int = 1 << 15,
) -> DataFrame:
    """Keep the document with the smallest id in each `group_by_simhash` group, preserving all columns.

    All texts without words belong to one group. Rows with the same id and text are deduplicated to one.
    """
    grouped = _assign_components(docs, shingle_words, max_bits, bucket_rows)
    representatives = grouped.filter("doc_id <=> component_id").select(
        struct("doc_id", "text_hash").alias("doc")
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    return (
        docs.select(join_key.alias("doc"), struct("*").alias("row"))
        .join(representatives, "doc", "left_semi")
        .withColumn("copy", row_number().over(Window.partitionBy("doc").orderBy("doc")))
        .filter("copy = 1")
        .select("row.*")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the unsigned SimHash of each text."""
    words, word_text_index = split_lowercase_words(texts)
    word_bytes, word_offsets = flatten_binary_column(
        pc.binary_join_element_wise(words, "", " ")
    )
    n_words = np.bincount(word_text_index, minlength=len(texts))
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    text_index, shingle_index = expand_counts(n_shingles)
    first_word = counts_to_offsets(n_words)[text_index] + shingle_index
    starts = word_offsets[first_word]
    ends = word_offsets[first_word + np.minimum(n_words, shingle_words)[text_index]] - 1
    shingles = map(word_bytes.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)),
        "<u8",
        len(text_index),
    )

    # Deriving bit counts from per-byte histograms takes eight passes over the hashes instead of 64.
    bit_counts = [
        np.bincount(text_index * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<u8")
        .ravel()
    )


def build_band_masks(max_bits: int, n_buckets: int) -> list[int]:
    """Build band masks wide enough to fill ``n_buckets``. Fingerprints within ``max_bits`` match on at least one.

    With the bits split into ``max_bits + k`` blocks, at least k blocks match. Each band is a combination of k blocks.
    """
    block_counts = range(1, _MAX_BLOCKS_PER_BAND + 1)
    k = next(
        (k for k in block_counts if 1 << k * (64 // (max_bits + k)) >= n_buckets),
        _MAX_BLOCKS_PER_BAND,
    )
    bounds = [64 * block // (max_bits + k) for block in range(max_bits + k + 1)]
    return [
        sum(blocks)
        for blocks in combinations(
            [(1 << high) - (1 << low) for low, high in pairwise(bounds)], k
        )
    ]


def link_fingerprints(
    nodes: DataFrame, n_nodes: int, max_bits: int, bucket_rows: int
) -> DataFrame:
    """Return edges (``u``, ``v``) that span each near-duplicate component of the distinct fingerprints in ``node``."""
    n_buckets = max(1, math.ceil(n_nodes / bucket_rows))
    masks = np.array(build_band_masks(max_bits, n_buckets), np.uint64)
    entries = nodes.select(
        "node", posexplode(lit(masks.view(np.int64))).alias("band", "mask")
    ).select(
        "node",
        "band",
        pmod(xxhash64(expr("node & mask")), lit(n_buckets)).alias("bucket"),
    )

    def find_edges(
        tile: pa.RecordBatch, left: slice, right: slice
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = tile["node"].to_numpy()
        index = GrayIndex(
            fingerprints.view(np.uint64)[right], masks[tile["band"][0].as_py()]
        )
        forest = SpanningForest(len(fingerprints))
        for query_indices, match_indices in index.search(
            fingerprints.view(np.uint64)[left], max_bits
        ):
            forest.add(query_indices + left.start, match_indices + right.start)
        is_linked = fingerprints[forest.root] != fingerprints
        yield pa.record_batch(
            {"u": fingerprints[forest.root][is_linked], "v": fingerprints[is_linked]}
        )

    return search_tiles(
        entries,
        ["band", "bucket"],
        find_edges,
        "u long, v long",
        part_rows=2 * bucket_rows,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_bits: int, bucket_rows: int
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
            fingerprints = compute_fingerprints(batch["text"], shingle_words).view(
                np.int64
            )
            yield batch.drop_columns(["text"]).append_column(
                "node", pa.array(fingerprints)
            )

    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), sanitize_text()
    )
    simhashes = materialize(
        ensure_parallelism(texts).mapInArrow(
            fingerprint_batches, "doc_id long, text_hash long, node long"
        ),
        "simhashes",
    )
    nodes, metrics = materialize_with_metrics(
        simhashes.groupBy("node").agg(F.min("doc_id").alias("first_id")), "nodes"
    )
    edges = link_fingerprints(nodes, metrics["n_rows"], max_bits, bucket_rows)
    return join_group_aggregates(
        simhashes, with_component_ids(nodes, edges).drop("first_id"), "node"
    )
