"""Connected components by repeated local contraction.

Each sorted block labels its own edges. Labels that share a node form the edges of a much smaller graph, which is
processed recursively. A label is the node with the smallest hash in its local component, and the hash changes at each
level, so the number of labels shrinks by a constant factor even if the sort order provides no locality
(Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018).
A giant component or a high-degree node is simply spread over many blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from farelane.operators.blocks import BLOCK_ROWS, map_blocks
from farelane.operators.keyed import join_group_aggregates
from farelane.sources.scratch import materialize, materialize_with_metrics


def with_components(
    edges: DataFrame, n_edges: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Label each edge between ``u`` and ``v`` with its connected ``component``, identified by a representative node.

    Adjacent edges should have nearby values in the ``place`` column; this only affects performance. ``n_edges`` is the
    row count, or an upper bound on it.
    """
    return _label_components(edges, n_edges, block_rows, level=0)


def _label_components(
    edges: DataFrame, n_edges: int, block_rows: int, level: int
) -> DataFrame:
    hashes = [
        f"xxhash64(u, {level}) as _u_hash",
        f"xxhash64(v, {level}) as _v_hash",
        "xxhash64(*) as _row_hash",
    ]
    hashed = edges.selectExpr("*", *hashes)
    order_by = ["place", "u", "v", "_row_hash"]
    schema = StructType(list(edges.schema)).add("component", edges.schema["u"].dataType)
    labelled = materialize(
        map_blocks(hashed, order_by, _label_block, schema, n_edges, block_rows),
        "labels",
    )
    if n_edges <= block_rows:
        return labelled

    endpoints = labelled.selectExpr("explode(array(u, v)) as node", "component")
    label_range = endpoints.groupBy("node").agg(
        F.min("component").alias("first"), F.max("component").alias("last")
    )
    conflicts = join_group_aggregates(
        endpoints, label_range.filter("first != last"), "node"
    ).filter("component != first")
    # Emit each pair in both directions, so that after sorting by u a block sees all neighbours of its labels.
    pairs = conflicts.selectExpr(
        "stack(2, component, first, first, component) as (u, v)"
    ).distinct()
    pairs, metrics = materialize_with_metrics(pairs, "label-pairs")
    if not metrics["n_rows"]:
        return labelled

    merged = _label_components(
        pairs.withColumn("place", col("u")), metrics["n_rows"], block_rows, level + 1
    )
    label_mapping = merged.selectExpr(
        "u as component", "component as _merged"
    ).distinct()
    return (
        labelled.join(label_mapping, "component", "left")
        .withColumn("component", coalesce("_merged", "component"))
        .select(*schema.names)
    )


def _label_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Label a block's components using vectorized union-find, with the nodes numbered in hash order."""
    endpoints = pa.concat_arrays([block["u"], block["v"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate([block["_u_hash"], block["_v_hash"]])
    hash_order = np.argsort(hashes, kind="stable")
    u, v = np.argsort(hash_order)[codes].reshape(2, -1)

    # Attach each edge's larger root to its smaller root, apply full path compression, and repeat.
    root = np.arange(len(hashes))
    while (root[u] != root[v]).any():
        np.minimum.at(root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v]))
        while (root[root] != root).any():
            root = root[root]
    component = endpoints.dictionary.take(hash_order[root[u]])
    yield block.drop_columns(["_u_hash", "_v_hash", "_row_hash"]).append_column(
        "component", component
    )
