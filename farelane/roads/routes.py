"""Compute the shortest permitted route from every node to a highway.

Edges are spatially partitioned into blocks and are not shuffled between iterations. In each iteration, every block
with route updates propagates them backwards along its edges, and Spark keeps the best route for each boundary node (a
node shared by several blocks). The number of iterations therefore depends on how many block boundaries a route
crosses, and each iteration shuffles only the boundary routes. Once these converge, a final pass over the blocks
computes the routes of all remaining nodes.
"""

import heapq
import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from farelane.functions.lines import z_order_cell
from farelane.operators.blocks import BLOCK_ROWS
from farelane.roads.edges import directed_edges, edge_key, split_edge_key
from farelane.sources.scratch import materialize, materialize_with_metrics

HIGHWAY_CLASS = "1"

# Routes are ranked by length in integer millionths of a foot, then edge count, then destination node. Integer sums
# are exact, so a node's route always continues along the next node's route and never cycles on zero-length edges.
_RANK_COLUMNS = ("cost", "n_edges", "highway_node_id")
_COST_SQL = "bigint(rint(least(length_ft, 1e9) * 1e6))"
_ROUTES_SCHEMA = "node string, cost long, n_edges long, highway_node_id string, distance_ft double, next string, block int"


def routes_to_highways(links: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each ``node_id`` in the standardized links with its ``distance_ft`` to the nearest highway node.

    ``highway_node_id`` is the nearest node with an outgoing highway edge, and ``next_link_id`` and ``next_dir_code``
    identify the route's first edge. All four are null if no highway is reachable. No turn restrictions are applied.
    """
    edges = directed_edges(links, ["func_class"]).select(
        edge_key().alias("edge"),
        "from_node",
        "to_node",
        "func_class",
        "length_ft",
        z_order_cell(col("end_lon"), col("end_lat")).alias("place"),
    )
    edges, metrics = materialize_with_metrics(edges, "edges")
    n_blocks = max(1, math.ceil(metrics["n_rows"] / block_rows))
    partitioned = edges.drop("func_class").repartitionByRange(n_blocks, "place", "edge")
    partitioned = materialize(
        partitioned.withColumn("block", spark_partition_id()).drop("place"),
        "edge-blocks",
    )
    node_blocks = partitioned.selectExpr(
        "explode(array(from_node, to_node)) as node", "block"
    ).distinct()
    nodes = materialize(
        node_blocks.groupBy("node").agg(collect_list("block").alias("listeners")),
        "nodes",
    )

    seed_exprs = (
        "from_node as node",
        "0L cost",
        "0L n_edges",
        "from_node highway_node_id",
        "0D distance_ft",
    )
    seeds = (
        edges.filter(col("func_class") == HIGHWAY_CLASS).select("from_node").distinct()
    )
    seeds = seeds.selectExpr(*seed_exprs, "string(null) as next", "-1 as block")
    seeds = materialize(_fan_out_to_blocks(seeds, nodes), "highways")
    with _persist_by_block(partitioned, n_blocks) as blocks:
        known_routes = seeds.unionByName(
            _compute_boundary_routes(blocks, n_blocks, nodes, seeds)
        )
        candidates = _compute_candidate_routes(
            blocks, n_blocks, known_routes, only_listed=False
        )
        routes = materialize(
            _select_best_routes(known_routes.drop("listener"), candidates).drop(
                "cost", "n_edges"
            ),
            "routes",
        )

    node_routes = nodes.join(routes, "node", "left").withColumnRenamed(
        "node", "node_id"
    )
    return node_routes.select(
        "node_id", "distance_ft", "highway_node_id", *split_edge_key("next", "next_")
    )


@contextmanager
def _persist_by_block(edges: DataFrame, n_blocks: int) -> Iterator[DataFrame]:
    """Persist each block in its own partition, so that grouping by block needs no further shuffle or sort."""
    blocks = (
        edges.repartitionById(n_blocks, "block")
        .sortWithinPartitions("block")
        .withColumn("cost", expr(_COST_SQL))
    )
    try:
        blocks.persist(StorageLevel.DISK_ONLY).count()
        yield blocks
    finally:
        blocks.unpersist()


def _compute_boundary_routes(
    blocks: DataFrame, n_blocks: int, nodes: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Compute the best route for each boundary node, with one row per block (``listener``) that contains the node."""
    boundary_nodes, metrics = materialize_with_metrics(
        nodes.filter("size(listeners) > 1"), "borders"
    )
    if not metrics["n_rows"]:
        return seeds.limit(0)
    requests = boundary_nodes.select("node", explode("listeners").alias("listener"))
    routes = seeds.drop("listener").join(boundary_nodes, "node", "left_semi")
    updates = seeds
    while True:
        updates, metrics = materialize_with_metrics(
            updates, "route-news", listeners=collect_set("listener")
        )
        if not metrics["n_rows"]:
            return _fan_out_to_blocks(routes, boundary_nodes)
        messages = updates.unionByName(
            requests.filter(col("listener").isin(metrics["listeners"])),
            allowMissingColumns=True,
        )
        candidates = _compute_candidate_routes(
            blocks.filter(col("block").isin(metrics["listeners"])),
            n_blocks,
            messages,
            only_listed=True,
        )
        routes = materialize(_select_best_routes(routes, candidates), "border-routes")
        updates = _fan_out_to_blocks(routes.filter("is_new"), boundary_nodes).filter(
            "listener != block"
        )


def _fan_out_to_blocks(routes: DataFrame, nodes: DataFrame) -> DataFrame:
    return (
        routes.join(nodes, "node")
        .withColumn("listener", explode("listeners"))
        .drop("listeners", "is_new")
    )


def _compute_candidate_routes(
    blocks: DataFrame, n_blocks: int, updates: DataFrame, only_listed: bool
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(
        updates.repartitionById(n_blocks, "listener").groupBy("listener")
    )
    return cogrouped.applyInArrow(
        lambda edges, block_updates: _extend_routes(edges, block_updates, only_listed),
        _ROUTES_SCHEMA,
    )


def _select_best_routes(routes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select the best route per node, setting ``is_new`` when a candidate improves on the existing route."""
    other_columns = [
        name for name in candidates.columns if name not in ("node", *_RANK_COLUMNS)
    ]
    combined = routes.withColumn("is_new", lit(False)).unionByName(
        candidates.withColumn("is_new", lit(True))
    )
    return (
        combined.groupBy("node")
        .agg(F.min(struct(*_RANK_COLUMNS, "is_new", *other_columns)).alias("best"))
        .select("node", "best.*")
    )


def _extend_routes(edges: pa.Table, updates: pa.Table, only_listed: bool) -> pa.Table:
    """Run multi-source Dijkstra over one block's reversed edges, starting from the nodes with route updates.

    A row of ``updates`` with a null cost only requests a route for its node. With ``only_listed``, routes are returned
    only for nodes that appear in ``updates``.
    """
    if updates["cost"].null_count == len(updates):
        return pa.table({})
    node_ids = pa.chunked_array(
        [*edges["to_node"].chunks, *edges["from_node"].chunks, *updates["node"].chunks]
    )
    nodes = node_ids.combine_chunks().dictionary_encode()
    to_node, from_node, update_nodes = np.split(
        nodes.indices.to_numpy(), [len(edges), 2 * len(edges)]
    )
    sort_order = np.argsort(to_node, kind="stable")
    offsets = np.searchsorted(
        to_node[sort_order], np.arange(len(nodes.dictionary) + 1)
    ).tolist()
    columns = (
        from_node,
        edges["cost"].to_numpy(),
        edges["length_ft"].to_numpy(),
        np.arange(len(edges)),
    )
    incoming = list(
        zip(*(column[sort_order].tolist() for column in columns), strict=True)
    )

    update_columns = (
        updates[name].to_pylist() for name in (*_RANK_COLUMNS, "distance_ft")
    )
    queue = sorted(
        (*route, -1)
        for route in zip(*update_columns, update_nodes.tolist(), strict=True)
        if route[0] is not None
    )
    settled = {}
    while queue:
        cost, n_edges, highway, distance, node, _ = route = heapq.heappop(queue)
        if settled.setdefault(node, route) is route:
            for start_node, edge_cost, length, edge in incoming[
                offsets[node] : offsets[node + 1]
            ]:
                if start_node not in settled:
                    heapq.heappush(
                        queue,
                        (
                            cost + edge_cost,
                            n_edges + 1,
                            highway,
                            distance + length,
                            start_node,
                            edge,
                        ),
                    )

    *route_columns, node, edge = map(pa.array, zip(*settled.values(), strict=True))
    output_mask = edge.to_numpy() >= 0
    if only_listed:
        output_mask &= np.isin(node.to_numpy(), update_nodes)
    routes = pa.table(
        [nodes.dictionary.take(node), *route_columns],
        ["node", *_RANK_COLUMNS, "distance_ft"],
    ).filter(output_mask)
    first_edges = edges.take(edge.filter(output_mask))
    return routes.append_column("next", first_edges["edge"]).append_column(
        "block", first_edges["block"]
    )
