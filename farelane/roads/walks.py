"""Traverse the successor graph within each zone.

Walks have no fixed length, so iterative joins would shuffle every edge a dozen times. Instead, Spark co-locates the
edges of each zone, and each task traverses thousands of zones at once with vectorized array operations. Walks that
cross a zone boundary are completed by `farelane.roads.stitching`.
"""

import hashlib
from collections.abc import Iterator, Sequence
from enum import IntEnum
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from farelane.functions.lines import orient
from farelane.operators.block_paths import BlockPaths, Paths
from farelane.operators.blocks import cluster_by_key, map_group_batches
from farelane.roads.rules import ChainRules
from farelane.roads.successors import (
    SUCCESSOR_SELECTION_COLUMNS,
    best_successor_indices,
)

# Reversing a geometry takes many times its size in memory, so passthrough columns are fetched in bounded batches.
_ROWS_PER_BATCH = 10_000
_WALKING_COLUMNS = ("edge", "is_inlet", "name_norm", "from_node")


class WalkKind(IntEnum):
    """Classifies a walk by its start edge. A walk ends when there is no successor or it would revisit an edge."""

    # Starts at an edge with no predecessor.
    OPEN = 0
    # Like OPEN, but duplicates the id of a walk from a lower-keyed edge: they start on the two directions of a self-loop.
    TWIN = 1
    # Starts at the lowest-keyed edge of a street that has no open walk, and so consists only of rings.
    FIRST_RING = 2
    # Starts at the lowest-keyed edge of any other cycle that no outside edge leads into.
    OTHER_RING = 3
    # Starts at the lowest-keyed edge of a cycle in which open walks end.
    ENTERED_CYCLE = 4
    # A partial walk that enters from or continues into another zone.
    LEG = 5


def is_of_kind(*kinds: WalkKind) -> Column:
    """Check whether a row from `walk_zones` belongs to a walk of one of the given kinds."""
    return col("kind").isin(*map(int, kinds))


def walk_zones(edges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per walk and position: ``chain_id``, ``seq``, ``kind``, ``exit``, ``is_mixed`` and ``columns``.

    ``edges`` must be distinct and have a ``zone``, their key as ``edge`` and their successor's key as ``next``. A leg
    uses its first edge's key in place of a chain id. ``exit`` is the successor of an edge that leaves the zone.
    ``is_mixed`` marks walks with both direction codes. ``geometry_wkb`` is oriented in the direction of travel.
    """
    projected = edges.select(
        *dict.fromkeys(["zone", "next", *_WALKING_COLUMNS, *columns])
    )
    walk_fn = partial(_walk_block, columns=list(columns))
    return map_group_batches(
        cluster_by_key(projected, "zone"),
        "zone",
        walk_fn,
        _build_output_schema(edges, columns),
    )


def select_successors_and_walk(
    edges: DataFrame, columns: Sequence[str], rules: ChainRules
) -> DataFrame:
    """Select successors and traverse zones without hubs in a single pass. The output matches `walk_zones`.

    ``edges`` must be clustered by ``zone`` and may contain duplicates. An edge that crosses a boundary also appears in
    the zone it leaves, where it is flagged ``is_outlet`` and used only as a candidate.
    """
    projected = edges.select(
        *dict.fromkeys(
            [
                "zone",
                "is_outlet",
                *_WALKING_COLUMNS,
                *SUCCESSOR_SELECTION_COLUMNS,
                *columns,
            ]
        )
    )
    walk_fn = partial(
        _select_successors_and_walk_block, columns=list(columns), rules=rules
    )
    return map_group_batches(
        projected, "zone", walk_fn, _build_output_schema(edges, columns)
    )


def _build_output_schema(edges: DataFrame, columns: Sequence[str]) -> str:
    passthrough_schema = edges.select(*columns).schema.toNullable().toDDL()
    return f"chain_id string, seq int, kind int, exit string, is_mixed boolean, {passthrough_schema}"


def _walk_block(block: pa.RecordBatch, columns: list[str]) -> Iterator[pa.RecordBatch]:
    row_indices = pc.sort_indices(block["edge"]).to_numpy()
    return _walk_rows(block, row_indices, block["next"].take(row_indices), columns)


def _select_successors_and_walk_block(
    block: pa.RecordBatch, columns: list[str], rules: ChainRules
) -> Iterator[pa.RecordBatch]:
    dedup_keys = ["edge", "name_norm", "to_node"]
    row_indices = pc.sort_indices(
        block, [(name, "ascending") for name in (*dedup_keys, "is_outlet")]
    ).to_numpy()
    key_changes = [
        np.asarray(pc.not_equal(keys[1:], keys[:-1]))
        for keys in block.select(dedup_keys).take(row_indices).columns
    ]
    row_indices = row_indices[np.append(True, np.any(key_changes, axis=0))]

    edges = block.select(["edge", "is_outlet", *SUCCESSOR_SELECTION_COLUMNS]).take(
        row_indices
    )
    ends_in_zone = ~np.asarray(edges["is_outlet"])
    if ends_in_zone.any():
        successor_keys = edges["edge"].take(
            best_successor_indices(edges, rules).filter(ends_in_zone)
        )
        yield from _walk_rows(block, row_indices[ends_in_zone], successor_keys, columns)


def _walk_rows(
    block: pa.RecordBatch,
    row_indices: np.ndarray,
    successor_keys: pa.Array,
    columns: list[str],
) -> Iterator[pa.RecordBatch]:
    """Traverse the rows at ``row_indices``, which must be sorted by edge key, by following ``successor_keys``."""
    # From here on, edges are identified by row index. A successor outside the block counts as another zone's inlet.
    edges = block.select(_WALKING_COLUMNS).take(row_indices)
    sentinel = len(row_indices)
    is_inlet = np.append(edges["is_inlet"], True)
    successor = (
        pc.index_in(successor_keys, value_set=edges["edge"])
        .fill_null(sentinel)
        .to_numpy()
    )
    exits = pc.if_else(is_inlet[successor], successor_keys, None)
    graph = BlockPaths(np.where(is_inlet[successor], sentinel, successor))

    is_reversed = np.asarray(pc.ends_with(edges["edge"], "T"))
    passthrough = block.select(columns)
    heads, kind_by_row = _heads(graph, edges["name_norm"], is_inlet[:-1])
    last_id = None
    for paths in graph.follow(heads):
        is_leg = is_inlet[paths.heads] | np.asarray(exits.take(paths.tails).is_valid())
        chain_ids = pc.if_else(
            is_leg, edges["edge"].take(paths.heads), _chain_ids(edges, paths)
        )
        # The two directions of a link are adjacent in edge key order, so duplicate ids are consecutive.
        is_duplicate = [
            current == previous
            for previous, current in pairwise([last_id, *chain_ids.to_pylist()])
        ]
        kinds = np.select(
            [is_leg, is_duplicate],
            [WalkKind.LEG, WalkKind.TWIN],
            kind_by_row[paths.heads],
        ).astype(np.int32)
        last_id = chain_ids[-1].as_py()

        path_indices = np.arange(len(chain_ids)).repeat(np.diff(paths.bounds))
        is_mixed = np.logical_or.reduceat(
            is_reversed[paths.members] != is_reversed[paths.heads][path_indices],
            paths.bounds[:-1],
        )
        for offset in range(0, len(path_indices), _ROWS_PER_BATCH):
            batch_slice = slice(offset, offset + _ROWS_PER_BATCH)
            walk_columns = {
                "chain_id": chain_ids.take(path_indices[batch_slice]),
                "seq": (paths.depth[batch_slice] + 1).astype(np.int32),
                "kind": kinds[path_indices[batch_slice]],
                "exit": exits.take(paths.members[batch_slice]),
                "is_mixed": is_mixed[path_indices[batch_slice]],
            }
            edge_columns = dict(
                zip(
                    columns,
                    passthrough.take(row_indices[paths.members[batch_slice]]).columns,
                    strict=True,
                )
            )
            if "geometry_wkb" in edge_columns:
                edge_columns["geometry_wkb"] = orient(
                    edge_columns["geometry_wkb"],
                    pa.array(is_reversed[paths.members[batch_slice]]),
                )
            yield pa.record_batch(walk_columns | edge_columns)


def _heads(
    graph: BlockPaths, street_names: pa.Array, is_inlet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows where walks start, and the kind of walk each row would start, based on this block alone."""
    sources = np.flatnonzero(graph.n_predecessors == 0)
    cycles = np.unique(graph.cycle_heads)
    rings = np.setdiff1d(
        cycles, graph.cycle_heads[graph.n_predecessors[graph.on_cycles] > 1]
    )

    street_codes = street_names.dictionary_encode().indices.to_numpy()
    first_ring_candidates = rings[
        ~np.isin(street_codes[rings], street_codes[sources[~is_inlet[sources]]])
    ]
    _, first_per_street = np.unique(
        street_codes[first_ring_candidates], return_index=True
    )

    kinds = np.full(len(street_codes), WalkKind.OPEN)
    kinds[cycles] = WalkKind.ENTERED_CYCLE
    kinds[rings] = WalkKind.OTHER_RING
    kinds[first_ring_candidates[first_per_street]] = WalkKind.FIRST_RING
    return np.concatenate([sources, cycles]), kinds


def _chain_ids(edges: pa.RecordBatch, paths: Paths) -> pa.Array:
    # An edge key consists of the link id, a separator and the direction code.
    link_ids = pc.binary_slice(edges["edge"].cast(pa.binary()), 0, -2).take(
        paths.members
    )
    joined_ids = pc.binary_join(pa.ListArray.from_arrays(paths.bounds, link_ids), b"-")
    hash_inputs = pc.binary_join_element_wise(
        edges["from_node"].take(paths.heads).cast(pa.binary()), joined_ids, b"-"
    )
    return pa.array(
        [hashlib.sha256(text).hexdigest() for text in hash_inputs.to_pylist()]
    )
