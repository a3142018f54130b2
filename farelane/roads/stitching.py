"""Stitch together the partial walks that `farelane.roads.walks` produces for skewed streets split across zones.

Partial walks (legs) form their own successor graph, much smaller than the edge graph. Every edge that enters from
another zone starts a leg, so a leg that exits its zone always points to the start of another leg.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, isnull, row_number, struct, when

from farelane.operators.keyed import join_group_aggregates
from farelane.operators.paths import SuccessorGraph
from farelane.roads.walks import WalkKind, is_of_kind
from farelane.sources.scratch import materialize, materialize_with_metrics

# Edge columns that a walk must include for stitching.
STITCHING_COLUMNS = ("edge", "link_id", "name_norm", "from_node")

_EDGES_PER_CHUNK = 10_000
_IDS_PER_BATCH = 10_000


def stitch_walks(zone_walks: DataFrame) -> DataFrame:
    """Replace the legs in per-zone walks with complete walks, and resolve each street's first ring."""
    is_leg = is_of_kind(WalkKind.LEG)
    zone_walks, metrics = materialize_with_metrics(
        zone_walks, "walks", in_legs=count_if(is_leg)
    )
    walks = zone_walks.filter(~is_leg)
    if metrics["in_legs"]:
        walks = walks.unionByName(
            _with_chain_ids(_join_partial_walks(zone_walks.filter(is_leg))).select(
                *walks.columns
            )
        )
    return _resolve_first_ring(walks)


def _join_partial_walks(leg_edges: DataFrame) -> DataFrame:
    """Return each leg edge once per walk that traverses it, with the walk's ``kind`` and first edge as ``start``."""
    leg_edges = leg_edges.withColumnRenamed("chain_id", "node").drop("kind", "is_mixed")
    legs = leg_edges.groupBy("node").agg(
        expr("max(exit) as next"),
        expr("count(*) as size"),
        expr("min(struct(edge, seq)) as smallest"),
    )
    graph = SuccessorGraph(
        legs.selectExpr(
            "node", "next", "size", "struct(smallest.*, node, next, size) as label"
        )
    )
    open_starts = graph.sources().selectExpr(
        "node as start", f"{WalkKind.OPEN:d} as kind", "node", "0L as offset"
    )

    # A cycle's walk starts partway through a leg. It covers the rest of that leg, then one full loop of complete legs.
    kind_sql = (
        f"if(is_entered, {WalkKind.ENTERED_CYCLE:d}, {WalkKind.FIRST_RING:d}) as kind"
    )
    cycles = graph.cycles().selectExpr("label.*", kind_sql)
    leg_suffixes = cycles.selectExpr(
        "edge as start", "kind", "node", "1L - seq as offset"
    )
    loop_starts = cycles.selectExpr(
        "edge as start", "kind", "next as node", "size + 1 - seq as offset"
    )

    visits = graph.follow(open_starts.unionByName(loop_starts)).unionByName(
        leg_suffixes
    )
    stitched = (
        visits.join(leg_edges, "node")
        .withColumn("seq", expr("int(offset + seq)"))
        .filter("seq > 0")
    )
    if graph.has_cycles:
        # Deduplicate, since the leg that closes a cycle may include edges the walk has already visited.
        visit_number = row_number().over(
            Window.partitionBy("start", "edge").orderBy("seq")
        )
        stitched = stitched.withColumn("passage", visit_number).filter("passage = 1")
    return materialize(stitched.drop("node", "offset", "passage"), "stitched")


def _with_chain_ids(walks: DataFrame) -> DataFrame:
    """Add each stitched walk's ``chain_id``, the SHA-256 of its first node and link ids. Mark duplicates as `TWIN`."""
    tokens = walks.selectExpr(
        "start", "seq", "if(seq = 1, from_node, '') || '-' || link_id as word"
    )
    chunks = tokens.groupBy("start", expr(f"seq div {_EDGES_PER_CHUNK} as piece")).agg(
        expr(
            "binary(array_join(sort_array(collect_list(struct(seq, word))).word, '')) as text"
        )
    )
    chain_ids = (
        chunks.repartition("start")
        .sortWithinPartitions("start", "piece")
        .mapInArrow(_hash_chunks, "start string, chain_id string")
        .withColumn("is_twin", expr("start != min(start) over (partition by chain_id)"))
    )
    mixed_flags = walks.groupBy("start").agg(
        expr("any(endswith(edge, 'F')) and any(endswith(edge, 'T')) as is_mixed")
    )
    walks_with_ids = join_group_aggregates(
        walks, chain_ids.join(mixed_flags, "start"), "start"
    )
    return walks_with_ids.withColumn(
        "kind", expr(f"if(is_twin, {WalkKind.TWIN:d}, kind)")
    )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each walk's SHA-256 incrementally from its sorted chunks, so a full walk is never held in memory."""

    def iter_chunks() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            yield from zip(batch["start"].to_pylist(), batch["text"].to_pylist())

    def iter_chain_ids() -> Iterator[dict[str, str]]:
        for start, group in groupby(iter_chunks(), key=itemgetter(0)):
            digest = hashlib.sha256()
            for _, text in group:
                digest.update(text)
            yield {"start": start, "chain_id": digest.hexdigest()}

    for rows in batched(iter_chain_ids(), _IDS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))


def _resolve_first_ring(walks: DataFrame) -> DataFrame:
    """Demote a zone's first ring to `OTHER_RING` if its street has an open walk or a lower-keyed ring in any zone."""
    first_edges = walks.filter(is_of_kind(WalkKind.OPEN, WalkKind.FIRST_RING)).filter(
        "seq = 1"
    )
    # Open walks get a null key, so they collapse to one row per street and sort before its rings.
    ring_key = when(is_of_kind(WalkKind.FIRST_RING), struct("edge", "chain_id"))
    candidates = first_edges.select("name_norm", ring_key.alias("ring")).distinct()
    first_per_street = candidates.groupBy("name_norm").agg(
        expr("min(struct(ring)).ring.chain_id as first_id")
    )
    first_rings = materialize(
        first_per_street.select("first_id").dropna(), "first-rings"
    )
    should_demote = is_of_kind(WalkKind.FIRST_RING) & isnull("first_id")
    return (
        walks.join(first_rings, expr("chain_id = first_id"), "left")
        .withColumn(
            "kind", when(should_demote, int(WalkKind.OTHER_RING)).otherwise(col("kind"))
        )
        .drop("first_id")
    )
