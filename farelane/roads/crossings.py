"""Detect roads that cross or touch without sharing a node: bridges, tunnels and potentially missing junctions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, explode, expr, max_by, struct

from farelane.operators.keyed import salt_skewed_join
from farelane.roads.segments import CELL_KEY, build_grid_index, road_segments
from farelane.sources.scratch import materialize

# Fixed-point scale factor. Coordinates are converted to integers so that intersection tests are exact.
STEPS_PER_DEGREE = 10**7

_SEGMENTS_PER_BUCKET = 500
_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")


def find_crossings_without_node(
    links: DataFrame, segments_per_bucket: int = _SEGMENTS_PER_BUCKET
) -> DataFrame:
    """Return one row per pair of standardized links that intersect without sharing a node.

    ``link_id`` is the lexicographically smaller id. ``lon`` and ``lat`` give the westernmost intersection point, with
    ties going to the southernmost. ``grade_separated`` is true if either link is a bridge or a tunnel.

    Only segments in the same grid cell are compared. Skewed cells are salted, and links at such a cell's
    highest-degree node aren't compared with each other, since sharing a node rules them out.
    """
    segments = road_segments(
        links, ["ref_in_id", "nref_in_id", "bridge", "tunnel"]
    ).selectExpr(
        "link_id",
        "array(ref_in_id, nref_in_id) as nodes",
        "bridge <=> 'Y' or tunnel <=> 'Y' as is_apart",
        *(
            f"bigint(rint({column} * {STEPS_PER_DEGREE})) as {column}"
            for column in _ENDPOINT_COLUMNS
        ),
    )
    cells, _ = build_grid_index(segments)
    bucket_counts = cells.groupBy(*CELL_KEY).agg(
        ceil(count("*") / segments_per_bucket).alias("n_parts")
    )
    skewed_cells = materialize(bucket_counts.filter("n_parts > 1"), "crowded-cells")
    nodes = cells.join(skewed_cells, CELL_KEY, "left_semi").select(
        *CELL_KEY, explode("nodes").alias("node")
    )
    hubs = (
        nodes.groupBy(*CELL_KEY, "node")
        .count()
        .groupBy(*CELL_KEY)
        .agg(max_by("node", "count").alias("hub"))
    )
    at_hub = expr("array_contains(nodes, hub) is true").alias("at_hub")
    segment = struct("link_id", "nodes", "is_apart", *_ENDPOINT_COLUMNS, at_hub)
    cells = cells.join(materialize(hubs, "cell-hubs"), CELL_KEY, "left")

    left = cells.select(*CELL_KEY, segment.alias("a")).filter("not a.at_hub")
    right = cells.select(*CELL_KEY, segment.alias("b"))
    left, right = salt_skewed_join(left, right, CELL_KEY, skewed_cells)
    bbox_filter = (
        "a.x1 <= b.x2 and b.x1 <= a.x2 and least(a.y1, a.y2) <= greatest(b.y1, b.y2)"
    )
    intersections = (
        left.join(right.hint("merge"), [*CELL_KEY, "part"])
        .filter(f"{bbox_filter} and least(b.y1, b.y2) <= greatest(a.y1, a.y2)")
        .filter(
            "(b.at_hub or a.link_id < b.link_id) and not arrays_overlap(a.nodes, b.nodes)"
        )
        .filter(
            f"sign({_cross_product_sql('a', 'b', 1)}) * sign({_cross_product_sql('a', 'b', 2)}) <= 0"
        )
        .filter(
            f"sign({_cross_product_sql('b', 'a', 1)}) * sign({_cross_product_sql('b', 'a', 2)}) <= 0"
        )
    )
    pair_key = expr("least(a.link_id, b.link_id) as link_id"), expr(
        "greatest(a.link_id, b.link_id) as other_link_id"
    )
    return (
        _with_first_intersection(intersections)
        .groupBy(*pair_key, expr("a.is_apart or b.is_apart as grade_separated"))
        .agg(F.min("position").alias("at"))
        .selectExpr(
            "link_id",
            "other_link_id",
            f"(at.x + double(at.x_fraction)) / {STEPS_PER_DEGREE} as lon",
            f"at.y / {STEPS_PER_DEGREE} as lat",
            "grade_separated",
        )
    )


def _cross_product_sql(segment: str, other: str, endpoint: int) -> str:
    """Build SQL for the cross product of a segment and the vector from its start to an endpoint of ``other``.

    The result is twice the signed triangle area, and always fits in 64 bits for valid geographic coordinates.
    """
    dx = f"({other}.x{endpoint} - {segment}.x1)"
    dy = f"({other}.y{endpoint} - {segment}.y1)"
    return (
        f"(({segment}.x2 - {segment}.x1) * {dy} - ({segment}.y2 - {segment}.y1) * {dx})"
    )


def _with_first_intersection(segment_pairs: DataFrame) -> DataFrame:
    """Add ``position``, the first intersection point of segments ``a`` and ``b``.

    For collinear segments this is the later start point; otherwise it is interpolated along ``a`` by triangle areas.
    The x coordinate is split into an integer and an exact remainder so that equal values compare equal.
    """
    start_area, end_area = (
        f"cast(abs({_cross_product_sql('b', 'a', endpoint)}) as decimal(19, 0))"
        for endpoint in (1, 2)
    )
    start = "greatest(struct(a.x1 as x, a.y1 as y), struct(b.x1 as x, b.y1 as y))"
    crossing = "a.x1 + reach div whole, reach % whole / whole, a.y1 + (a.y2 - a.y1) * double(near) / double(whole)"
    position = (
        f"if(whole = 0, struct(start.x + 0, 0BD, start.y + 0D), struct({crossing}))"
    )
    return (
        segment_pairs.selectExpr(
            "*",
            f"{start_area} as near",
            f"{start_area} + {end_area} as whole",
            f"{start} as start",
        )
        .withColumn("reach", expr("cast(a.x2 - a.x1 as decimal(10, 0)) * near"))
        .withColumn(
            "position",
            expr(position).cast(
                "struct<x: bigint, x_fraction: decimal(19, 18), y: double>"
            ),
        )
    )
