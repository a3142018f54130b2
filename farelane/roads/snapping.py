"""Snap features to the road network: find the nearest link, with no distance limit, and the offset along it.

Cells of the road grid are grouped into a hierarchy of progressively larger tiles. Each position is searched top-down,
pruning tiles that cannot contain anything closer than the nearest road point found so far. A position far from any
road is therefore compared with about as few segments as one beside a road, and the result is exact.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    expr,
    inline,
    shiftright,
    struct,
)

from farelane.functions.crs import projection
from farelane.functions.lines import first_point
from farelane.operators.columns import prevent_inlining
from farelane.operators.keyed import salt_skewed_join, join_group_aggregates
from farelane.roads.rules import DEFAULT_LENGTH_CRS
from farelane.roads.segments import CELL_KEY, build_grid_index, road_segments
from farelane.sources.scratch import materialize, materialize_with_metrics

# Roads whose distances are within this tolerance are treated as tied.
TIE_TOLERANCE_FEET = 1e-4

_POSITION_COLUMNS = ["x", "y"]
# A parent tile is 2 ** _BITS_PER_LEVEL times as wide as its children.
_BITS_PER_LEVEL = 3
_SEGMENTS_PER_BUCKET = 2_000


def snap_to_roads(
    features: DataFrame, links: DataFrame, length_crs: int = DEFAULT_LENGTH_CRS
) -> DataFrame:
    """Snap each feature's first point to the nearest standardized link.

    Replaces ``geometry_wkb`` with ``link_id``, ``distance_ft`` to the closest point on the link, and ``offset_ft``
    along the link to that point. Ties are broken by the lexicographically smallest link id, then the smallest offset.
    All three are null if there are no roads. Features whose first point is missing or out of range are dropped.
    """
    plane = projection(length_crs)
    feature_columns = features.drop("geometry_wkb").columns
    points = features.withColumn(
        "geometry_wkb", prevent_inlining(first_point("geometry_wkb", plane))
    )
    points = points.filter("geometry_wkb is not null").select(
        struct(*feature_columns).alias("own"), "geometry_wkb.*"
    )
    points = materialize(points, "features")
    cells, width = build_grid_index(road_segments(links, plane=plane))

    salt_counts = cells.groupBy(*CELL_KEY).agg(
        ceil(count("*") / _SEGMENTS_PER_BUCKET).alias("n_parts")
    )
    candidates = _find_candidate_cells(
        points.select(*_POSITION_COLUMNS).distinct(), cells, width
    )
    segments, candidates = salt_skewed_join(
        cells,
        candidates,
        CELL_KEY,
        materialize(salt_counts.filter("n_parts > 1"), "crowded-cells"),
    )
    closest = _with_closest_position(
        segments.join(candidates.hint("merge"), [*CELL_KEY, "part"])
    )
    nearby_links = closest.filter("distance_ft <= reach").groupBy(
        *_POSITION_COLUMNS, "link_id"
    )
    nearby_links = materialize(
        nearby_links.agg(F.min(struct("distance_ft", "offset_ft")).alias("at")),
        "near-links",
    )

    min_distances = nearby_links.groupBy(*_POSITION_COLUMNS).agg(
        F.min("at.distance_ft").alias("least")
    )
    tied = join_group_aggregates(nearby_links, min_distances, _POSITION_COLUMNS).filter(
        f"at.distance_ft <= least + {TIE_TOLERANCE_FEET}D"
    )
    nearest = tied.groupBy(*_POSITION_COLUMNS).agg(
        F.min(struct("link_id", "at")).alias("road")
    )
    return points.join(
        materialize(nearest, "nearest"), _POSITION_COLUMNS, "left"
    ).select("own.*", "road.link_id", "road.at.*")


def _find_candidate_cells(
    positions: DataFrame, cells: DataFrame, width: float
) -> DataFrame:
    """Pair each position with every cell within ``reach``, a search radius covering its nearest road and any ties."""
    # Represent each cell by the road point closest to its centre.
    cell_centres = cells.selectExpr(
        "*", f"(column + 0.5D) * {width}D as x", f"(row + 0.5D) * {width}D as y"
    )
    sample = F.min(struct("distance_ft", "road_x", "road_y")).alias("sample")
    bounds = {
        f"{agg}_{name}": expr(f"{agg}({name})")
        for agg in ("min", "max")
        for name in CELL_KEY
    }
    tiles = _with_closest_position(cell_centres).groupBy(*CELL_KEY).agg(sample)
    tiles, metrics = materialize_with_metrics(tiles, "squares", **bounds)
    min_column = metrics["min_column"] or 0
    min_row = metrics["min_row"] or 0
    span = max(
        (metrics["max_column"] or 0) - min_column,
        (metrics["max_row"] or 0) - min_row,
        1,
    )

    tiles = tiles.selectExpr(
        f"column - {min_column}L as column", f"row - {min_row}L as row", "sample"
    )
    levels = []
    for _ in range(math.ceil(span.bit_length() / _BITS_PER_LEVEL)):
        parent_key = (
            shiftright(name, _BITS_PER_LEVEL).alias(name) for name in CELL_KEY
        )
        children = collect_list(
            struct(*CELL_KEY, "sample.road_x", "sample.road_y")
        ).alias("inside")
        tiles = materialize(
            tiles.groupBy(*parent_key).agg(children, F.min("sample").alias("sample")),
            "squares",
        )
        levels.append(tiles)

    candidates = positions.selectExpr("*", "0L as column", "0L as row")
    for level, tiles in reversed(list(enumerate(levels))):
        child_width = width * 2 ** (level * _BITS_PER_LEVEL)
        axis_distances = [
            f"greatest(abs({axis} - {origin * width}D - ({name} + 0.5D) * {child_width}D) - {child_width / 2}D, 0)"
            for axis, origin, name in (
                ("x", min_column, "column"),
                ("y", min_row, "row"),
            )
        ]
        is_within_radius = f"hypot({', '.join(axis_distances)}) <= reach"
        sample_distance = expr(
            "array_min(transform(inside, square -> hypot(x - square.road_x, y - square.road_y)))"
        )
        # Most tiles are pruned using their siblings' samples, before the window shuffles the candidates by position.
        candidates = (
            candidates.join(tiles, CELL_KEY)
            .withColumn("reach", sample_distance * (1 + 1e-12) + 2 * TIE_TOLERANCE_FEET)
            .select(*_POSITION_COLUMNS, "reach", inline("inside"))
            .filter(is_within_radius)
            .withColumn(
                "reach", F.min("reach").over(Window.partitionBy(*_POSITION_COLUMNS))
            )
            .filter(is_within_radius)
        )
    return candidates.selectExpr(
        *_POSITION_COLUMNS,
        f"column + {min_column}L as column",
        f"row + {min_row}L as row",
        "reach",
    )


def _with_closest_position(pairs: DataFrame) -> DataFrame:
    """For each segment-position pair, add the closest point on the segment, its distance and its offset on the link."""
    fraction = "try_divide((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1), (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
    return (
        pairs.withColumn("share", expr(f"least(greatest({fraction}, 0), 1)"))
        .withColumns(
            {
                f"road_{v}": expr(f"if(share = 1, {v}2, {v}1 + share * ({v}2 - {v}1))")
                for v in _POSITION_COLUMNS
            }
        )
        .withColumn("distance_ft", expr("hypot(x - road_x, y - road_y)"))
        .withColumn(
            "offset_ft",
            expr("before + if(is_turned, 1 - share, share) * hypot(x2 - x1, y2 - y1)"),
        )
    )
