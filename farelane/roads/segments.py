"""Split roads into straight segments and index them by grid cell for spatial joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from farelane.functions.crs import Projection
from farelane.functions.lines import line_segments
from farelane.roads.edges import travellable_links
from farelane.roads.links import filter_usable_links
from farelane.sources.scratch import materialize, materialize_with_metrics

CELL_KEY = ["column", "row"]


def road_segments(
    links: DataFrame, attributes: Sequence[str] = (), plane: Projection | None = None
) -> DataFrame:
    """Explode each distinct standardized link that has an edge into `line_segments`, with its id and ``attributes``."""
    roads = (
        filter_usable_links(travellable_links(links))
        .select("link_id", *attributes, "geometry_wkb")
        .distinct()
    )
    return roads.select(
        "link_id", *attributes, inline(line_segments("geometry_wkb", plane))
    )


def build_grid_index(segments: DataFrame) -> tuple[DataFrame, float]:
    """Return a materialized index with one row per segment and intersected cell, along with the cell width.

    Segments are oriented west to east (south to north if vertical), and ``is_turned`` flags those that were reversed.
    Cells are twice as wide as the mean segment extent, so the row count stays a small multiple of the segment count
    even if some segments are very long.
    """
    is_reversed = "struct(x1 as x, y1 as y) > struct(x2 as x, y2 as y)"
    opposite = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}
    oriented = segments.withColumn("is_turned", expr(is_reversed)).withColumns(
        {
            coord: expr(f"if(is_turned, {other}, {coord})")
            for coord, other in opposite.items()
        }
    )
    oriented, metrics = materialize_with_metrics(
        oriented, "segments", extent=expr("avg(greatest(x2 - x1, abs(y2 - y1)))")
    )
    width = max(2 * (metrics["extent"] or 0), 1.0)

    def interpolate_y(x: str, y_if_vertical: str) -> str:
        return f"if(x1 = x2, {y_if_vertical}, y1 + (y2 - y1) * least(greatest(({x} - x1) / (x2 - x1), 0), 1))"

    # The margins absorb rounding error, so a segment on a cell boundary is assigned to the cells on both sides.
    west_y = interpolate_y(f"(column - 1e-6) * {width}D", "y1")
    east_y = interpolate_y(f"(column + 1.000001D) * {width}D", "y2")
    low = f"least({west_y}, {east_y}) / {width}D - 1e-6"
    high = f"greatest({west_y}, {east_y}) / {width}D + 1e-6"
    row_range = f"sequence(floor({low}), floor({high}))"
    column_range = f"sequence(floor(x1 / {width}D), floor(x2 / {width}D))"
    cells = oriented.selectExpr("*", f"explode({column_range}) as column").selectExpr(
        "*", f"explode({row_range}) as row"
    )
    return materialize(cells, "cells"), width
