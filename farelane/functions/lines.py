"""Column functions for line geometries, represented in Spark as WKB with longitude/latitude coordinates.

Each UDF is one vectorized pass over an Arrow batch. Only the geometry leaves the JVM, with no per-point serialization.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, conv, expr, floor

from farelane.functions.crs import US_SURVEY_FOOT, Projection
from farelane.functions.wkb import (
    LINE_STRING,
    MULTI_LINE_STRING,
    NO_HEADER,
    LineBatch,
    decode,
    encode,
    run_offsets,
)

_MEASURES_SCHEMA = """struct<
    geometry_problem: string, n_pieces: int, n_points: int,
    start_lon: double, start_lat: double, end_lon: double, end_lat: double, length_ft: double
>"""
_POINT = "struct<x: double, y: double>"
_POINT_BYTES = 16
_GRID_STEPS = 2**16 - 1


def line_invalid_reason(wkb: Column | str) -> Column:
    """Return why a geometry is invalid ('no_geometry', 'not_a_line', 'malformed' or 'empty'), or null if valid."""

    def validate(wkb_array: pa.Array) -> pa.Array:
        return _get_invalid_reasons(wkb_array, decode(wkb_array))

    return arrow_udf(validate, "string")(wkb)


def line_measures(wkb: Column | str, projection: Projection) -> Column:
    """Return a struct of the `line_invalid_reason` and, for valid lines, part and point counts, endpoints and length.

    Length is measured in ``projection`` and returned in US survey feet. Gaps between parts are excluded.
    """

    def compute_measures(wkb_array: pa.Array) -> pa.Array:
        lines = decode(wkb_array)
        bounds = lines.point_bounds()
        n_points = np.diff(bounds).astype(np.int32)
        measures = {
            "geometry_problem": _get_invalid_reasons(wkb_array, lines),
            "n_pieces": lines.n_pieces.astype(np.int32),
            "n_points": n_points,
        }
        for prefix, idx in (("start", bounds[:-1]), ("end", bounds[1:] - 1)):
            idx = pa.array(idx, mask=n_points == 0)
            measures |= {
                f"{prefix}_lon": pa.array(lines.x).take(idx),
                f"{prefix}_lat": pa.array(lines.y).take(idx),
            }
        measures["length_ft"] = _lengths(lines, projection) * (
            projection.metres_per_unit / US_SURVEY_FOOT
        )
        return pa.record_batch(measures).to_struct_array()

    return arrow_udf(compute_measures, _MEASURES_SCHEMA)(wkb)


def unproject_line(wkb: Column | str, projection: Projection) -> Column:
    """Convert a line from ``projection`` coordinates to longitude/latitude. Return null if it can't be decoded."""

    def unproject(wkb_array: pa.Array) -> pa.Array:
        lines = decode(wkb_array)
        with np.errstate(all="ignore"):
            lon, lat = projection.unproject(lines.x, lines.y)
        return encode(lines._replace(x=lon, y=lat))

    return arrow_udf(unproject, "binary")(wkb)


def orient_line(wkb: Column | str, reverse: Column) -> Column:
    """Return a line as little-endian WKB, with its parts and points reversed where ``reverse`` is true."""
    return arrow_udf(orient, "binary")(wkb, reverse)


def orient(wkb_array: pa.Array, reverse: pa.Array) -> pa.Array:
    """Apply the `orient_line` transformation directly to Arrow arrays."""
    return encode(_reverse_where(decode(wkb_array), reverse))


def merge_line_points(wkbs: Column | str) -> Column:
    """Concatenate the points of an array of valid lines for `build_linestring`, dropping consecutive duplicates."""

    def merge(groups: pa.Array) -> pa.Array:
        lines = decode(groups.flatten())
        bounds = lines.point_bounds()[run_offsets(groups.value_lengths().to_numpy())]
        keep_mask = (np.diff(lines.x, prepend=0) != 0) | (
            np.diff(lines.y, prepend=0) != 0
        )
        keep_mask[bounds[:-1]] = True
        points = np.column_stack([lines.x, lines.y])[keep_mask]
        offsets = _POINT_BYTES * run_offsets(keep_mask)[bounds]
        endpoints = {
            name: pa.record_batch(
                {"x": lines.x[idx], "y": lines.y[idx]}
            ).to_struct_array()
            for name, idx in (("first", bounds[:-1]), ("last", bounds[1:] - 1))
        }
        encoded = pa.Array.from_buffers(
            pa.large_binary(),
            len(groups),
            [None, *map(pa.py_buffer, (offsets, points))],
        )
        return pa.record_batch(
            endpoints | {"points": encoded.cast(pa.binary())}
        ).to_struct_array()

    return arrow_udf(merge, f"struct<first: {_POINT}, last: {_POINT}, points: binary>")(
        wkbs
    )


def build_linestring(chunks: str) -> Column:
    """Build a LineString from an array of `merge_line_points` values, as a struct of ``n_points`` and ``geometry_wkb``.

    The point bytes are concatenated without decoding. If only one point remains, it is written twice.
    """
    overlap = f"if(stretch.first = get({chunks}, nth - 1).last, {_POINT_BYTES}, 0)"
    points = f"array_join(transform({chunks}, (stretch, nth) -> string(substr(stretch.points, 1 + {overlap}))), '')"
    n_points = f"greatest(int(octet_length(points) / {_POINT_BYTES}), 2)"
    count = " || ".join(
        f"unhex(lpad(hex(shiftright({n_points}, {bits}) & 255), 2, '0'))"
        for bits in (0, 8, 16, 24)
    )
    wkb = f"X'0102000000' || {count} || points || if(octet_length(points) = {_POINT_BYTES}, points, X'')"
    line = f"struct({n_points} as n_points, {wkb} as geometry_wkb)"
    return expr(f"transform(array(binary({points})), points -> {line})[0]")


def line_segments(wkb: Column | str, projection: Projection | None = None) -> Column:
    """Split a valid line into straight segments, in degrees or, if ``projection`` is given, in US survey feet.

    Each segment runs from ``x1``, ``y1`` to ``x2``, ``y2``; ``before`` is the cumulative length up to its start. Gaps
    between parts add no segment or length. A single-point part produces a zero-length segment.
    """

    def split_into_segments(wkb_array: pa.Array) -> pa.Array:
        lines = decode(wkb_array)
        x, y = (
            (lines.x, lines.y)
            if projection is None
            else _project_to_feet(projection, lines.x, lines.y)
        )
        is_last = np.zeros(len(x), bool)
        is_single_point = (lines.piece_size == 1).repeat(lines.piece_size)
        is_last[run_offsets(lines.piece_size)[1:][lines.piece_size > 0] - 1] = True
        start = np.flatnonzero(~is_last | is_single_point)
        end = start + ~is_single_point[start]
        bounds = np.searchsorted(start, lines.point_bounds())
        length = pd.Series(np.hypot(x[end] - x[start], y[end] - y[start]))
        start_distance = (
            length.groupby(np.arange(len(wkb_array)).repeat(np.diff(bounds))).cumsum()
            - length
        )
        segments = {
            "x1": x[start],
            "y1": y[start],
            "x2": x[end],
            "y2": y[end],
            "before": start_distance.to_numpy(),
        }
        return pa.ListArray.from_arrays(
            bounds, pa.record_batch(segments).to_struct_array()
        )

    return arrow_udf(
        split_into_segments,
        "array<struct<x1: double, y1: double, x2: double, y2: double, before: double>>",
    )(wkb)


def first_point(wkb: str, projection: Projection) -> Column:
    """Project a little-endian Point or the first point of a line to ``x`` and ``y`` in US survey feet.

    Return null if the point is missing or outside the valid longitude/latitude range.
    """

    def project_first_point(wkb_array: pa.Array) -> pa.Array:
        lines = decode(wkb_array)
        bounds = lines.point_bounds()
        lon, lat = (
            np.append(axis, np.nan)[np.where(np.diff(bounds), bounds[:-1], -1)]
            for axis in (lines.x, lines.y)
        )
        in_range = (np.abs(lon) <= 180) & (np.abs(lat) <= 90)
        return pa.StructArray.from_arrays(
            _project_to_feet(projection, lon, lat), ["x", "y"], mask=pa.array(~in_range)
        )

    line_wkb = expr(
        f"if(startswith({wkb}, X'0101000000'), X'010200000001000000' || substr({wkb}, 6), {wkb})"
    )
    return arrow_udf(project_first_point, _POINT)(line_wkb)


def z_order_cell(lon: Column, lat: Column) -> Column:
    """Return the 32-bit Z-order code of a cell a few hundred metres wide. Sorting by it preserves spatial locality."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit before each one.
        return conv(F.bin(floor(fraction * _GRID_STEPS)), 4, 10).cast("bigint")

    return spread_bits((lon + 180) / 360) * 2 + spread_bits((lat + 90) / 180)


def _project_to_feet(
    projection: Projection, lon: np.ndarray, lat: np.ndarray
) -> list[np.ndarray]:
    with np.errstate(all="ignore"):
        return [
            axis * (projection.metres_per_unit / US_SURVEY_FOOT)
            for axis in projection.project(lon, lat)
        ]


def _reverse_where(lines: LineBatch, reverse: pa.Array) -> LineBatch:
    reverse_mask = np.asarray(reverse.fill_null(False))

    def build_permutation(bounds: np.ndarray) -> np.ndarray:
        sizes = np.diff(bounds)
        position = np.arange(bounds[-1])
        return np.where(
            reverse_mask.repeat(sizes),
            (bounds[:-1] + bounds[1:] - 1).repeat(sizes) - position,
            position,
        )

    part_idx = build_permutation(run_offsets(lines.n_pieces))
    point_idx = build_permutation(lines.point_bounds())
    return lines._replace(
        piece_size=lines.piece_size[part_idx],
        x=lines.x[point_idx],
        y=lines.y[point_idx],
    )


def _get_invalid_reasons(wkb_array: pa.Array, lines: LineBatch) -> pa.Array:
    in_range = (np.abs(lines.x) <= 180) & (np.abs(lines.y) <= 90)
    reason_masks = {
        "no_geometry": wkb_array.is_null().to_numpy(zero_copy_only=False),
        "not_a_line": ~np.isin(
            lines.type_code, (LINE_STRING, MULTI_LINE_STRING, NO_HEADER)
        ),
        "malformed": ~lines.readable | (lines.sum_per_line(~in_range) > 0),
        "empty": np.diff(lines.point_bounds()) == 0,
    }
    failures = np.stack(list(reason_masks.values()))
    return pa.array(list(reason_masks)).take(
        pa.array(failures.argmax(axis=0), mask=~failures.any(axis=0))
    )


def _lengths(lines: LineBatch, projection: Projection) -> np.ndarray:
    with np.errstate(all="ignore"):
        easting, northing = projection.project(lines.x, lines.y)
        segment_lengths = np.hypot(
            np.diff(easting, prepend=0), np.diff(northing, prepend=0)
        )
    segment_lengths[run_offsets(lines.piece_size)[:-1][lines.piece_size > 0]] = 0
    return lines.sum_per_line(segment_lengths)
