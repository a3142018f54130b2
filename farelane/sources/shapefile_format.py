"""Binary parsers for a shapefile's main file (.shp) and attribute file (.dbf, dBASE III)."""

import struct
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.functions.wkb import (
    LINE_STRING,
    MULTI_LINE_STRING,
    LineBatch,
    unaligned_view,
    encode,
    run_offsets,
)

_POINT, _POLYLINE = 1, 3
_WKB_POINT_HEADER = struct.pack("<BI", 1, 1)
_WKB_LINE_HEADER_BYTES = 9

_FILE_CODE = 9994
_SHP_HEADER_BYTES = 100
_RECORD_HEADER_BYTES = 8
# A polyline record starts with the shape type, bounding box, part and point counts, and each part's start index.
_COUNTS_AT, _PARTS_AT = 36, 44
_POINT_BYTES = 16
_DBF_ENTRY_BYTES = 32
_DBF_END_OF_FIELDS = 0x0D


class Unreadable(Exception):
    """Raised when a shapefile is incomplete or internally inconsistent."""


class DbfHeader(NamedTuple):
    """The layout of the fixed-width records in a .dbf file."""

    n_records: int
    header_bytes: int
    record_bytes: int
    # Maps each upper-case field name to its [start, stop) byte range within a record.
    fields: dict[str, tuple[int, int]]


class ShapeParts(NamedTuple):
    """The parts (contiguous point sequences) of a batch of shapes."""

    # One entry per shape.
    is_point: np.ndarray
    is_line: np.ndarray
    n_pieces: np.ndarray
    # One entry per part: the byte offset of its first point, and its point count.
    at: np.ndarray
    size: np.ndarray


def read_exactly(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read exactly ``n_bytes``. Raises `Unreadable` if the stream is truncated."""
    data = stream.read(n_bytes)
    if len(data) != n_bytes:
        raise Unreadable("a file is shorter than its header says")
    return data


def read_dbf_header(dbf: BinaryIO) -> DbfHeader:
    """Parse the .dbf header, leaving the stream at the first record."""
    n_records, header_bytes, record_bytes = struct.unpack_from(
        "<4xIHH", read_exactly(dbf, _DBF_ENTRY_BYTES)
    )
    descriptors = read_exactly(dbf, max(0, header_bytes - _DBF_ENTRY_BYTES))
    n_fields = descriptors[::_DBF_ENTRY_BYTES].find(_DBF_END_OF_FIELDS)
    if n_fields < 0:
        raise Unreadable("the .dbf field list has no end")
    # The first byte of each record is the deletion flag.
    fields, offset = {}, 1
    for name, width in struct.iter_unpack(
        "<11s5xB15x", descriptors[: n_fields * _DBF_ENTRY_BYTES]
    ):
        fields.setdefault(
            name.split(b"\0")[0].decode("latin-1").strip().upper(),
            (offset, offset + width),
        )
        offset += width
    if offset > record_bytes:
        raise Unreadable("the .dbf fields are wider than its records")
    return DbfHeader(n_records, header_bytes, record_bytes, fields)


def read_shp_header(shp: BinaryIO) -> tuple[int, int]:
    """Parse the .shp header and return the shape type and the file length in bytes."""
    header = read_exactly(shp, _SHP_HEADER_BYTES)
    file_code, n_words = struct.unpack_from(">i20xI", header)
    if file_code != _FILE_CODE or 2 * n_words < _SHP_HEADER_BYTES:
        raise Unreadable("the .shp header is malformed")
    return struct.unpack_from("<i", header, 32)[0], 2 * n_words


def read_records(
    shp: BinaryIO, end: int, n_bytes: int, max_records: int
) -> tuple[bytes, np.ndarray]:
    """Read about ``n_bytes`` of records (at least one) and their boundary offsets. None may extend past ``end``.

    Only record lengths are parsed sequentially. `find_shape_parts` and `shapes_wkb` are vectorized over the batch.
    """
    start, bounds, offset = shp.tell(), [0], 0
    data = read_exactly(shp, min(n_bytes + _RECORD_HEADER_BYTES, end - start))
    while offset + _RECORD_HEADER_BYTES <= len(data) and len(bounds) <= max_records:
        offset += _RECORD_HEADER_BYTES + 2 * int.from_bytes(
            data[offset + 4 : offset + _RECORD_HEADER_BYTES], "big"
        )
        bounds.append(offset)
    if not 0 < offset <= end - start:
        raise Unreadable("a .shp record runs past the end of the file")
    data += read_exactly(shp, max(0, offset - len(data)))
    shp.seek(start + offset)
    # Pad the buffer so that a record's counts can be read before they are validated against its length.
    return data[:offset] + bytes(_PARTS_AT), np.array(bounds)


def find_shape_parts(records: bytes, bounds: np.ndarray) -> ShapeParts:
    """Locate each shape's parts. Raises `Unreadable` if a record doesn't contain the parts and points it declares."""
    words = unaligned_view(np.frombuffer(records, np.uint8), "<u4")
    offsets = bounds[:-1] + _RECORD_HEADER_BYTES
    is_point = words[offsets] == _POINT
    is_line = words[offsets] == _POLYLINE
    n_parts, n_points = (
        np.where(is_line, words[offsets + _COUNTS_AT + n], is_point).astype(np.int64)
        for n in (0, 4)
    )
    point_offsets = offsets + np.where(is_line, _PARTS_AT + 4 * n_parts, 4)
    if (point_offsets + _POINT_BYTES * n_points > bounds[1:]).any():
        raise Unreadable("a .shp record doesn't hold its shape")

    # Treat a polyline with no parts as a single empty part.
    has_parts = is_line & (n_parts > 0)
    n_points = n_points * (n_parts > 0)
    n_parts = np.maximum(n_parts, is_line)
    shape_idx = np.arange(len(offsets)).repeat(n_parts)
    part_idx = np.arange(len(shape_idx)) - run_offsets(n_parts)[shape_idx]
    part_starts = (
        words[offsets[shape_idx] + _PARTS_AT + 4 * part_idx].astype(np.int64)
        * has_parts[shape_idx]
    )
    sizes = (
        np.where(
            part_idx + 1 == n_parts[shape_idx],
            n_points[shape_idx],
            np.roll(part_starts, -1),
        )
        - part_starts
    )
    if (sizes < 0).any():
        raise Unreadable("the parts of a .shp record are out of order")
    return ShapeParts(
        is_point,
        is_line,
        n_parts,
        point_offsets[shape_idx] + _POINT_BYTES * part_starts,
        sizes,
    )


def shapes_wkb(records: bytes, bounds: np.ndarray) -> pa.Array:
    """Encode points and polylines as little-endian WKB with bit-exact coordinates. Other shape types become null."""
    parts = find_shape_parts(records, bounds)
    doubles = unaligned_view(np.frombuffer(records, np.uint8), "<f8")
    starts = run_offsets(parts.size)
    offsets = (parts.at - _POINT_BYTES * starts[:-1]).repeat(
        parts.size
    ) + _POINT_BYTES * np.arange(starts[-1])
    type_code = np.where(parts.n_pieces > 1, MULTI_LINE_STRING, LINE_STRING)
    is_supported = parts.is_point | parts.is_line
    lines = encode(
        LineBatch(
            type_code,
            is_supported,
            parts.n_pieces,
            parts.size,
            doubles[offsets],
            doubles[offsets + 8],
        )
    )
    # Points were encoded as single-point LineStrings, so only their WKB header needs replacing.
    points = pc.binary_replace_slice(
        lines.filter(parts.is_point), 0, _WKB_LINE_HEADER_BYTES, _WKB_POINT_HEADER
    )
    return pc.replace_with_mask(lines, pa.array(parts.is_point), points)
