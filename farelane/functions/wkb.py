"""Vectorized well-known binary (WKB) encoding and decoding for Arrow batches of 2D lines.

This runs in NumPy because Spark has no built-in function to convert between bytes and doubles.
`farelane.functions.lines` wraps it in column functions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

LINE_STRING = 2
MULTI_LINE_STRING = 5
NO_HEADER = -1

# Header layout: byte order (1 byte), type code (4 bytes), part or point count (4 bytes).
_TYPE_AT, _COUNT_AT, _HEADER_BYTES = 1, 5, 9
_POINT_BYTES = 16
_LITTLE_ENDIAN = 1


class LineBatch(NamedTuple):
    """A batch of lines as flat arrays. A line that isn't ``readable`` has no parts."""

    # One entry per line.
    type_code: np.ndarray
    readable: np.ndarray
    n_pieces: np.ndarray
    # One entry per part: its point count.
    piece_size: np.ndarray
    # One entry per point.
    x: np.ndarray
    y: np.ndarray

    def point_bounds(self) -> np.ndarray:
        """Return each line's start offset in the point arrays, followed by the final end offset."""
        return run_offsets(self.piece_size)[run_offsets(self.n_pieces)]

    def sum_per_line(self, point_values: np.ndarray) -> np.ndarray:
        n_lines = len(self.readable)
        return np.bincount(
            np.arange(n_lines).repeat(np.diff(self.point_bounds())),
            point_values,
            n_lines,
        ).astype(float)


def decode(wkb: pa.Array) -> LineBatch:
    """Decode LineStrings and MultiLineStrings in either byte order. Mark other values unreadable without raising."""
    wkb = wkb.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(wkb.buffers()[1], np.int64)[
        wkb.offset : wkb.offset + len(wkb) + 1
    ]
    start, end = bounds[:-1], bounds[1:]
    # Pad the buffer so that a header can be read safely before it is bounds-checked.
    data = np.append(
        np.frombuffer(wkb.buffers()[2], np.uint8), np.zeros(_HEADER_BYTES, np.uint8)
    )

    def read_values(
        dtype: str, offsets: np.ndarray, byte_order: np.ndarray
    ) -> np.ndarray:
        values = unaligned_view(data, dtype)[offsets]
        return np.where(byte_order == _LITTLE_ENDIAN, values, values.byteswap())

    def read_headers(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code, count = (
            read_values("<u4", offsets + field, data[offsets]).astype(np.int64)
            for field in (_TYPE_AT, _COUNT_AT)
        )
        return np.where(data[offsets] <= _LITTLE_ENDIAN, code, NO_HEADER), count

    type_code, count = read_headers(start)
    type_code[end - start < _COUNT_AT] = NO_HEADER
    is_multi = type_code == MULTI_LINE_STRING
    readable = (is_multi | (type_code == LINE_STRING)) & (end - start >= _HEADER_BYTES)
    n_parts = np.where(is_multi, count, 1)

    # Each iteration scans the next part of every line with parts remaining, so LineStrings need only one iteration.
    cursor = start + _HEADER_BYTES * is_multi
    scanned_parts = []
    rows = np.flatnonzero(readable & (n_parts > 0))
    while rows.size or not scanned_parts:
        scanned_parts.append(np.stack([rows, cursor[rows]]))
        part_types, part_sizes = read_headers(cursor[rows])
        cursor[rows] += _HEADER_BYTES + _POINT_BYTES * part_sizes
        readable[rows] = (part_types == LINE_STRING) & (cursor[rows] <= end[rows])
        rows = rows[readable[rows] & (n_parts[rows] > len(scanned_parts))]
    readable &= cursor == end

    part_rows, part_offsets = np.hstack(scanned_parts)
    part_offsets = np.sort(part_offsets[readable[part_rows]])
    _, part_sizes = read_headers(part_offsets)
    point_offsets = _point_offsets(part_offsets, part_sizes)
    byte_order = data[part_offsets].repeat(part_sizes)
    x = read_values("<f8", point_offsets, byte_order)
    y = read_values("<f8", point_offsets + 8, byte_order)
    return LineBatch(type_code, readable, n_parts * readable, part_sizes, x, y)


def encode(lines: LineBatch) -> pa.Array:
    """Encode lines as little-endian WKB, preserving types and bit-exact coordinates. Unreadable lines become null."""
    is_multi = lines.readable & (lines.type_code == MULTI_LINE_STRING)
    cum_outer_header_bytes = run_offsets(_HEADER_BYTES * is_multi)
    cum_part_bytes = run_offsets(
        _HEADER_BYTES + _POINT_BYTES * lines.piece_size.astype(np.int64)
    )
    line_offsets = cum_outer_header_bytes + cum_part_bytes[run_offsets(lines.n_pieces)]
    part_offsets = (
        cum_outer_header_bytes[1:].repeat(lines.n_pieces) + cum_part_bytes[:-1]
    )

    data = np.zeros(line_offsets[-1] + _HEADER_BYTES, np.uint8)
    uint32_view = unaligned_view(data, "<u4")
    float64_view = unaligned_view(data, "<f8")
    for offsets, type_code, count in (
        (line_offsets[:-1][is_multi], MULTI_LINE_STRING, lines.n_pieces[is_multi]),
        (part_offsets, LINE_STRING, lines.piece_size),
    ):
        (
            data[offsets],
            uint32_view[offsets + _TYPE_AT],
            uint32_view[offsets + _COUNT_AT],
        ) = (_LITTLE_ENDIAN, type_code, count)
    point_offsets = _point_offsets(part_offsets, lines.piece_size)
    float64_view[point_offsets], float64_view[point_offsets + 8] = lines.x, lines.y

    buffers = [
        pa.py_buffer(array)
        for array in (
            np.packbits(lines.readable, bitorder="little"),
            line_offsets,
            data,
        )
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(is_multi), buffers).cast(
        pa.binary()
    )


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _point_offsets(part_offsets: np.ndarray, part_sizes: np.ndarray) -> np.ndarray:
    bounds = run_offsets(part_sizes)
    idx_in_part = np.arange(bounds[-1]) - bounds[:-1].repeat(part_sizes)
    return part_offsets.repeat(part_sizes) + _HEADER_BYTES + _POINT_BYTES * idx_in_part


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` whose element ``i`` is the ``dtype`` value at byte offset ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, buffer=data, strides=(1,)
    )
