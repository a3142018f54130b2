"""Well-known text (WKT) parsing for 2D lines."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_extract_all, transform, when

from farelane.functions.wkb import LINE_STRING, MULTI_LINE_STRING, LineBatch, encode

# Possessive quantifiers prevent backtracking, so matching a long line can't overflow the stack.
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:E[+-]?\d++)?"
_POINT = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_LINE_PART = rf"\s*+(?:\({_POINT}(?:,{_POINT})*+\)|\bEMPTY)\s*+"
_LINE_PARTS = rf"\s*+(?:\({_LINE_PART}(?:,{_LINE_PART})*+\)|\bEMPTY)\s*+"
_COMPLETE_LINE = rf"(?i)\A\s*+(?:LINESTRING{_LINE_PART}|MULTILINESTRING{_LINE_PARTS})\z"
_PART_POINTS = r"(?i)\(([-+.,E\d\s]++)\)|EMPTY"


def wkb_from_wkt(wkt: Column) -> Column:
    """Convert a well-formed LINESTRING or MULTILINESTRING (any case or spacing) to WKB. Return null for other text."""

    def parse_coordinates(part: Column) -> Column:
        return regexp_extract_all(part, lit(r"[^\s,]++"), 0).cast("array<double>")

    parts = transform(regexp_extract_all(wkt, lit(_PART_POINTS), 1), parse_coordinates)
    return arrow_udf(_to_wkb, "binary")(
        when(wkt.rlike(_COMPLETE_LINE), parts), wkt.rlike(r"(?i)\A\s*+MULTI")
    )


def _to_wkb(parts_by_line: pa.Array, is_multi: pa.Array) -> pa.Array:
    parts = parts_by_line.flatten()
    coordinates = parts.flatten().to_numpy()
    lines = LineBatch(
        type_code=np.where(is_multi.fill_null(False), MULTI_LINE_STRING, LINE_STRING),
        readable=np.asarray(parts_by_line.is_valid()),
        n_pieces=parts_by_line.value_lengths().fill_null(0).to_numpy(),
        piece_size=parts.value_lengths().to_numpy() // 2,
        x=coordinates[::2],
        y=coordinates[1::2],
    )
    return encode(lines)
