import math
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from farelane.functions.compass import bearing, cardinal_direction, turn_angle
from farelane.functions.lines import z_order_cell, line_invalid_reason, orient_line
from farelane.functions.wkb import decode
from farelane.functions.wkt import wkb_from_wkt
from tests.brute_force import parse_wkb_parts
from tests.made_up import encode_linestring_wkb, encode_multilinestring_wkb


def random_parts(rng: random.Random) -> list:
    def random_coordinate() -> float:
        return rng.choice(
            [-0.0, 5e-324, rng.uniform(-180, 180), rng.uniform(-180, 180)]
        )

    return [
        [(random_coordinate(), random_coordinate()) for _ in range(rng.randrange(5))]
        for _ in range(rng.randrange(4))
    ]


def decode_parts(wkbs: list[bytes]) -> list[list | None]:
    lines = decode(pa.array(wkbs, pa.binary()))
    points = zip(lines.x, lines.y)
    part_sizes = iter(lines.piece_size)
    parts = [
        [[next(points) for _ in range(next(part_sizes))] for _ in range(n_parts)]
        for n_parts in lines.n_pieces
    ]
    return [line if readable else None for line, readable in zip(parts, lines.readable)]


def test_wkb_round_trip_and_reversal_are_bit_exact(spark):
    rng, cases = random.Random(1), []
    for _ in range(300):
        parts, byte_order = random_parts(rng), rng.choice("<>")
        reversed_parts = [part[::-1] for part in parts[::-1]]
        mixed_endian_wkb = encode_multilinestring_wkb(
            parts, byte_order, rng.choice("<>")
        )
        cases.append(
            (
                mixed_endian_wkb,
                encode_multilinestring_wkb(parts),
                encode_multilinestring_wkb(reversed_parts),
            )
        )
        cases += [
            (
                encode_linestring_wkb(part, byte_order),
                encode_linestring_wkb(part),
                encode_linestring_wkb(part[::-1]),
            )
            for part in parts
        ]
        cases.append((rng.choice([None, b"", b"\x01\x05"]), None, None))
    reversed_line = orient_line("wkb", lit(True))
    result_df = spark.createDataFrame(
        cases, "wkb binary, forward binary, backward binary"
    ).select(
        "*",
        orient_line(reversed_line, lit(True)),
        orient_line("wkb", lit(False)),
        reversed_line,
    )
    for _, forward, backward, *results in result_df.collect():
        assert results == [forward, forward, backward]


def test_decode_matches_reference_parser_on_corrupt_wkb():
    rng, cases = random.Random(2), []
    for _ in range(3000):
        parts = [[(1.5, 2.5)] * rng.randrange(3) for _ in range(rng.randrange(1, 4))]
        wkb = bytearray(
            rng.choice(
                [
                    encode_multilinestring_wkb(parts),
                    encode_linestring_wkb(parts[0], rng.choice("<>")),
                ]
            )
        )
        wkb[rng.randrange(min(len(wkb), 15))] = rng.choice([0, 1, 2, 5, 100])
        cases.append(
            bytes(rng.choice([wkb, wkb, wkb[: rng.randrange(len(wkb))], wkb + b"\0"]))
        )
    assert decode_parts(cases) == [parse_wkb_parts(wkb) for wkb in cases]


def test_decodes_batch_with_no_valid_geometry(spark):
    df = spark.createDataFrame(
        [(None,), (struct.pack("<BII", 1, 5, 2**32 - 1),)], "wkb binary"
    )
    assert [
        reason for (reason,) in df.select(line_invalid_reason("wkb")).collect()
    ] == ["no_geometry", "malformed"]


def test_wkt_parser_ignores_case_and_whitespace_and_rejects_invalid_input(spark):
    long_line = [(float(n), 1.0) for n in range(20_000)]
    cases = {
        "LINESTRING (1 2, 3 4)": [[(1, 2), (3, 4)]],
        " linestring(-1.5\t+2e1,.5  4.)\n": [[(-1.5, 20), (0.5, 4)]],
        "MultiLineString((1 2,3 4) , EMPTY,( 5 6 ))": [[(1, 2), (3, 4)], [], [(5, 6)]],
        "LINESTRING EMPTY": [[]],
        f"LINESTRING ({', '.join(f'{x} {y}' for x, y in long_line)})": [long_line],
        **dict.fromkeys(
            [
                None,
                "",
                "POINT (1 2)",
                "LINESTRING (1 2, 3 4",
                "LINESTRING (1 2, 3)",
                "LINESTRING ()",
            ]
        ),
        **dict.fromkeys(
            ["LINESTRING (1 2 3, 4 5 6)", "LINESTRING (1 2) x", "MULTILINESTRING (1 2)"]
        ),
        "LINESTRING (NaN 1)": None,
    }
    result_df = spark.createDataFrame([(wkt,) for wkt in cases], "wkt string").select(
        "wkt", wkb_from_wkt(col("wkt"))
    )
    assert {
        wkt: wkb and parse_wkb_parts(wkb) for wkt, wkb in result_df.collect()
    } == cases


def test_bearing_cardinal_direction_and_turn_angle(spark):
    segments = [
        (0.0, 0.0, 0.0, 1.0),
        (0.0, 0.0, 1.0, 0.0),
        (0.0, 1.0, 0.0, 0.0),
        (-179.5, 0.0, 179.5, 0.0),
    ]
    segments.append((7.1, 51.3, 7.1, 51.3))
    bearings = (
        spark.createDataFrame(segments, list("abcd")).select(bearing(*"abcd")).collect()
    )
    assert [value for (value,) in bearings] == pytest.approx(
        [0, 90, 180, 270, 0], abs=1e-12
    )

    angles = [0.0, 44.999, 45.0, 135.0, 225.0, 314.999, 315.0, None]
    directions = (
        spark.range(1)
        .select(*(cardinal_direction(lit(angle).cast("double")) for angle in angles))
        .first()
    )
    assert "".join(directions) == "NNESWWNN"
    assert spark.range(1).select(turn_angle(lit(350.0), lit(10.0))).first()[0] == 20


def test_grid_cells_follow_z_order(spark):
    corners = [(-180.0, -90.0), (-180.0, 90.0), (180.0, -90.0), (180.0, 90.0)]
    cells = (
        spark.range(1)
        .select(*(z_order_cell(lit(lon), lit(lat)) for lon, lat in corners))
        .first()
    )
    assert list(cells) == [0, 0x55555555, 0xAAAAAAAA, 0xFFFFFFFF]
