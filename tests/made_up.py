"""Input that is made up for the tests, much of it broken on purpose. None of it describes real roads or people."""

import random
import struct
from datetime import date, datetime, timedelta
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelane.shooting.seasons import SEASONS, SHARES
from farelane.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path | str, table_name: str, rows: list[dict]) -> None:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
        ),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table to Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(str(output_dir), name), name, tables.get(name, []))
    return str(output_dir)


def encode_linestring_wkb(
    points: list[tuple[float, float]], byte_order: str = "<"
) -> bytes:
    header = struct.pack(f"{byte_order}BII", byte_order == "<", 2, len(points))
    return header + b"".join(struct.pack(f"{byte_order}dd", *point) for point in points)


def encode_multilinestring_wkb(
    parts: list[list[tuple[float, float]]],
    byte_order: str = "<",
    inner_order: str = "<",
) -> bytes:
    return struct.pack(f"{byte_order}BII", byte_order == "<", 5, len(parts)) + b"".join(
        encode_linestring_wkb(part, inner_order) for part in parts
    )


def node_position(node: int) -> tuple[float, float]:
    return -74 + node % 7 * 0.0013, 40.7 + node // 7 * 0.0007


def make_link(
    link_id: int,
    first: int,
    last: int,
    name: str | None = "ELM ST",
    code: str | None = "F",
    **overrides,
) -> dict:
    geometry = encode_linestring_wkb([node_position(first), node_position(last)])
    id_fields = {"link_id": link_id, "ref_in_id": first, "nref_in_id": last}
    return {
        **id_fields,
        "st_name": name,
        "dir_travel": code,
        "geometry_wkb": geometry,
        **overrides,
    }


def make_street_links(
    first_id: int, nodes: list[int], name: str | None, code: str = "F"
) -> list[dict]:
    return [
        make_link(first_id + n, a, b, name, code)
        for n, (a, b) in enumerate(pairwise(nodes))
    ]


def random_link(rng: random.Random, link_id: int) -> dict:
    start_node = rng.randrange(42)
    end_node = rng.randrange(42)
    start = node_position(start_node)
    vertex = node_position(rng.randrange(42))
    end = node_position(end_node)
    valid_geometries = [
        encode_linestring_wkb([start, end]),
        encode_linestring_wkb([start, vertex, vertex, end], ">"),
        encode_multilinestring_wkb(
            [[start, vertex], [node_position(3), end]], inner_order=">"
        ),
        encode_multilinestring_wkb([[start, end]]),
        encode_linestring_wkb([vertex, end]),
    ]
    invalid_geometries = [
        None,
        b"",
        b"\x07junk!",
        encode_linestring_wkb([]),
        encode_multilinestring_wkb([]),
        encode_linestring_wkb([start, end])[:-3],
        encode_linestring_wkb([start, (200.0, 40.0)]),
        encode_linestring_wkb([start, (-74.0, float("nan"))]),
        struct.pack("<BIdd", 1, 1, *start),
    ]
    return make_link(
        link_id,
        start_node,
        end_node,
        rng.choice(
            [
                "Main St",
                "MAIN  ST",
                " main\tst",
                "Straße 1",
                "STRASSE1",
                "Main St",
                None,
                "",
                " ",
            ]
        ),
        rng.choice(
            ["B", "B", "b ", "F", "FWD", "1", " t", "REV", "2", "F\t", "N", None]
        ),
        geometry_wkb=rng.choice(
            valid_geometries if rng.random() < 0.85 else invalid_geometries
        ),
        ref_in_id=start_node if rng.random() < 0.97 else None,
        func_class=rng.choice(["4", "5", "5", None]),
        l_postcode=rng.choice(["01001", "01002", "", None]),
        to_lanes=rng.choice([1, 2, None]),
    )


def make_edge_case_links(rng: random.Random) -> list[dict]:
    links = [random_link(rng, link_id) for link_id in range(-5, 320)]
    links += make_street_links(
        990, [50, 51, 52, 53, 50], "TWO RINGS", "B"
    ) + make_street_links(1000, [60, 61, 62, 60], "TWO RINGS")
    links += make_street_links(
        1100, [70, 71, 72, 73, 74, 72], "RING WITH STEM"
    ) + make_street_links(1110, [80, 81, 82, 80], "RING WITH STEM")
    links += make_street_links(1200, list(range(100, 170)), "LONG RD", "B") + [
        make_link(1300, 90, 90, "LOOP", "B")
    ]
    return links + rng.sample(links, 40)


def make_edge_case_updates(rng: random.Random) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(1000), 90):
        change_type = rng.choice(["ADD", "CHANGE", "DELETE", "delete"])
        link_id = rng.choice([*range(300, 335), 1001, 1230])
        record = (
            {"link_id": link_id}
            if change_type == "DELETE"
            else random_link(rng, link_id)
        )
        published_at = datetime(2025, 9, 1 + rng.randrange(3))
        updates.append(
            {
                "update_id": update_id,
                "change_type": change_type,
                "published_at": published_at,
                **record,
            }
        )
    return updates + rng.sample(updates, 15)


def make_edge_case_counts(rng: random.Random) -> list[dict]:
    rows = []
    for route in [
        "A13",
        "S87",
        "U43",
        "a13",
        "A13 ",
        "FLAT",
        "LATE",
        "SILENT",
        None,
        *(f"R{n}" for n in range(11)),
    ]:
        for day_offset in range(0 if route == "LATE" else -24, 20):
            iso_date = (date(2023, 9, 24) + timedelta(day_offset)).isoformat()
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                riders = rng.choice(
                    [None, -1, 0, 9000, *(rng.randrange(100, 400) for _ in range(20))]
                )
                is_fare_free = int(route in ("A13", "S87", "U43") and day_offset >= 0)
                rows.append(
                    {
                        "route_id": route,
                        "service_date": rng.choice(
                            [
                                None,
                                "9/24/2023",
                                "2023-09-31",
                                f"{iso_date}\n",
                                *[iso_date] * 60,
                            ]
                        ),
                        "riders": {"FLAT": 7, "SILENT": None}.get(route, riders),
                        "is_fare_free": rng.choice(
                            [None, 1 - is_fare_free, *[is_fare_free] * 30]
                        ),
                    }
                )
    return rows + rng.sample(rows, 60)


def make_edge_case_revisions(rng: random.Random) -> list[dict]:
    daily_counts = rng.sample(make_edge_case_counts(rng), 90)
    revisions = [
        {
            **rng.choice(daily_counts),
            "revision_id": revision_id,
            "riders": rng.choice([None, 5, 50, 500]),
            "received_at": datetime(2023, 11, 1 + rng.randrange(3)),
        }
        for revision_id in rng.sample(range(1000), 200)
    ]
    return revisions + rng.sample(revisions, 30)


def make_edge_case_players(rng: random.Random) -> list[dict]:
    rows = [
        {
            "player_id": 4_400_000_000 + rng.randrange(70),
            "season": rng.choice([*SEASONS[:5], *SEASONS[6:], "2009-10", "summer"]),
            "player_name": rng.choice(['Zoë "Z" Ames', "", None]),
            "team": rng.choice(["AAA", "0", None]),
            "pos": rng.choice(["PG", "pg", "SF-SG", None]),
            "age": rng.choice([20, 31, None]),
            "minutes_played": rng.choice([None, -5, 0, 12, 2000]),
            **{
                share: rng.choice(
                    [None, float("nan"), *(rng.random() / 4 for _ in range(14))]
                )
                for share in SHARES
            },
        }
        for _ in range(400)
    ]
    singleton_group_rows = [
        {"player_id": 1, "season": "lone"},
        {"player_id": 2, "season": SEASONS[0], "pos": "C"},
    ]
    return rows + rng.sample(rows, 30) + singleton_group_rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "road_links": make_edge_case_links(rng),
        "road_link_updates": make_edge_case_updates(rng),
        "total_ridership": make_edge_case_counts(rng),
        "paid_ridership": make_edge_case_counts(rng),
        "ridership_revisions": make_edge_case_revisions(rng),
        "player_shooting": make_edge_case_players(rng),
    }


def encode_shp(shapes: list, shape_type: int = 3) -> bytes:
    """Encode shapes as a .shp file. Each shape is None, a point, or a list of polyline parts."""
    body = b""
    for record_number, shape in enumerate(shapes, 1):
        if shape is None:
            content = struct.pack("<i", 0)
        elif isinstance(shape, tuple):
            content = struct.pack("<idd", 1, *shape)
        else:
            *part_offsets, n_points = accumulate(map(len, shape), initial=0)
            content = struct.pack(
                f"<i32xii{len(shape)}i", 3, len(shape), n_points, *part_offsets
            )
            content += b"".join(
                struct.pack("<dd", *point) for part in shape for point in part
            )
        body += struct.pack(">ii", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, shape_type)
        + body
    )


def encode_dbf(
    field_widths: dict[str, int],
    records: list[tuple],
    encoding: str = "utf-8",
    deleted: tuple = (),
) -> bytes:
    """Encode records as a .dbf file of text fields. ``deleted`` lists the 1-based record numbers to mark as deleted."""
    data = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(field_widths),
        1 + sum(field_widths.values()),
    )
    data += (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), b"C", width)
            for name, width in field_widths.items()
        )
        + b"\r"
    )
    for record_number, record in enumerate(records, 1):
        data += b"*" if record_number in deleted else b" "
        data += b"".join(
            str(value).encode(encoding).ljust(width)
            for value, width in zip(record, field_widths.values())
        )
    return data + b"\x1a"
