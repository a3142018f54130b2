"""Brute-force reference implementations for verifying Spark logic that SQL can't express."""

import csv
import hashlib
import io
import re
import struct
from collections import defaultdict
from itertools import pairwise

import numpy as np


def walk(successor: dict, node) -> list:
    visited = {}
    while node is not None and node not in visited:
        visited[node], node = True, successor[node]
    return list(visited)


def cycles(successor: dict) -> dict:
    """Map each cycle's smallest node to its ordered nodes and whether it has an incoming edge from outside."""
    result = {}
    for node in successor:
        path = walk(successor, node)
        if successor[path[-1]] == node == min(path):
            result[node] = path, any(
                dst in path and src not in path for src, dst in successor.items()
            )
    return result


def covering_starts(successor: dict) -> list:
    isolated_cycle_starts = [
        node
        for node, (_, has_incoming) in cycles(successor).items()
        if not has_incoming
    ]
    return sorted(
        [*(successor.keys() - set(successor.values())), *isolated_cycle_starts]
    )


def build_successor_map(best_successors: list[dict]) -> dict:
    return {
        (row["link_id"], row["dir_code"]): row["next_link_id"]
        and (row["next_link_id"], row["next_dir_code"])
        for row in best_successors
    }


def chains(successor: dict, starts: list, from_node: dict) -> dict[str, list]:
    chains_by_id = {}
    for start in sorted(starts):
        path = walk(successor, start)
        hash_input = "-".join([from_node[start], *(link_id for link_id, _ in path)])
        chains_by_id.setdefault(hashlib.sha256(hash_input.encode()).hexdigest(), path)
    return chains_by_id


def find_connected_components(edges: list[tuple]) -> list[list[int]]:
    """Return the edge indices grouped by connected component."""
    edges_by_node, components = defaultdict(list), []
    for index, edge in enumerate(edges):
        for node in edge:
            edges_by_node[node].append(index)
    while edges_by_node:
        component = set()
        frontier = [next(iter(edges_by_node))]
        while frontier:
            for index in edges_by_node.pop(frontier.pop(), []):
                component.add(index)
                frontier += edges[index]
        components.append(sorted(component))
    return sorted(components)


def parse_wkb_parts(wkb: bytes) -> list[list[tuple[float, float]]] | None:
    """Parse a WKB LineString or MultiLineString into its parts. Return None for any other bytes."""
    stream = io.BytesIO(wkb)

    def read_header() -> tuple[str, int, int]:
        byte_order = {b"\0": ">", b"\1": "<"}[stream.read(1)]
        return byte_order, *struct.unpack(f"{byte_order}II", stream.read(8))

    def read_points(byte_order: str, type_code: int, count: int) -> list:
        if type_code != 2:
            raise KeyError(type_code)
        return [struct.unpack(f"{byte_order}dd", stream.read(16)) for _ in range(count)]

    try:
        header = read_header()
        parts = (
            [read_points(*read_header()) for _ in range(header[2])]
            if header[1] == 5
            else [read_points(*header)]
        )
    except (KeyError, struct.error):
        return None
    return None if stream.read() else parts


def parse_csv_records(text: str, fields) -> tuple[list[tuple], int]:
    """Return a CSV file's valid records and the number of rejected records."""
    records, n_rejected = [], 0
    try:
        for record in csv.reader(
            io.StringIO(text.removeprefix("\ufeff"), newline=""), strict=True
        ):
            records += [record] if record else []
    except csv.Error:
        n_rejected += bool(records)

    def cast_value(value: str, data_type: str):
        if value in ("", "NA", "N/A", "NaN", "NULL", "null"):
            return None
        if data_type == "string":
            return value
        if not re.fullmatch(r"[-.0-9]+", value):
            raise ValueError(value)
        limit = {"int": 2**31, "bigint": 2**63}.get(data_type)
        if limit and not -limit <= int(value) < limit:
            raise ValueError(value)
        return int(value) if limit else float(value)

    valid_rows = []
    for record in records[1:]:
        try:
            row = dict(zip(records[0], record, strict=True))
            valid_rows.append(
                tuple(
                    cast_value(row.get(field.header, ""), field.data_type)
                    for field in fields
                )
            )
        except ValueError:
            n_rejected += 1
    return valid_rows, n_rejected


def find_csv_rejects(text: str, fields) -> list[tuple[int, int, str, str]]:
    """Return (record start line, line number, reason, text) for every line of a file's rejected records."""
    records: list[list[tuple[int, str]]] = []
    in_quotes = False
    for line_no, line in enumerate(
        re.findall(r"[^\n]*\n|[^\n]+", text.removeprefix("\ufeff")), 1
    ):
        if in_quotes:
            records[-1].append((line_no, line))
        elif line.strip("\r\n"):
            records.append([(line_no, line)])
        in_quotes ^= line.count('"') % 2 == 1

    rejects = []
    for record in records[1:]:
        with_header = "".join(line for _, line in records[0] + record)
        if in_quotes and record is records[-1]:
            reason = "unclosed_quote"
        elif (
            len({len(row) for row in csv.reader(io.StringIO(with_header, newline=""))})
            > 1
        ):
            reason = "field_count"
        else:
            reason = parse_csv_records(with_header, fields)[1] and "bad_value"
        rejects += [
            (record[0][0], line_no, reason, re.sub(r"\r?\n\Z", "", line))
            for line_no, line in record
            if reason
        ]
    return rejects


def build_link_history(links: list[dict], updates: list[dict]) -> list[tuple]:
    """Build SCD Type 2 history by replaying each link's updates in order, closing a version when its record changes."""
    columns = [name for name in links[0] if name != "link_id"]
    history = {
        link["link_id"]: [[None, None, None, [link[name] for name in columns]]]
        for link in links
    }
    sorted_updates = sorted(
        updates, key=lambda update: (update["published_at"], update["update_id"])
    )
    for (link_id, published_at), update in {
        (row["link_id"], row["published_at"]): row for row in sorted_updates
    }.items():
        versions = history.setdefault(link_id, [])
        before = versions[-1][3] if versions and versions[-1][1] is None else None
        after = (
            None
            if update["change_type"] == "DELETE"
            else [update[name] for name in columns]
        )
        if before and after != before:
            versions[-1][1] = published_at
        if after and after != before:
            versions.append([published_at, None, update["update_id"], after])
    return [
        (id_, n, *meta, *record)
        for id_, versions in history.items()
        for n, (*meta, record) in enumerate(versions, 1)
    ]


def extract_segments(wkb: bytes) -> list[tuple]:
    return [
        segment
        for part in parse_wkb_parts(wkb)
        for segment in pairwise(part if len(part) > 1 else part * 2)
    ]


def find_nearest_roads(
    points: list[tuple], roads: dict[str, bytes], project_to_feet
) -> list[tuple]:
    """Return the nearest link, distance and offset for each point by checking every segment."""
    ids, starts, ends = zip(
        *(
            (link_id, *segment)
            for link_id in sorted(roads)
            for segment in extract_segments(roads[link_id])
        )
    )
    start, end, query_points = (
        np.array([1, 1j]) @ project_to_feet(*np.array(xy).T)
        for xy in (starts, ends, points)
    )
    ids, matches = np.array(ids), []

    def measure_segments(
        point: complex, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        length = np.abs(end - start)
        direction = (end - start) / np.maximum(length, 1e-300)
        segment_offset = np.clip(((point - start) * np.conj(direction)).real, 0, length)
        return (
            np.abs(start - point + direction * segment_offset),
            length.cumsum() - length + segment_offset,
        )

    for point in query_points:
        distance, _ = measure_segments(point, start, end)
        link_id = ids[np.argmax(distance <= distance.min() + 1e-4)]
        # Use extended precision: near a corner, very different offsets can have nearly equal distances.
        distance, offset = measure_segments(
            point, *(xy[ids == link_id].astype(np.clongdouble) for xy in (start, end))
        )
        nearest_index = np.argmax(distance <= distance.min() * (1 + 1e-17) + 1e-15)
        matches.append(
            (str(link_id), float(distance[nearest_index]), float(offset[nearest_index]))
        )
    return matches
