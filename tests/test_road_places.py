"""Tests for routing, crossings, snapping and link history against simple reference implementations."""

import random
import re
import struct
from fractions import Fraction
from itertools import combinations, product

import pytest
from farelane.plans import roads
from farelane.roads.crossings import find_crossings_without_node
from farelane.roads.history import merge_into_history, initialize_history
from farelane.roads.links import standardize_links
from farelane.roads.routes import routes_to_highways
from farelane.roads.snapping import snap_to_roads
from farelane.sources.scratch import materialize
from farelane.sources.stored_table import StoredTable
from farelane.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.made_up import (
    encode_linestring_wkb,
    make_link,
    encode_multilinestring_wkb,
    make_street_links,
    write_tables,
)


def read_standard_links(spark, input_dir: str):
    return standardize_links(read_table(spark, input_dir, "road_links"))


def load_roads_with_edges(spark, input_dir: str) -> dict:
    edge_link_ids = {
        edge["link_id"] for edge in fetch_sql_rows("directed_edges", input_dir)
    }
    return {
        row.link_id: row
        for row in read_standard_links(spark, input_dir).collect()
        if row.link_id in edge_link_ids
    }


def assert_shortest_paths(routes: list, edges: list[dict]) -> None:
    """Assert that no edge can be relaxed and that each path reaches its reported highway node at the reported distance."""
    route_by_node = {row.node_id: row for row in routes}
    edge_by_key = {(e["link_id"], e["dir_code"]): e for e in edges}
    highway_nodes = {e["from_node"] for e in edges if e["func_class"] == "1"}
    assert len(route_by_node) == len(routes) and route_by_node.keys() == {
        e[end] for e in edges for end in ("from_node", "to_node")
    }
    assert all(
        route_by_node[node][1:] == (0, node, None, None) for node in highway_nodes
    )
    for e in (e for e in edges if route_by_node[e["to_node"]].distance_ft is not None):
        assert (
            route_by_node[e["from_node"]].distance_ft
            <= route_by_node[e["to_node"]].distance_ft + e["length_ft"] + 1e-4
        )
    for start in (row for row in routes if row.distance_ft is not None):
        node, distance_ft, visited = start.node_id, 0, set()
        while node not in highway_nodes:
            next_edge = edge_by_key[
                route_by_node[node].next_link_id, route_by_node[node].next_dir_code
            ]
            assert next_edge["from_node"] == node not in visited
            visited.add(node)
            node, distance_ft = (
                next_edge["to_node"],
                distance_ft + next_edge["length_ft"],
            )
        assert (node, distance_ft) == (
            start.highway_node_id,
            pytest.approx(start.distance_ft, abs=1e-5),
        )


def find_segment_intersections(a, b, c, d) -> list[tuple]:
    """Return the intersection of segments ab and cd, or the endpoints of their overlap, using exact arithmetic."""

    def cross_product(p, q, r):
        return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])

    points = [a, b, c, d]
    if cross_product(c, d, a) != cross_product(c, d, b):
        t = Fraction(
            cross_product(c, d, a), cross_product(c, d, a) - cross_product(c, d, b)
        )
        points = (
            [(a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))]
            if 0 <= t <= 1
            else []
        )
    return [
        r
        for r in points
        if all(
            cross_product(p, q, r) == 0 and min(p, q) <= r <= max(p, q)
            for p, q in ((a, b), (c, d))
        )
    ]


@pytest.mark.parametrize("source", ["data_dir", "empty_dir"])
def test_routes_to_highways_are_shortest(spark, request, source):
    input_dir = request.getfixturevalue(source)
    assert_shortest_paths(
        roads.shortest_routes_to_highways(spark, input_dir).collect(),
        fetch_sql_rows("directed_edges", input_dir),
    )


def test_routes_span_blocks_and_avoid_zero_length_cycles(spark, tmp_path):
    rng = random.Random(1)
    zero_length_wkb = encode_linestring_wkb([(-74.0, 40.7)] * 2)
    links = [
        make_link(n, rng.randrange(25), rng.randrange(25), code=rng.choice("BFT"))
        for n in range(45)
    ]
    links += [
        {**row, "geometry_wkb": zero_length_wkb}
        for row in make_street_links(100, [3, 50, 51, 52, 3], "RING", "B")
    ]
    links += [
        make_link(200, 1, 60, func_class="1"),
        make_link(201, 20, 61, func_class="1"),
        make_link(202, 70, 71),
        links[0],
    ]
    input_dir = write_tables(tmp_path, {"road_links": links})
    routes = routes_to_highways(
        read_standard_links(spark, input_dir), block_rows=40
    ).collect()
    assert_shortest_paths(routes, fetch_sql_rows("directed_edges", input_dir))
    assert ("70", None, None, None, None) in routes


def test_routing_iteration_does_not_shuffle_edges_or_rewrite_all_routes(
    spark, tmp_path, monkeypatch, capsys
):
    links = [
        make_link(
            n,
            n,
            n + 1,
            code="B",
            geometry_wkb=encode_linestring_wkb([(n / 99, 0), ((n + 1) / 99, 0)]),
        )
        for n in range(300)
    ]
    input_dir = write_tables(
        tmp_path, {"road_links": [{**links[0], "func_class": "1"}, *links[1:]]}
    )
    written_row_counts = []

    def materialize_spy(df, label: str):
        df.explain()
        materialized_df = materialize(df, label)
        plan = capsys.readouterr().out
        if edges_subplan := re.search(
            r"FlatMapCoGroupsInArrow.*?Scan", plan, re.DOTALL
        ):
            assert "Exchange" not in edges_subplan[0]
            written_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("farelane.roads.routes.materialize", materialize_spy)
    routes = routes_to_highways(
        read_standard_links(spark, input_dir), block_rows=150
    ).collect()
    assert_shortest_paths(routes, fetch_sql_rows("directed_edges", input_dir))
    assert len(written_row_counts) > 3 and sum(written_row_counts) < 1.2 * len(routes)


@pytest.mark.parametrize("segments_per_part", [5000, 20])
def test_crossings_match_brute_force_segment_comparison(
    spark, odd_dir, segments_per_part
):
    links = load_roads_with_edges(spark, odd_dir)
    expected = []
    grid_segments = {
        link_id: [
            [(round(x * 1e7), round(y * 1e7)) for x, y in segment]
            for segment in brute_force.extract_segments(row.geometry_wkb)
        ]
        for link_id, row in links.items()
    }
    for left_id, right_id in combinations(sorted(links), 2):
        if not {links[left_id].ref_in_id, links[left_id].nref_in_id} & {
            links[right_id].ref_in_id,
            links[right_id].nref_in_id,
        }:
            intersections = [
                point
                for a, b in product(grid_segments[left_id], grid_segments[right_id])
                for point in find_segment_intersections(*a, *b)
            ]
            expected += [
                (left_id, right_id, x / 1e7, y / 1e7, False)
                for x, y in sorted(intersections)[:1]
            ]
    assert_same_rows(
        find_crossings_without_node(
            read_standard_links(spark, odd_dir), segments_per_part
        ),
        expected,
        1e-14,
        0,
    )


def test_bridge_spanning_full_coordinate_range_is_grade_separated(spark):
    links = [
        make_link(
            9,
            1,
            2,
            geometry_wkb=encode_linestring_wkb([(180.0, 90.0), (-180.0, -90.0)]),
            bridge="Y",
        ),
        make_link(
            10,
            3,
            4,
            geometry_wkb=encode_linestring_wkb([(-180.0, 90.0), (180.0, -90.0)]),
        ),
        make_link(
            11,
            5,
            6,
            geometry_wkb=encode_multilinestring_wkb(
                [[(20.0, -10.0)], [(20.0, 30.0), (20.0, 40.0)]]
            ),
            tunnel="y",
        ),
    ]
    crossings_df = find_crossings_without_node(
        standardize_links(spark.createDataFrame(links, SCHEMAS["road_links"]))
    )
    assert_same_rows(
        crossings_df, [("10", "9", 0.0, 0.0, True), ("10", "11", 20.0, -10.0, False)]
    )


def test_empty_network_has_no_crossings_and_leaves_features_unsnapped(spark, empty_dir):
    features_df = spark.createDataFrame(
        [(1, encode_linestring_wkb([(-74.0, 40.7)]))], "number int, geometry_wkb binary"
    )
    assert_same_rows(
        snap_to_roads(features_df, read_standard_links(spark, empty_dir)),
        [(1, None, None, None)],
    )
    assert_same_rows(roads.crossings_without_junction(spark, empty_dir), [])


def test_history_handles_late_and_duplicate_updates(spark, odd_dir, tmp_path):
    history_table = StoredTable(spark, str(tmp_path))
    links_df, updates_df = (
        read_table(spark, odd_dir, name) for name in ("road_links", "road_link_updates")
    )
    # Generate enough updates for one link to span several buckets. Two thirds of them are no-ops.
    timestamp_expr = "timestamp_ntz'2025-09-01' + make_dt_interval(0, int(id))"
    metadata_exprs = "id + 5000", "if(id % 30 < 3, 'DELETE', 'CHANGE')", timestamp_expr
    hot_key_df = (
        links_df.filter("link_id = 1200")
        .limit(1)
        .selectExpr("explode(sequence(3, 600)) as id", "*")
    )
    columns = [
        "if(id < 6, to_lanes, int(id / 3))" if name == "to_lanes" else name
        for name in links_df.columns
    ]
    updates_df = updates_df.union(hot_key_df.selectExpr(*metadata_exprs, *columns))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        initialize_history(history_table, links_df)
        for batch_filter in ("update_id % 2 = 0", "update_id % 4 != 0"):
            merge_into_history(history_table, updates_df.filter(batch_filter))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = brute_force.build_link_history(
        *(df.toArrow().to_pylist() for df in (links_df, updates_df))
    )
    assert_same_rows(history_table.read(), expected)
