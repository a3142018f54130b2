import hashlib
import math
import random
import tracemalloc
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from farelane.plans import roads
from farelane.roads import chain_reports, connectivity, walks
from farelane.roads.dimension import refresh_dimension, release_from_table
from farelane.roads.edges import edge_table
from farelane.roads.links import standardize_links
from farelane.roads.network import RoadNetwork
from farelane.roads.rules import DEFAULT_RULES, ChainRules, PartitionSizes
from farelane.roads.zones import assign_zones_by_nodes
from farelane.sources.stored_table import StoredTable
from farelane.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import (
    encode_linestring_wkb,
    make_link,
    node_position,
    make_street_links,
)


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def load_edges_by_key(input_dir: str) -> dict:
    return {
        (row["link_id"], row["dir_code"]): row
        for row in fetch_sql_rows("directed_edges", input_dir)
    }


def expected_cycles(input_dir: str) -> list[tuple]:
    edges = load_edges_by_key(input_dir)
    successors = brute_force.build_successor_map(
        fetch_sql_rows("best_successor", input_dir)
    )
    return [
        (
            *key,
            edges[key]["name_norm"],
            len(path),
            sum(edges[member]["length_ft"] for member in path),
            is_entered,
        )
        for key, (path, is_entered) in brute_force.cycles(successors).items()
    ]


def build_network(spark, links: list[dict] | str, **settings) -> RoadNetwork:
    """Build a RoadNetwork from a list of link rows or a directory containing the road_links table."""
    if isinstance(links, str):
        return RoadNetwork(
            standardize_links(read_table(spark, links, "road_links")), **settings
        )
    return RoadNetwork(
        standardize_links(spark.createDataFrame(links, SCHEMAS["road_links"])),
        **settings,
    )


def collect_chains(
    spark, links: list[dict], rules: ChainRules = DEFAULT_RULES, **settings
) -> dict[str, str]:
    """Map each chain's space-separated edge sequence (e.g. "1F 2F") to its chain ID."""
    network = build_network(spark, links, rules=rules, **settings)
    rows = network.chains("link_id", "dir_code").orderBy("chain_id", "seq").collect()
    return {
        " ".join(row.link_id + row.dir_code for row in group): chain_id
        for chain_id, group in groupby(rows, key=lambda row: row.chain_id)
    }


def test_chains_for_synthetic_streets(spark):
    links = [
        *make_street_links(1, [1, 2, 3, 4], "two way", "B"),
        *[
            make_link(11, 1, 3, "merge"),
            make_link(12, 2, 3, "merge"),
            make_link(13, 3, 4, "MERGE "),
        ],
        *make_street_links(21, [1, 2, 3, 10, 2], "ring with stem"),
        *make_street_links(98, [1, 2, 9, 1], "ring"),
        *[make_link(41, 1, 2, "there and back"), make_link(42, 2, 1, "there and back")],
        *[make_link(51, 1, 2, "flip", "F"), make_link(52, 3, 2, "flip", "T")],
        *make_street_links(61, [1, 2, 3, 10], None),
        make_link(71, 5, 5, "loop", "B"),
    ]
    chains = collect_chains(spark, links)
    assert set(chains) == {
        "1F 2F 3F",
        "3T 2T 1T",
        "11F 13F",
        "12F 13F",
        "21F 22F 23F 24F",
        "100F 98F 99F",
        "41F",
        "42F",
        "51F 52T",
        "61F 62F",
        "63F",
        "71F",
    }
    assert chains["3T 2T 1T"] == hashlib.sha256(b"4-3-2-1").hexdigest()


def test_chain_rules_control_successor_selection_at_fork(spark):
    fork_links = [
        make_link(1, 1, 2, None, func_class="5"),
        make_link(2, 2, 3, None, func_class="4"),
        make_link(3, 2, 9, None, func_class="5"),
    ]
    assert set(collect_chains(spark, fork_links)) == {"1F 2F", "3F"}
    assert set(collect_chains(spark, fork_links, ChainRules(turn_limit=100))) == {
        "1F 3F",
        "2F",
    }
    assert set(
        collect_chains(
            spark, fork_links, ChainRules(turn_limit=100, prefer_same_class=False)
        )
    ) == {"1F 2F", "3F"}


def test_direction_codes_are_configurable(spark):
    raw_df = spark.createDataFrame(
        [make_link(1, 1, 2, code=" up"), make_link(2, 1, 2, code="B")],
        SCHEMAS["road_links"],
    )
    edges_df = edge_table(raw_df, ChainRules(forward_codes=(), reverse_codes=("UP",)))
    assert_same_rows(
        edges_df.select("link_id", "dir_code", "from_node"), [("1", "T", "2")]
    )


@pytest.mark.parametrize(
    ("source", "sizes"),
    [
        ("data_dir", PartitionSizes(street_links=20, zone_digits=2)),
        ("odd_dir", PartitionSizes(street_links=0, zone_digits=1)),
        ("odd_dir", PartitionSizes(street_links=8, zone_digits=0, hub_links=3)),
    ],
)
def test_chains_stitched_from_small_zones(spark, request, source, sizes):
    input_dir = request.getfixturevalue(source)
    mileposts_df = chain_reports.mileposts(
        build_network(spark, input_dir, sizes=sizes), edges_per_bucket=7
    )
    assert_matches_sql(mileposts_df, "chain_mileposts", input_dir, slack=1e-6)


@pytest.mark.parametrize(
    "rules",
    [ChainRules(turn_limit=100), ChainRules(turn_limit=10, prefer_same_class=False)],
)
def test_chains_follow_successors_under_custom_rules(spark, odd_dir, rules):
    network = build_network(spark, odd_dir, rules=rules)
    successors = {
        (row.link_id, row.dir_code): row[-2:] for row in network.successors().collect()
    }
    for _, rows in groupby(
        sorted(network.chains("link_id", "dir_code").collect()),
        lambda row: row.chain_id,
    ):
        chain = [row[2:] for row in rows]
        assert [successors[edge] for edge in chain[:-1]] == chain[1:]
        assert successors[chain[-1]] in [(None, None), *chain]


def test_seeds_and_cycles_stitched_from_small_zones(spark, odd_dir):
    network = build_network(
        spark, odd_dir, sizes=PartitionSizes(street_links=0, zone_digits=0)
    )
    assert_matches_sql(network.seeds(), "chain_seeds", odd_dir)
    assert_same_rows(network.cycles(), expected_cycles(odd_dir), slack=1e-6)


def test_self_loop_keeps_both_directions_when_only_one_continues_into_another_zone(
    spark,
):
    self_loop = make_link(
        1,
        2,
        2,
        None,
        "B",
        geometry_wkb=encode_linestring_wkb([node_position(1), node_position(2)]),
    )
    chains = collect_chains(
        spark,
        [self_loop, make_link(2, 2, 3, None)],
        sizes=PartitionSizes(street_links=0, zone_digits=0),
    )
    assert set(chains) == {"1F 2F", "1T"}


def test_long_street_traversal_does_not_copy_all_geometries_at_once():
    n_edges = 150_000
    points = [node_position(node) for node in range(12)]
    keys = [f"{n}\0T" for n in range(n_edges)]
    constants = {
        "is_inlet": False,
        "name_norm": "ELMST",
        "from_node": "0",
        "geometry_wkb": encode_linestring_wkb(points),
    }
    columns = {name: pa.repeat(value, n_edges) for name, value in constants.items()}
    block = pa.record_batch(columns | {"edge": keys, "next": [*keys[1:], None]})
    peak_arrow_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    n_visited = 0
    tracemalloc.start()
    try:
        for batch in walks._walk_block(block, ["geometry_wkb"]):
            assert batch["seq"][0].as_py() == n_visited + 1
            assert batch["geometry_wkb"].unique().to_pylist() == [
                encode_linestring_wkb(points[::-1])
            ]
            peak_arrow_bytes, n_visited = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            ), n_visited + len(batch)
        peak_numpy_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        n_visited == n_edges and peak_arrow_bytes + peak_numpy_bytes < 2 * block.nbytes
    )


def test_hub_search_selects_same_successors_as_pairwise_comparison(spark):
    rng, links, centre = random.Random(3), [], (-74.0, 0.0)
    for link_id in range(900):
        # Many spokes have equal or nearly equal headings, or lie exactly at the turn limit; some are parallel edges.
        heading = rng.choice([rng.uniform(0, 360), 0, 135, 180, 270])
        heading += rng.choice([0, 1e-9, 2e-6]) * rng.uniform(-1, 1)
        radius = rng.choice([0.001, 0.002])
        endpoint = (
            centre[0] + radius * math.sin(math.radians(heading)),
            radius * math.cos(math.radians(heading)),
        )
        spoke = make_link(
            link_id,
            0,
            rng.choice([0, 1, 1, 2, link_id]),
            rng.choice(["HUB", None]),
            rng.choice("BFT"),
        )
        links.append(
            {
                **spoke,
                "geometry_wkb": encode_linestring_wkb([centre, endpoint]),
                "func_class": rng.choice(["1", "2", None]),
            }
        )
    links += [
        make_link(1000 + n, 500, 501, "PARALLEL", "B") for n in range(30)
    ] + make_street_links(2000, [1, 2, 3, 4], "HUB")
    pairwise_network, hub_network = (
        build_network(spark, links, sizes=PartitionSizes(hub_links=size))
        for size in (10_000, 16)
    )

    assert_same_rows(hub_network.successors(), pairwise_network.successors().collect())
    assert_same_rows(
        hub_network.settings_sweep([0, 45]),
        pairwise_network.settings_sweep([0, 45]).collect(),
    )


def test_successors_match_sql_when_every_junction_is_a_hub(spark, odd_dir):
    successors_df = build_network(
        spark, odd_dir, sizes=PartitionSizes(hub_links=1)
    ).successors()
    assert_matches_sql(successors_df, "best_successor", odd_dir)


def test_hub_candidates_are_distributed_across_partitions(spark):
    spokes = [
        make_link(link_id, link_id, 0, "HUB", "FT"[link_id % 2])
        for link_id in range(1, 4001)
    ]
    partition_counts = (
        build_network(spark, spokes)
        .candidates()
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == 2000 * 2000 + 2000 and max(sizes) < sum(sizes) / 3


def test_candidates_and_geometries_are_independent_of_chunk_size(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("farelane.roads.successors._HUB_LINKS_PER_PART", 2)
    candidates_df = build_network(
        spark, odd_dir, sizes=PartitionSizes(hub_links=3)
    ).candidates()
    assert_matches_sql(candidates_df, "successor_candidates", odd_dir)
    geometries_df = chain_reports.build_chain_geometries(
        build_network(spark, odd_dir), edges_per_stretch=1
    )
    assert_same_rows(geometries_df, roads.chain_geometries(spark, odd_dir).collect())


def test_zone_size_is_bounded_for_non_numeric_node_ids(spark):
    edges_df = spark.range(50_000).selectExpr(
        "id link_id", "conv(id, 10, 36) to_node", "'0' from_node", "'MAIN' name_norm"
    )
    assert (
        assign_zones_by_nodes(edges_df, None, zone_digits=2)
        .groupBy("zone")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 111
    )


def test_dimension_refresh_collects_counts_and_decodes_geometry_in_one_pass(
    spark, odd_dir, tmp_path, monkeypatch, capsys
):
    class PlanPrintingTable(StoredTable):
        def overwrite(self, df) -> None:
            df.explain()
            super().overwrite(df)

    monkeypatch.delattr("farelane.roads.network.with_geometry_problem")
    monkeypatch.delattr(StoredTable, "read")
    release = release_from_table(read_table(spark, odd_dir, "road_links"))
    counts = refresh_dimension(release, PlanPrintingTable(spark, str(tmp_path)))
    assert_same_rows([counts], fetch_sql_rows("road_dimension_run_counts", odd_dir))
    plan = capsys.readouterr().out
    assert [
        plan.count(operator)
        for operator in ("FileScan", "ArrowEvalPython", "MapInArrow", "Exchange")
    ] == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "sizes",
    [
        PartitionSizes(street_links=20, zone_digits=1, hub_links=6),
        PartitionSizes(street_links=0),
    ],
)
def test_stitching_preserves_link_counts_and_mixed_direction_chains(
    spark, odd_dir, sizes
):
    network = build_network(spark, odd_dir, sizes=sizes, counts_links=True)
    mixed_chain_ids = {
        row.chain_id for row in network.chains("is_mixed").collect() if row.is_mixed
    }
    assert mixed_chain_ids == {
        row["chain_id"] for row in fetch_sql_rows("chain_mixed_directions", odd_dir)
    }
    assert (
        network.link_counts()
        == tuple(fetch_sql_rows("road_dimension_run_counts", odd_dir)[0].values())[:2]
    )


def test_chains_with_all_cycles_cover_every_link(spark, tables):
    edges = load_edges_by_key(tables)
    successors = brute_force.build_successor_map(
        fetch_sql_rows("best_successor", tables)
    )
    from_nodes = {key: edge["from_node"] for key, edge in edges.items()}
    expected = [
        (
            chain_id,
            seq,
            edges[key]["name_norm"],
            *key,
            from_nodes[key],
            edges[key]["to_node"],
        )
        for chain_id, path in brute_force.chains(
            successors, brute_force.covering_starts(successors), from_nodes
        ).items()
        for seq, key in enumerate(path, 1)
    ]
    assert {row[3] for row in expected} == {link_id for link_id, _ in edges}
    assert_same_rows(roads.road_chains_all_cycles(spark, tables), expected)


def test_successor_cycles(spark, tables):
    assert_same_rows(
        roads.successor_cycles(spark, tables), expected_cycles(tables), slack=1e-6
    )


def test_chain_geometries(spark, tables):
    chain_points = defaultdict(list)
    for row in sorted(
        fetch_sql_rows("road_dimension", tables), key=lambda row: row["sequence"]
    ):
        chain_points[row["chain_id"]] += [
            point
            for part in brute_force.parse_wkb_parts(row["geometry"])
            for point in part
        ]
    lines = {
        chain_id: [point for point, _ in groupby(line)]
        for chain_id, line in chain_points.items()
    }
    lines = {
        chain_id: line if len(line) > 1 else line * 2
        for chain_id, line in lines.items()
    }
    expected = [
        (chain_id, len(line), encode_linestring_wkb(line))
        for chain_id, line in lines.items()
    ]
    assert_same_rows(roads.chain_geometries(spark, tables), expected)


def test_street_components(spark, tables):
    links = list(
        {edge["link_id"]: edge for edge in load_edges_by_key(tables).values()}.values()
    )
    endpoints = [
        ((row["from_node"], row["name_norm"]), (row["to_node"], row["name_norm"]))
        for row in links
    ]
    expected = []
    for component in brute_force.find_connected_components(endpoints):
        street_id = min(links[i]["link_id"] for i in component)
        expected += [
            (links[i]["link_id"], links[i]["name_norm"], street_id, len(component))
            for i in component
        ]
    assert_same_rows(roads.street_components(spark, tables), expected)


def test_network_components(spark, tables):
    links = list(
        {edge["link_id"]: edge for edge in load_edges_by_key(tables).values()}.values()
    )
    endpoints = [(row["from_node"], row["to_node"]) for row in links]
    expected = []
    for component in brute_force.find_connected_components(endpoints):
        nodes = {node for i in component for node in endpoints[i]}
        expected.append(
            (
                min(nodes),
                len(nodes),
                len(component),
                sum(links[i]["length_ft"] for i in component) / 5280,
            )
        )
    assert_same_rows(roads.network_components(spark, tables), expected)
    small_blocks_df = connectivity.network_components(
        standardize_links(read_table(spark, tables, "road_links")), block_rows=150
    )
    assert_same_rows(small_blocks_df, expected)
