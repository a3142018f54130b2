"""Test the graph operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.operators.block_paths import BlockPaths
from farelane.operators.components import with_components
from farelane.operators.paths import SuccessorGraph
from tests import brute_force
from tests.compare import assert_same_rows


def random_successor_graph(rng: random.Random, with_cycles: bool) -> list[int | None]:
    """Generate paths, trees and, optionally, cycles with and without tails. Each component has consecutive node IDs."""
    successor = []
    for size in [
        1,
        1,
        2,
        2,
        3,
        5,
        8,
        16,
        17,
        33,
        70,
        *(rng.randrange(1, 25) for _ in range(12)),
    ]:
        for topology in (
            ("path", "tree", "ring", "stem") if with_cycles else ("path", "tree")
        ):
            first, last = len(successor), len(successor) + size - 1
            max_step = 4 if topology == "tree" else 1
            successor += [
                min(last, node + rng.randint(1, max_step))
                for node in range(first, last)
            ]
            successor.append(
                {"ring": first, "stem": rng.randint(first, last)}.get(topology)
            )
    return successor


@pytest.mark.parametrize("with_cycles", [True, False])
def test_successor_graph_walks_and_cycles_match_brute_force(spark, with_cycles):
    rng = random.Random(13)
    successor = dict(enumerate(random_successor_graph(rng, with_cycles)))
    node_sizes = {node: rng.randint(1, 9) for node in successor}
    rows = [
        (node, next_node, node_sizes[node], node)
        for node, next_node in successor.items()
    ]
    graph = SuccessorGraph(
        spark.createDataFrame(rows, "node int, next int, size bigint, label int")
    )

    assert_same_rows(
        graph.sources(),
        [(node,) for node in successor.keys() - set(successor.values())],
    )
    assert_same_rows(
        graph.cycles(),
        [
            (node, has_tail)
            for node, (_, has_tail) in brute_force.cycles(successor).items()
        ],
    )

    walks = {
        start: brute_force.walk(successor, start)
        for start in brute_force.covering_starts(successor)
    }
    starts_df = spark.createDataFrame(
        [(start, start, 0) for start in walks], "start int, node int, offset bigint"
    )
    expected = [
        (start, node, offset)
        for start, walk in walks.items()
        for node, offset in zip(walk, accumulate(map(node_sizes.get, walk), initial=0))
    ]
    assert_same_rows(graph.follow(starts_df), expected)


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.lists(st.integers(0, size), min_size=size, max_size=size)
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_block_paths_walks_and_cycles_match_brute_force(pointers):
    successor = {
        node: None if next_node == len(pointers) else next_node
        for node, next_node in enumerate(pointers)
    }
    graph = BlockPaths(np.array(pointers))

    (paths,) = graph.follow(np.arange(len(pointers)))
    walks = [list(members) for members in np.split(paths.members, paths.bounds[1:-1])]
    assert walks == [brute_force.walk(successor, start) for start in successor]
    cycle_head_by_node = {
        node: head
        for head, (nodes, _) in brute_force.cycles(successor).items()
        for node in nodes
    }
    assert dict(zip(graph.on_cycles, graph.cycle_heads)) == cycle_head_by_node


@pytest.mark.parametrize(
    ("block_rows", "is_local"), [(10_000, True), (150, True), (100, False)]
)
def test_connected_components_are_independent_of_block_boundaries(
    spark, block_rows, is_local
):
    rng = random.Random(block_rows)
    edges = [(n, n + 1) for n in range(400)] + [(1000, 1000 + n) for n in range(400)]
    edges += [
        (rng.randrange(2000, 2700), rng.randrange(2000, 2700)) for _ in range(400)
    ]
    rows = [
        (edge_id, str(u), str(v), u if is_local else rng.randrange(10**6))
        for edge_id, (u, v) in enumerate(edges)
    ]
    edges_df = spark.createDataFrame(rows, "number int, u string, v string, place int")

    components = defaultdict(list)
    for row in (
        with_components(edges_df, len(rows), block_rows).orderBy("number").collect()
    ):
        components[row.component].append(row.number)
    assert sorted(components.values()) == brute_force.find_connected_components(edges)
