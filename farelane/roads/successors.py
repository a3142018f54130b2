"""Select the best successor for each edge.

A candidate must start at the edge's end node, share its street name, not return to its start node and, on unnamed
streets, stay within the turn limit. Candidates are ranked by same functional class, then smallest turn angle, then
greatest length, then smallest key.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    ceil,
    col,
    collect_list,
    element_at,
    expr,
    get,
    inline,
    lag,
    struct,
    transform,
    when,
)

from farelane.functions.compass import bearing, turn_angle
from farelane.operators.keyed import salt_skewed_join
from farelane.roads.edges import edge_key, split_edge_key
from farelane.roads.hubs import shortlist_candidates, turn_rank
from farelane.roads.rules import LENGTH_DIGITS, TURN_DIGITS, ChainRules
from farelane.sources.scratch import materialize

# Edge columns read by `best_successor_indices`.
SUCCESSOR_SELECTION_COLUMNS = (
    "name_norm",
    "from_node",
    "to_node",
    "func_class",
    "bearing_deg",
    "length_ft",
)

_HUB_LINKS_PER_PART = 128
_REQUIRED_SELECTION_COLUMNS = (
    "zone",
    "edge",
    "name_norm",
    "from_node",
    "to_node",
    "func_class",
    "bearing_deg",
)


def successor_candidates(
    edges: DataFrame, rules: ChainRules, hubs: DataFrame | None
) -> DataFrame:
    """Pair distinct ``edges`` with their candidates. The turn limit is in the join condition, so no edge is dropped.

    Join keys in ``hubs`` (see `farelane.roads.zones.SkewedKeys`) are salted to spread their pairs across tasks.
    """
    join_keys, candidate = ["node", "name_norm"], col("option")
    incoming = edges.selectExpr(
        "to_node as node",
        "name_norm",
        "link_id",
        "dir_code",
        "from_node",
        "func_class",
        "bearing_deg",
    )
    outgoing = edges.select(
        col("from_node").alias("node"),
        "name_norm",
        struct(edge_key().alias("edge"), "to_node", "func_class", "bearing_deg").alias(
            "option"
        ),
    )
    if hubs is not None:
        salt_counts = hubs.select(
            *join_keys, ceil(col("n_ends") / _HUB_LINKS_PER_PART).alias("n_parts")
        )
        (incoming, outgoing), join_keys = salt_skewed_join(
            incoming, outgoing, join_keys, salt_counts
        ), [*join_keys, "part"]
    outgoing = outgoing.withColumnsRenamed(
        {name: f"option_{name}" for name in join_keys}
    )
    key_conditions = [col(name) == col(f"option_{name}") for name in join_keys]
    # Force a sort-merge join: Spark underestimates the size of decoded edges and would broadcast a million of them.
    pairs = incoming.join(
        outgoing.hint("merge"),
        [*key_conditions, _is_valid_successor(candidate, rules.turn_limit)],
        "left",
    )
    return pairs.select(
        "link_id",
        "dir_code",
        *split_edge_key("option.edge", "next_"),
        F.round(_turn_angle_to(candidate), 3).alias("turn_angle"),
        _is_same_class(candidate).cast("int").alias("same_fc"),
    )


def with_candidates(
    ways: DataFrame,
    has_hubs: bool,
    turn_limits: Sequence[float],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate zoned ``ways`` to one row per ``edge``, with ``options`` and the columns in ``keep``.

    ``options`` lists outgoing edges at the edge's end node, including its best successor for each of ``turn_limits``.
    """
    columns = list(dict.fromkeys([*_REQUIRED_SELECTION_COLUMNS, *keep]))
    ways = ways.withColumn("edge", edge_key()).select(
        *columns, "is_allowed", "ends_at_hub", _reverse_edge().alias("back")
    )
    edges = _with_outgoing_edges(ways.filter("not ends_at_hub"))
    if has_hubs:
        edges = edges.unionByName(
            _with_shortlist(ways.filter("ends_at_hub"), turn_limits)
        )
    return edges.select(*columns, "options")


def best_option(rules: ChainRules) -> Column:
    """Return the key of the best successor in a row's ``options``, or null if none is valid."""

    def rank(candidate: Column) -> Column:
        class_key = [~_is_same_class(candidate)] if rules.prefer_same_class else []
        sort_key = struct(
            *class_key,
            turn_rank(_turn_angle_to(candidate)),
            candidate["shortness"],
            candidate["edge"].alias("edge"),
        )
        return when(_is_valid_successor(candidate, rules.turn_limit), sort_key)

    return array_min(transform("options", rank))["edge"]


def best_successor_indices(edges: pa.RecordBatch, rules: ChainRules) -> pa.Array:
    """Return the row index of each edge's best successor, or null. This is the in-memory version of `best_option`.

    ``edges`` must be distinct, sorted by key and cover complete junctions.
    """

    def dictionary_encode(*names: str) -> np.ndarray:
        codes = (
            pa.concat_arrays([edges[name] for name in names])
            .dictionary_encode()
            .indices
        )
        return codes.fill_null(-1).to_numpy().astype(np.int64).reshape(len(names), -1)

    (from_node, to_node), (street,), (func_class,) = (
        dictionary_encode("from_node", "to_node"),
        dictionary_encode("name_norm"),
        dictionary_encode("func_class"),
    )
    bearings = edges["bearing_deg"].to_numpy()
    is_named = np.asarray(pc.not_equal(edges["name_norm"], ""))
    from_junction = from_node * len(edges) + street
    to_junction = to_node * len(edges) + street
    # Sort each junction's candidates in tie-break order. Each iteration evaluates the next candidate for every edge.
    candidates = np.lexsort(
        (-np.rint(edges["length_ft"].to_numpy() * 10**LENGTH_DIGITS), from_junction)
    )
    cursor, stop = (
        np.searchsorted(from_junction[candidates], to_junction, side)
        for side in ("left", "right")
    )
    best = np.full(len(edges), -1)
    best_rank = np.full(len(edges), np.inf)
    rows = np.flatnonzero(cursor < stop)
    while rows.size:
        candidate = candidates[cursor[rows]]
        bearing_diff = np.abs(bearings[rows] - bearings[candidate])
        turn = np.minimum(bearing_diff, 360 - bearing_diff)
        rank = np.rint(turn * 10**TURN_DIGITS)
        if rules.prefer_same_class:
            rank += (
                360
                * 10**TURN_DIGITS
                * ((func_class[rows] != func_class[candidate]) | (func_class[rows] < 0))
            )
        is_valid = (to_node[candidate] != from_node[rows]) & (
            is_named[rows] | (turn <= rules.turn_limit)
        )
        is_better = is_valid & (rank < best_rank[rows])
        best[rows[is_better]], best_rank[rows[is_better]] = (
            candidate[is_better],
            rank[is_better],
        )
        cursor[rows] += 1
        rows = rows[cursor[rows] < stop[rows]]
    return pa.array(best, mask=best < 0)


def compare_rules(
    edges: DataFrame, rules: ChainRules, alternatives: Sequence[ChainRules]
) -> DataFrame:
    """For each alternative to ``rules``, count edges with a successor, with no predecessor and with a changed successor.

    ``edges`` must come from `with_candidates`, and edges ending at the same junction must share a zone.
    """
    all_rules = [*alternatives, rules]
    max_turn_limit = max(rule_set.turn_limit for rule_set in all_rules)
    # A named street with at most one candidate gives the same result under any rules.
    is_trivial = expr("name_norm != '' and size(options) <= 1")
    trivial_choices = array_repeat(get("options.edge", 0), len(all_rules))
    selections = (
        edges.withColumn(
            "options",
            F.filter(
                "options",
                lambda candidate: _is_valid_successor(candidate, max_turn_limit),
            ),
        )
        .withColumn(
            "choices",
            when(is_trivial, trivial_choices).otherwise(
                array(*map(best_option, all_rules))
            ),
        )
        .selectExpr(
            "zone", "choices", "posexplode(array_distinct(choices)) as (nth, next)"
        )
        .withColumn("own", element_at("choices", -1))
    )
    # Most edges have the same successor under all rules, so they remain one row, with a column per alternative.
    alternative_indices = range(len(alternatives))
    # Count each edge once, on its first exploded row (nth = 0).
    by_successor = selections.groupBy("zone", "next").agg(
        expr("count_if(nth = 0) as n_edges"),
        *(
            expr(f"count_if(choices[{i}] = next) as picked_{i}")
            for i in alternative_indices
        ),
        *(
            expr(
                f"count_if(nth = 0 and choices[{i}] is distinct from own) as changed_{i}"
            )
            for i in alternative_indices
        ),
    )
    totals_sql = ", ".join(
        f"""struct(
            {rule_set.turn_limit} as turn_limit,
            {rule_set.prefer_same_class} as prefer_same_class,
            zeroifnull(sum(picked_{i})) as n_linked,
            zeroifnull(sum(n_edges)) - count_if(picked_{i} > 0) as n_starts,
            zeroifnull(sum(changed_{i})) as n_changed)"""
        for i, rule_set in enumerate(alternatives)
    )
    return by_successor.selectExpr(f"array({totals_sql}) as totals").select(
        inline("totals")
    )


def _reverse_edge() -> Column:
    """Return a way's reverse edge as a struct, or null if not allowed. The first two fields are tie-breakers."""
    reverse_edge = struct(
        expr(f"-rint(length_ft * {10**LENGTH_DIGITS})").alias("shortness"),
        edge_key(expr("if(dir_code = 'F', 'T', 'F')")).alias("edge"),
        col("from_node").alias("to_node"),
        "func_class",
        bearing("end_lon", "end_lat", "start_lon", "start_lat").alias("bearing_deg"),
    )
    return when(col("is_allowed_back"), reverse_edge)


def _with_outgoing_edges(ways: DataFrame) -> DataFrame:
    """Return the distinct allowed edges, with the outgoing edges of their end junction as ``options``.

    Every link at a junction has a way that ends there, so reversing those ways gives all outgoing edges.
    Repartitioning by zone rather than by junction lets the subsequent zone traversal avoid another shuffle.
    """
    junction_window = Window.partitionBy("zone", "to_node", "name_norm").orderBy("edge")
    outgoing = collect_list("back").over(
        junction_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    with_outgoing = ways.repartition("zone").withColumns(
        {"options": outgoing, "previous": lag("edge").over(junction_window)}
    )
    return with_outgoing.filter("is_allowed and edge is distinct from previous").drop(
        "previous"
    )


def _with_shortlist(ways: DataFrame, turn_limits: Sequence[float]) -> DataFrame:
    hub_ways = materialize(ways.dropDuplicates(["edge"]), "spokes")
    incoming = hub_ways.filter("is_allowed")
    outgoing = hub_ways.filter("back is not null").selectExpr(
        "to_node", "name_norm", "back as option"
    )
    candidates = shortlist_candidates(incoming, outgoing, turn_limits)
    return incoming.join(
        candidates.groupBy("edge").agg(collect_list("option").alias("options")),
        "edge",
        "left",
    )


def _is_valid_successor(candidate: Column, turn_limit: float) -> Column:
    """Check that a candidate doesn't return to the edge's start node and, if unnamed, is within the turn limit.

    The first condition also excludes the edge's own link.
    """
    return (candidate["to_node"] != col("from_node")) & (
        (col("name_norm") != "") | (_turn_angle_to(candidate) <= turn_limit)
    )


def _turn_angle_to(candidate: Column) -> Column:
    return turn_angle(col("bearing_deg"), candidate["bearing_deg"])


def _is_same_class(candidate: Column) -> Column:
    return (col("func_class") == candidate["func_class"]).eqNullSafe(True)
