"""Find successor candidates at hubs: junctions too large for an all-pairs join of incoming and outgoing edges.

A hub is usually a placeholder node id shared by many links. The search uses branch and bound: outgoing edges are
bucketed into sectors by bearing, and each incoming edge prunes the sectors that cannot contain its smallest turn. The
remaining sectors are subdivided until all edges in a sector have the same turn rank, so that its best edge can
represent it. Only edges that cannot be selected are pruned, so the result is exact. The cost is linear in hub size.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exists,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    struct,
    when,
)

from farelane.functions.compass import turn_angle
from farelane.operators.keyed import join_group_aggregates
from farelane.roads.rules import TURN_DIGITS
from farelane.sources.scratch import materialize_with_metrics

# Each incoming edge searches two candidate pools: all outgoing edges, and those of its own functional class.
_POOL_KEY = ["to_node", "name_norm", "pool"]
_SECTOR_FANOUT = 16


def turn_rank(turn: Column) -> Column:
    """Scale and round a turn angle to a whole number for ranking."""
    return rint(turn * 10**TURN_DIGITS)


def shortlist_candidates(
    incoming: DataFrame, outgoing: DataFrame, turn_limits: Sequence[float]
) -> DataFrame:
    """Pair each incoming ``edge`` with a shortlist of outgoing edges, one per row in ``option``.

    The shortlist includes the best overall and best same-class candidates, with no turn limit and under each limit.
    """
    outgoing = _explode_pools(outgoing, "option.func_class")
    search_columns = [*_POOL_KEY, "edge", "from_node", "bearing_deg"]
    # ``assured`` is an upper bound on the rank of the edge's best available turn.
    frontier = _explode_pools(incoming, "func_class").selectExpr(
        *search_columns, "0L as parent", "double('inf') as assured"
    )
    candidates = []
    for depth in count(1):
        sectors = join_group_aggregates(
            frontier, _summarize_sectors(outgoing, depth), [*_POOL_KEY, "parent"]
        )
        sectors = _prune_sectors(sectors, turn_limits).select(
            *search_columns, "sector", "assured", "option", "is_settled"
        )
        sectors, metrics = materialize_with_metrics(
            sectors, "sectors", settled=count_if("is_settled")
        )
        candidates.append(sectors.filter("is_settled").select("edge", "option"))
        if metrics["settled"] == metrics["n_rows"]:
            return reduce(DataFrame.union, candidates)
        frontier = sectors.filter("not is_settled").selectExpr(
            *search_columns, "sector as parent", "assured"
        )


def _explode_pools(edges: DataFrame, class_column: str) -> DataFrame:
    return edges.withColumn(
        "pool",
        expr(f"explode(array_compact(array('all', 'class ' || {class_column})))"),
    )


def _summarize_sectors(outgoing: DataFrame, depth: int) -> DataFrame:
    """Aggregate each non-empty sector to its lowest- and highest-bearing edges and its two best edges.

    The two best edges end at different nodes, so at least one is not a U-turn.
    """

    def sector_expr(depth: int) -> str:
        # Scaling by powers of two is exact, so sectors nest and eventually separate any two distinct bearings.
        return f"floor(option.bearing_deg / 512 * {_SECTOR_FANOUT**depth}D)"

    sector_key = [*_POOL_KEY, "parent", "sector"]
    bucketed = outgoing.selectExpr(
        "*", f"{sector_expr(depth - 1)} as parent", f"{sector_expr(depth)} as sector"
    )
    heading = struct("option.bearing_deg", "option.to_node")
    sectors = bucketed.groupBy(*sector_key).agg(
        F.min(heading).alias("low"),
        F.max(heading).alias("high"),
        F.min("option").alias("best"),
    )
    return (
        join_group_aggregates(bucketed, sectors, sector_key)
        .groupBy(*sectors.columns)
        .agg(
            expr(
                "min(option) filter (where option.to_node != best.to_node) as runner_up"
            )
        )
    )


def _prune_sectors(sectors: DataFrame, turn_limits: Sequence[float]) -> DataFrame:
    """Keep the sectors that may contain an edge's smallest turn, and flag those that need no further subdivision."""
    end_turns = {
        end: turn_angle(col("bearing_deg"), col(f"{end}.bearing_deg"))
        for end in ("low", "high")
    }
    spans_bearing = expr("bearing_deg between low.bearing_deg and high.bearing_deg")
    spans_opposite = expr(
        "(abs(bearing_deg - low.bearing_deg) < 180) != (abs(bearing_deg - high.bearing_deg) < 180)"
    )
    min_turn = when(spans_bearing, 0.0).otherwise(least(*end_turns.values()))
    max_turn = when(spans_opposite, 180.0).otherwise(greatest(*end_turns.values()))
    upper_bound = least(
        max_turn,
        *(
            when(expr(f"{end}.to_node != from_node"), turn)
            for end, turn in end_turns.items()
        ),
    )

    is_within_bound = turn_rank(col("least")) <= col("assured")
    limits = lit([float(limit) for limit in turn_limits])
    spans_limit = exists(
        limits, lambda limit: (col("least") <= limit) & (limit < col("most"))
    )
    return (
        sectors.withColumns(
            {"least": min_turn, "most": max_turn, "on_offer": turn_rank(upper_bound)}
        )
        .withColumn("option", expr("if(best.to_node != from_node, best, runner_up)"))
        .filter(isnotnull("option") & is_within_bound)
        .withColumn(
            "assured", F.min("on_offer").over(Window.partitionBy("edge", "pool"))
        )
        .filter(is_within_bound)
        .withColumn(
            "is_settled",
            (turn_rank(col("least")) == turn_rank(col("most"))) & ~spans_limit,
        )
    )
