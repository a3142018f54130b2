"""Reports on a road network's chains: directions, endpoints, distances, gaps, geometries and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    max_by,
    min_by,
    struct,
    when,
)

from farelane.functions.compass import distance_in_metres
from farelane.functions.crs import US_SURVEY_FOOT
from farelane.functions.lines import build_linestring, merge_line_points
from farelane.operators.ordered import with_running_total
from farelane.roads.edges import with_bearing, with_cardinal_direction
from farelane.roads.links import FEET_PER_MILE
from farelane.roads.network import RoadNetwork
from farelane.sources.scratch import materialize

_EDGES_PER_BUCKET = 100_000
_EDGES_PER_CHUNK = 2_000


def direction_counts(chains: DataFrame) -> DataFrame:
    """Count the forward (``n_forward``) and reverse (``n_reverse``) edges in each chain."""
    return chains.groupBy("chain_id", "name_norm").agg(
        count_if(col("dir_code") == "F").alias("n_forward"),
        count_if(col("dir_code") == "T").alias("n_reverse"),
    )


def find_mixed_direction_chains(network: RoadNetwork) -> DataFrame:
    """Return chains that contain both direction codes because their links were digitized in opposite directions."""
    return direction_counts(network.chains("name_norm", "dir_code")).filter(
        "n_forward > 0 and n_reverse > 0"
    )


def summarize_chains(network: RoadNetwork) -> DataFrame:
    """Return one row per chain with its end nodes, edge count, length and start-to-end bearing."""
    start_columns = ["from_node", "start_lon", "start_lat"]
    end_columns = ["to_node", "end_lon", "end_lat"]
    edges = network.chains("name_norm", "length_ft", *start_columns, *end_columns)
    chains = edges.groupBy("chain_id", "name_norm").agg(
        min_by(struct(*start_columns), "seq").alias("first"),
        max_by(struct(*end_columns), "seq").alias("last"),
        count("*").alias("n_edges"),
        F.sum("length_ft").alias("length_ft"),
        (F.sum("length_ft") / FEET_PER_MILE).alias("length_miles"),
    )
    measures = [
        "n_edges",
        "length_ft",
        "length_miles",
        "bearing_deg",
        "cardinal_direction",
    ]
    chains = with_cardinal_direction(
        with_bearing(chains.select("*", "first.*", "last.*"))
    )
    return chains.select("chain_id", "name_norm", "from_node", "to_node", *measures)


def mileposts(
    network: RoadNetwork, edges_per_bucket: int = _EDGES_PER_BUCKET
) -> DataFrame:
    """Compute each edge's start and end offset along its chain, in feet."""
    edges = materialize(network.chains("link_id", "dir_code", "length_ft"), "chains")
    bucketed = edges.withColumn("bucket", floor(col("seq") / edges_per_bucket))
    distance_exprs = [
        "before as start_ft",
        "before + length_ft as end_ft",
        "total as chain_ft",
    ]
    running_totals = with_running_total(bucketed, "length_ft", ["seq"], by=["chain_id"])
    return running_totals.selectExpr(
        "chain_id", "seq", "link_id", "dir_code", *distance_exprs
    )


def find_chain_gaps(network: RoadNetwork) -> DataFrame:
    """Return the junctions where an edge's end point differs from the start point of the next edge in its chain."""
    coordinate_columns = ["start_lon", "start_lat", "end_lon", "end_lat"]
    edges = network.chains(
        "name_norm", "link_id", "from_node", "to_node", *coordinate_columns
    )
    # Emit a row for the junction at each end of an edge to avoid shuffling a whole chain into one partition.
    endpoints_sql = """stack(2, seq, to_node, link_id, end_lon, end_lat, null, null, null,
                       seq - 1, from_node, null, null, null, link_id, start_lon, start_lat)"""
    junction_columns = ["link_id", "lon", "lat", "next_link_id", "next_lon", "next_lat"]
    junctions = (
        edges.selectExpr(
            "chain_id",
            "name_norm",
            f"{endpoints_sql} as (seq, node_id, {', '.join(junction_columns)})",
        )
        .groupBy("chain_id", "seq", "name_norm", "node_id")
        .agg(*(F.max(name).alias(name) for name in junction_columns))
    )
    gap_ft = distance_in_metres("lon", "lat", "next_lon", "next_lat") / US_SURVEY_FOOT
    gaps = junctions.filter("lon != next_lon or lat != next_lat").withColumn(
        "gap_ft", gap_ft
    )
    return gaps.drop("lon", "lat", "next_lon", "next_lat")


def build_chain_geometries(
    network: RoadNetwork, edges_per_stretch: int = _EDGES_PER_CHUNK
) -> DataFrame:
    """Merge each chain into one LineString without repeated points, filling gaps between links with straight segments.

    Long chains are merged in parallel chunks. A LineString is a single value, so the chunks must end up in one row,
    but only their serialized results are shuffled for that step.
    """
    edges = network.chains("geometry_wkb").withColumn(
        "nth", floor(col("seq") / edges_per_stretch)
    )
    # Map-side aggregation doesn't reduce the shuffle size for collect_list, so repartition before grouping.
    return (
        edges.repartition("chain_id", "nth")
        .groupBy("chain_id", "nth")
        .agg(
            expr(
                "sort_array(collect_list(struct(seq, geometry_wkb))).geometry_wkb as lines"
            )
        )
        .select("chain_id", "nth", merge_line_points("lines").alias("stretch"))
        .repartition("chain_id")
        .groupBy("chain_id")
        .agg(
            expr("sort_array(collect_list(struct(nth, stretch))).stretch as stretches")
        )
        .withColumn("line", build_linestring("stretches"))
        .select("chain_id", "line.*")
    )


def edge_coverage(network: RoadNetwork) -> DataFrame:
    """Classify each edge by the number of chains containing it: none ('lost'), one ('single') or more ('shared')."""
    n_chains = count("chain_id")
    return (
        network.memberships()
        .groupBy("link_id", "dir_code")
        .agg(
            n_chains.alias("n_chains"),
            when(n_chains == 0, "lost")
            .when(n_chains == 1, "single")
            .otherwise("shared")
            .alias("coverage"),
            F.min("chain_id").alias("first_chain_id"),
        )
    )
