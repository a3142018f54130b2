"""Data quality checks and summary statistics for a map release that do not require building chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnull,
    lit,
    nullif,
    when,
)

from farelane.roads.edges import travel_directions, travellable_links
from farelane.roads.links import (
    measured_links,
    normalize_street_name,
    filter_usable_links,
    with_geometry_problem,
)
from farelane.roads.rules import DEFAULT_RULES, ChainRules

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def rejected_links(links: DataFrame, rules: ChainRules = DEFAULT_RULES) -> DataFrame:
    """Return standardized links that produce no edge, with the first matching ``reason`` and the input row count."""
    forward, reverse = travel_directions(rules)
    reason = coalesce(
        "geometry_problem",
        when(isnull("ref_in_id") | isnull("nref_in_id"), "no_node"),
        when(forward | reverse, None).otherwise("no_direction"),
    )
    rejected = (
        with_geometry_problem(links)
        .withColumn("reason", reason)
        .filter("reason is not null")
    )
    return rejected.groupBy("link_id", "reason").agg(count("*").alias("n_rows"))


def find_position_conflicts(links: DataFrame) -> DataFrame:
    """Return nodes whose coordinates differ between standardized links, with the bounding box of those coordinates."""
    links = measured_links(links, ["ref_in_id", "nref_in_id"])
    endpoints_expr = "stack(2, ref_in_id, start_lon, start_lat, nref_in_id, end_lon, end_lat) as (node_id, lon, lat)"
    positions = (
        links.selectExpr(endpoints_expr)
        .filter("node_id is not null")
        .groupBy("node_id", "lon", "lat")
        .count()
    )
    nodes = positions.groupBy("node_id").agg(
        F.sum("count").alias("n_ends"),
        count("*").alias("n_positions"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
    )
    return nodes.filter("n_positions > 1")


def node_degrees(links: DataFrame, rules: ChainRules = DEFAULT_RULES) -> DataFrame:
    """Compute the in-degree, out-degree, link count and ``kind`` of each node in the standardized links."""
    directions = travellable_links(filter_usable_links(links), rules).selectExpr(
        "link_id",
        "ref_in_id",
        "nref_in_id",
        "int(allows_forward) as forward",
        "int(allows_reverse) as reverse",
    )
    # A self-loop counts as one link at its node.
    endpoints = directions.distinct().selectExpr(
        "stack(2, ref_in_id, reverse, forward, 1, nref_in_id, forward, reverse, int(ref_in_id != nref_in_id))"
        " as (node_id, in_edges, out_edges, n_links)"
    )
    nodes = endpoints.groupBy("node_id").agg(
        *(F.sum(name).alias(name) for name in ("in_edges", "out_edges", "n_links"))
    )
    kind = """case when in_edges = 0 then 'no_entry' when out_edges = 0 then 'no_exit'
                   when n_links = 1 then 'dead_end' when n_links = 2 then 'through' else 'junction' end"""
    return nodes.withColumn("kind", expr(kind))


def mileage_rollup(links: DataFrame) -> DataFrame:
    """Aggregate links, streets and miles by left postcode and functional class, with subtotals and a grand total."""
    street_key = ["l_postcode", "func_class", "name_norm"]
    streets = (
        measured_links(links, street_key)
        .groupBy(*street_key)
        .agg(count("*").alias("n_links"), F.sum("length_miles").alias("miles"))
    )
    return (
        streets.cube("l_postcode", "func_class")
        .agg(
            expr(
                "array('postcode_class', 'postcode', 'class', 'all')[grouping_id()] as grain"
            ),
            F.sum("n_links").alias("n_links"),
            expr("count(distinct nullif(name_norm, '')) as n_streets"),
            F.sum("miles").alias("miles"),
            expr("sum(if(name_norm = '', miles, 0)) as unnamed_miles"),
        )
        .select(
            "grain",
            "l_postcode",
            "func_class",
            "n_links",
            "n_streets",
            "miles",
            "unnamed_miles",
        )
    )


def approximate_counts(raw: DataFrame) -> DataFrame:
    """Estimate distinct links, nodes and street names per functional class. Only HyperLogLog sketches are shuffled."""
    street_name = nullif(normalize_street_name("st_name"), lit(""))
    columns = ("link_id", "ref_in_id", "nref_in_id", street_name)
    link_sketch, ref_sketch, nref_sketch, street_sketch = (
        hll_sketch_agg(column, _SKETCH_BITS) for column in columns
    )
    return raw.groupBy("func_class").agg(
        count("*").alias("n_rows"),
        hll_sketch_estimate(link_sketch).alias("approx_links"),
        hll_sketch_estimate(hll_union(ref_sketch, nref_sketch)).alias("approx_nodes"),
        hll_sketch_estimate(street_sketch).alias("approx_streets"),
    )
