"""Queries on map releases."""

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.profile import profile_completeness
from farelane.roads import (
    chain_reports,
    classes,
    connectivity,
    dimension,
    edges,
    link_reports,
    links,
    updates,
)
from farelane.roads.crossings import find_crossings_without_node
from farelane.roads.network import RoadNetwork
from farelane.roads.routes import routes_to_highways
from farelane.roads.rules import (
    DEFAULT_LENGTH_CRS,
    DEFAULT_RULES,
    WGS84_CRS,
    ChainRules,
)
from farelane.sources.scratch import create_scratch_folder
from farelane.sources.stored_table import StoredTable
from farelane.sources.tables import read_table, table_path

# County links use the New York Long Island State Plane CRS, in feet. New Jersey is the adjacent State Plane zone.
COUNTY_CRS = 6539
NEW_JERSEY_CRS = 6527
UTM_18_NORTH_CRS = 32618


def _read_road_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_links")


def _read_link_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_link_updates")


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.standardize_links(_read_road_links(spark, data_dir))


def _load_network(
    spark: SparkSession, data_dir: str, rules: ChainRules = DEFAULT_RULES
) -> RoadNetwork:
    return RoadNetwork(_links(spark, data_dir), rules)


def road_link_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the release."""
    return profile_completeness(_read_road_links(spark, data_dir))


def approx_network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of links, nodes and street names per functional class."""
    return link_reports.approximate_counts(_read_road_links(spark, data_dir))


def links_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links with valid line geometry, with normalized direction codes and street names, and string ids."""
    return links.filter_usable_links(_links(spark, data_dir))


def links_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each link that produces no edge."""
    return link_reports.rejected_links(_links(spark, data_dir))


def links_reprojected(
    spark: SparkSession,
    data_dir: str,
    geometry_column: str = "shape_wkt",
    source_crs: int = COUNTY_CRS,
) -> DataFrame:
    """Return county links in the standard schema, reprojected to longitude and latitude, with their endpoints."""
    county_df = links.standardize_links(
        read_table(spark, data_dir, "county_links"), geometry_column, source_crs
    )
    return links.with_measures(county_df).drop("n_pieces", "length_ft", "length_miles")


def link_lengths(
    spark: SparkSession, data_dir: str, length_crs: int = DEFAULT_LENGTH_CRS
) -> DataFrame:
    """Compute each link's length in feet and miles."""
    measured_df = links.measured_links(_links(spark, data_dir), length_crs=length_crs)
    return measured_df.select("link_id", "length_ft", "length_miles")


def link_lengths_other_crs(
    spark: SparkSession, data_dir: str, length_crs: int = NEW_JERSEY_CRS
) -> DataFrame:
    """Compute `link_lengths` in a different projected CRS."""
    return link_lengths(spark, data_dir, length_crs)


def links_in_any_crs(
    spark: SparkSession,
    data_dir: str,
    release_crs: int = WGS84_CRS,
    county_crs: int = COUNTY_CRS,
    length_crs: int = UTM_18_NORTH_CRS,
) -> DataFrame:
    """Union the links from both sources, each read in its own CRS and measured in a common projected CRS."""

    def load_and_measure(
        table: str, geometry_column: str, source_crs: int
    ) -> DataFrame:
        links_df = links.standardize_links(
            read_table(spark, data_dir, table), geometry_column, source_crs
        )
        return links.measured_links(links_df, ["name_norm"], length_crs).selectExpr(
            f"'{table}' as source",
            f"{source_crs} as source_crs",
            f"{length_crs} as length_crs",
            "*",
        )

    return load_and_measure("road_links", "geometry_wkb", release_crs).union(
        load_and_measure("county_links", "shape_wkt", county_crs)
    )


def road_mileage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate road miles by postcode and functional class, with subtotals."""
    return link_reports.mileage_rollup(_links(spark, data_dir))


def node_position_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node ids whose coordinates differ between the links that share them."""
    return link_reports.find_position_conflicts(_links(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node degrees to identify junctions, dead ends, sources and sinks."""
    return link_reports.node_degrees(_links(spark, data_dir))


def street_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components per street name, distinguishing separate streets that share a name."""
    return connectivity.street_components(_links(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's connected components to identify isolated subnetworks."""
    return connectivity.network_components(_links(spark, data_dir))


def shortest_routes_to_highways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest permitted driving route from each node to a highway."""
    return routes_to_highways(_links(spark, data_dir))


def crossings_without_junction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that cross or touch without sharing a node, and flag those explained by a bridge or tunnel."""
    return find_crossings_without_node(_links(spark, data_dir))


def functional_class_imputation(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Predict each link's functional class from its other attributes."""
    return classes.predict_classes(_read_road_links(spark, data_dir), seed)


def directed_edges(
    spark: SparkSession, data_dir: str, rules: ChainRules = DEFAULT_RULES
) -> DataFrame:
    """Return one edge per link and permitted direction of travel."""
    return edges.edge_table(_read_road_links(spark, data_dir), rules)


def edge_bearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's endpoints, bearing and cardinal direction."""
    return edges.with_cardinal_direction(
        edges.directed_edges(_links(spark, data_dir))
    ).select(
        "link_id",
        "dir_code",
        "start_lon",
        "start_lat",
        "end_lon",
        "end_lat",
        "bearing_deg",
        "cardinal_direction",
    )


def edge_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's geometry, oriented in the direction of travel."""
    oriented_df = edges.with_travel_geometry(
        edges.directed_edges(_links(spark, data_dir), ["geometry_wkb"])
    )
    return oriented_df.select(
        "link_id", "dir_code", "geometry_wkb", "n_pieces", "n_points"
    )


def edge_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's road attributes using the dimension table's column names."""
    return dimension.edge_attributes(_links(spark, data_dir))


def successor_candidates(
    spark: SparkSession, data_dir: str, rules: ChainRules = DEFAULT_RULES
) -> DataFrame:
    """Return each edge's candidate successors, with the turn angle and whether the functional class matches."""
    return _load_network(spark, data_dir, rules).candidates()


def best_successor(
    spark: SparkSession, data_dir: str, rules: ChainRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top-ranked successor of each edge."""
    return _load_network(spark, data_dir, rules).successors()


def successor_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    turn_limits: Sequence[int] = (15, 30, 45, 60, 90),
) -> DataFrame:
    """Measure how the turn limit and the class preference affect successor selection."""
    return _load_network(spark, data_dir).settings_sweep(turn_limits)


def successor_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles in the successor graph, such as roundabouts and ring roads."""
    return _load_network(spark, data_dir).cycles()


def chain_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting edge of each chain."""
    return _load_network(spark, data_dir).seeds()


def road_chains(
    spark: SparkSession, data_dir: str, rules: ChainRules = DEFAULT_RULES
) -> DataFrame:
    """Return each street's chains, with one row per chain and edge."""
    return _load_network(spark, data_dir, rules).chains(
        "name_norm", "link_id", "dir_code", "from_node", "to_node"
    )


def road_chains_all_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `road_chains` including a chain for every cycle, so that no traversable link is dropped."""
    return road_chains(spark, data_dir, replace(DEFAULT_RULES, all_cycles=True))


def chain_mixed_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains that contain both direction codes."""
    return chain_reports.find_mixed_direction_chains(_load_network(spark, data_dir))


def chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each chain's endpoints, size, length and heading."""
    return chain_reports.summarize_chains(_load_network(spark, data_dir))


def chain_mileposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's distance from the start of its chain."""
    return chain_reports.mileposts(_load_network(spark, data_dir))


def chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatial gaps between consecutive links in a chain, measured in feet."""
    return chain_reports.find_chain_gaps(_load_network(spark, data_dir))


def chain_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single line geometry per chain, for mapping."""
    return chain_reports.build_chain_geometries(_load_network(spark, data_dir))


def edge_chain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which edges are missing from or duplicated in the dimension table."""
    return chain_reports.edge_coverage(_load_network(spark, data_dir))


def _resolve_target(
    spark: SparkSession, table: str, path: str | None
) -> tuple[str, str]:
    """Return the target table name and path.

    Without a path, the table lasts only as long as the application and gets a unique name to avoid replacing another.
    """
    return (
        (table, path)
        if path
        else (f"{table}_{uuid.uuid4().hex}", create_scratch_folder(spark, "dimension"))
    )


def road_dimension(
    spark: SparkSession,
    data_dir: str,
    target_table: str = "dim_road_links",
    target_path: str | None = None,
    length_crs: int = DEFAULT_LENGTH_CRS,
    table_format: str | None = None,
) -> DataFrame:
    """Build and write the dimension table. Without a ``target_path``, the table is temporary and uniquely named."""
    source, (name, path) = table_path(data_dir, "road_links"), _resolve_target(
        spark, target_table, target_path
    )
    format_options = {"table_format": table_format, "source_format": "parquet"}
    dimension.run_road_dimension(
        spark, source, name, path, length_crs, **format_options
    )
    return spark.table(name)


def county_road_dimension(
    spark: SparkSession,
    data_dir: str,
    target_table: str = "dim_county_links",
    target_path: str | None = None,
) -> DataFrame:
    """Build `road_dimension` from the county links, which use projected WKT and have no functional class."""
    source, (name, path) = table_path(data_dir, "county_links"), _resolve_target(
        spark, target_table, target_path
    )
    dimension.run_road_dimension(
        spark,
        source,
        name,
        path,
        source_format="parquet",
        source_crs=COUNTY_CRS,
        geometry_column="shape_wkt",
    )
    return spark.table(name)


def road_dimension_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four counts that the dimension job logs between its steps."""
    counts = dimension.dry_run(
        dimension.release_from_table(_read_road_links(spark, data_dir))
    )
    return spark.range(1, numPartitions=1).selectExpr(
        *(f"{n}L as {name}" for name, n in counts._asdict().items())
    )


def road_links_merge_updates(
    spark: SparkSession, data_dir: str, target_path: str | None = None
) -> DataFrame:
    """Write the release's deduplicated links to a table and merge the change events into it."""
    table = StoredTable(
        spark, target_path or create_scratch_folder(spark, "link-table")
    )
    table.overwrite(_read_road_links(spark, data_dir).distinct())
    updates.merge_updates(table, _read_link_updates(spark, data_dir))
    return table.read()


def road_dimension_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target_path: str | None = None,
    target_table: str = "dim_road_links",
) -> DataFrame:
    """Write the release's dimension table, then rebuild only the streets affected by the change events."""
    name, path = _resolve_target(spark, target_table, target_path)
    table = StoredTable(spark, path, name)
    table.overwrite(dimension.build_dimension(_load_network(spark, data_dir)))
    updates.refresh_affected_streets(
        table, _read_road_links(spark, data_dir), _read_link_updates(spark, data_dir)
    )
    return spark.table(name)


def chain_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain ids removed or added by the change events."""
    return updates.chain_id_changes(
        _read_road_links(spark, data_dir), _read_link_updates(spark, data_dir)
    )
