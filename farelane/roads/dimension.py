"""Road dimension job: load a map release into a table of directed links, ordered within street chains."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, count, expr, min_by, struct

from farelane.operators.columns import rename_and_reorder
from farelane.roads.edges import directed_edges, with_cardinal_direction
from farelane.roads.links import (
    LINK_ATTRIBUTES,
    standardize_links,
    with_geometry_problem,
)
from farelane.roads.network import RoadNetwork
from farelane.roads.rules import (
    DEFAULT_LENGTH_CRS,
    DEFAULT_RULES,
    WGS84_CRS,
    ChainRules,
)
from farelane.sources.catalog import replace_table
from farelane.sources.scratch import materialize_with_metrics, scratch_scope
from farelane.sources.shapefiles import ShapefileFolder
from farelane.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

# Maps link attributes to their published column names, in output order.
PUBLISHED_ATTRIBUTES = {
    "ref_in_id": "reference_node_id",
    "nref_in_id": "nref_node_id",
    "length_ft": "length_feet",
    "length_miles": "length_miles",
    "st_name": "street_name",
    "st_nm_pref": "street_name_prefix",
    "st_typ_bef": "street_type_before",
    "st_nm_base": "street_name_base",
    "st_nm_suff": "street_name_suffix",
    "st_typ_aft": "street_type_after",
    "to_lanes": "to_lanes",
    "from_lanes": "from_lanes",
    "lane_cat": "lane_category",
    "phys_lanes": "physical_lanes",
    "expr_lane": "express_lane",
    "low_mblty": "low_mobility",
    "priorityrd": "priority_road",
    "func_class": "functional_class",
    "speed_cat": "speed_category",
    "bridge": "bridge",
    "tunnel": "tunnel",
    "ramp": "ramp",
    "tollway": "tollway",
    "poiaccess": "poi_access",
    "contracc": "controlled_access",
    "roundabout": "roundabout",
    "l_postcode": "left_postcode",
    "r_postcode": "right_postcode",
}
# Full mapping of internal column names to published names.
PUBLISHED_NAMES = {
    **PUBLISHED_ATTRIBUTES,
    "dir_code": "direction_code",
    "seq": "sequence",
    "from_node": "from_node_id",
    "to_node": "to_node_id",
    "name_norm": "street_name_norm",
    "bearing_deg": "bearing_degrees",
    "geometry_wkb": "geometry",
}
# Leading columns of a published table, where present.
FRONT_COLUMNS = (
    "link_direction",
    "chain_id",
    "link_id",
    "route_name",
    "direction_code",
    "sequence",
    "from_node_id",
    "to_node_id",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
)

# Edge columns included in the dimension, and the shapefile fields required to derive them.
_EDGE_COLUMNS = (
    "link_id",
    "dir_code",
    "from_node",
    "to_node",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "name_norm",
    "length_ft",
    "bearing_deg",
    "geometry_wkb",
)
_SHAPEFILE_FIELDS = (
    "link_id",
    "ref_in_id",
    "nref_in_id",
    "st_name",
    "dir_travel",
    "func_class",
)


class Release(NamedTuple):
    """A map release, with links in the format produced by `standardize_links`."""

    links: DataFrame
    # (raw rows, rows with valid geometry). Set when ``links`` no longer contains every source row.
    counts: tuple[int, int] | None = None


class RunCounts(NamedTuple):
    """Metrics logged for each step of the job. The first two counts include duplicate rows."""

    raw_rows: int
    normalized_rows: int
    chain_rows: int
    mixed_direction_chains: int


def run_road_dimension(
    spark: SparkSession,
    source: str,
    target_table: str,
    target_path: str,
    length_crs: int = DEFAULT_LENGTH_CRS,
    *,
    table_format: str | None = None,
    source_format: str = "shapefile",
    source_crs: int = WGS84_CRS,
    geometry_column: str = "geometry_wkb",
    rules: ChainRules = DEFAULT_RULES,
) -> RunCounts:
    """Rebuild the table ``target_table`` at ``target_path`` from the links at ``source``.

    The source is a folder of shapefiles, or any dataset with a ``geometry_column`` readable as ``source_format``.
    All unreadable shapefiles are listed in the `StoredTable` at ``<target_path>/_unreadable_shapefiles``.

    With a ``table_format``, such as 'parquet', 'orc' or 'delta', any engine can read the path as a table of that
    format. Otherwise the output is a `StoredTable`, which is crash-safe even if no transactional format is installed.
    """
    with scratch_scope():
        shapefiles = (
            ShapefileFolder(spark, source) if source_format == "shapefile" else None
        )
        if shapefiles:
            release = release_from_shapefiles(shapefiles, source_crs)
        else:
            release = release_from_table(
                spark.read.load(source, source_format), geometry_column, source_crs
            )
        if table_format:
            write = partial(
                replace_table,
                name=target_table,
                path=target_path,
                table_format=table_format,
            )
        else:
            write = StoredTable(spark, target_path, target_table).overwrite
        counts = _build_and_write_dimension(release, write, length_crs, rules)
        if shapefiles:
            StoredTable(spark, f"{target_path}/_unreadable_shapefiles").overwrite(
                shapefiles.unreadable()
            )
        return counts


def release_from_table(
    raw_links: DataFrame,
    geometry_column: str = "geometry_wkb",
    source_crs: int = WGS84_CRS,
) -> Release:
    """Build a release from a table. Rows with the same link id are assumed to be exact duplicates."""
    return Release(standardize_links(raw_links, geometry_column, source_crs))


def release_from_shapefiles(
    folder: ShapefileFolder, source_crs: int = WGS84_CRS
) -> Release:
    """Build a release from shapefiles, deduplicated to the first valid record per link by path and record number."""
    order_columns = ["sheet", "record_number"]
    records = standardize_links(
        folder.records(_SHAPEFILE_FIELDS), source_crs=source_crs, keep=order_columns
    )
    link_struct = struct(
        "ref_in_id", "nref_in_id", "dt", "name_norm", "func_class", "geometry_wkb"
    )
    # Group invalid records under a null id so they are counted without passing each one downstream.
    valid_link_id = expr("if(geometry_problem is null, link_id, null)").alias("link_id")
    links = (
        with_geometry_problem(records)
        .groupBy(valid_link_id)
        .agg(
            min_by(link_struct, struct(*order_columns)).alias("link"),
            count("*").alias("n_records"),
            count("geometry_problem").alias("n_unusable"),
        )
    )
    links, metrics = materialize_with_metrics(
        links.select("link_id", "link.*", "n_records", "n_unusable"),
        "links",
        raw=expr("zeroifnull(sum(n_records))"),
        normalized=expr("zeroifnull(sum(n_records - n_unusable))"),
    )
    return Release(links, (metrics["raw"], metrics["normalized"]))


def refresh_dimension(
    release: Release,
    target: StoredTable,
    length_crs: int = DEFAULT_LENGTH_CRS,
    rules: ChainRules = DEFAULT_RULES,
) -> RunCounts:
    """Overwrite the data and schema of ``target``. Readers see the previous version until the write completes."""
    return _build_and_write_dimension(release, target.overwrite, length_crs, rules)


def dry_run(
    release: Release,
    length_crs: int = DEFAULT_LENGTH_CRS,
    rules: ChainRules = DEFAULT_RULES,
) -> RunCounts:
    """Log and return the run metrics without building geometries or writing output."""
    return _run_pipeline(
        release,
        (),
        lambda chains: chains.write.save(format="noop", mode="overwrite"),
        length_crs,
        rules,
    )


def build_dimension(network: RoadNetwork) -> DataFrame:
    """Build the network's road dimension in the published schema, with one row per chain and position."""
    return _as_dimension(network.chains(*_EDGE_COLUMNS))


def edge_attributes(links: DataFrame, rules: ChainRules = DEFAULT_RULES) -> DataFrame:
    """Return each edge's road attributes with published names. The join key to the dimension is ``link_direction``."""
    edges = directed_edges(links, LINK_ATTRIBUTES, rules)
    return _to_published_schema(
        edges.select("link_id", "dir_code", *PUBLISHED_ATTRIBUTES)
    )


def _to_published_schema(edges: DataFrame) -> DataFrame:
    keyed_edges = edges.withColumn("link_direction", concat("link_id", "dir_code"))
    return rename_and_reorder(keyed_edges, PUBLISHED_NAMES, FRONT_COLUMNS)


def _as_dimension(chains: DataFrame) -> DataFrame:
    return _to_published_schema(
        with_cardinal_direction(chains).withColumn("route_name", col("name_norm"))
    )


def _build_and_write_dimension(
    release: Release,
    write: Callable[[DataFrame], None],
    length_crs: int,
    rules: ChainRules,
) -> RunCounts:
    return _run_pipeline(
        release,
        _EDGE_COLUMNS,
        lambda chains: write(_as_dimension(chains)),
        length_crs,
        rules,
    )


def _run_pipeline(
    release: Release,
    columns: tuple[str, ...],
    sink: Callable[[DataFrame], None],
    length_crs: int,
    rules: ChainRules,
) -> RunCounts:
    """Build chains with the given ``columns`` and pass them to ``sink``, collecting run metrics in the same pass."""
    network = RoadNetwork(
        release.links, rules, length_crs, counts_links=release.counts is None
    )
    observation = Observation()
    metric_exprs = expr("count(*) as n_rows"), expr(
        "count_if(is_mixed and seq = 1) as n_mixed"
    )
    with scratch_scope():
        sink(
            network.chains("is_mixed", *columns)
            .observe(observation, *metric_exprs)
            .drop("is_mixed")
        )
    counts = RunCounts(
        *(release.counts or network.link_counts()),
        observation.get["n_rows"],
        observation.get["n_mixed"],
    )
    logger.info("read: %d raw rows", counts.raw_rows)
    logger.info("normalize: %d rows with usable geometry", counts.normalized_rows)
    logger.info("chain: %d rows", counts.chain_rows)
    logger.info(
        "check: %d chains hold both direction codes", counts.mixed_direction_chains
    )
    return counts
