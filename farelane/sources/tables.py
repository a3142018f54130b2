"""Readers and declared schemas for the source Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.files import UNLIMITED_FILE_AGE

_LINK_SCHEMA = """
    link_id bigint, ref_in_id bigint, nref_in_id bigint, st_name string, st_nm_pref string, st_typ_bef string,
    st_nm_base string, st_nm_suff string, st_typ_aft string, dir_travel string, func_class string, speed_cat string,
    bridge string, tunnel string, ramp string, tollway string, poiaccess string, contracc string, roundabout string,
    to_lanes int, from_lanes int, lane_cat string, expr_lane string, phys_lanes int, low_mblty string,
    priorityrd string, l_postcode string, r_postcode string, geometry_wkb binary
"""
_DAILY_COUNT_SCHEMA = (
    "route_id string, service_date string, riders bigint, is_fare_free int"
)

SCHEMAS = {
    "road_links": _LINK_SCHEMA,
    "road_link_updates": f"update_id bigint, change_type string, published_at timestamp_ntz, {_LINK_SCHEMA}",
    "county_links": """
        link_id bigint, ref_in_id bigint, nref_in_id bigint, st_name string, dir_travel string, surface string,
        shape_wkt string
    """,
    "total_ridership": _DAILY_COUNT_SCHEMA,
    "paid_ridership": _DAILY_COUNT_SCHEMA,
    "ridership_revisions": f"revision_id bigint, {_DAILY_COUNT_SCHEMA}, received_at timestamp_ntz",
    "player_shooting": """
        player_id bigint, season string, player_name string, team string, pos string, age int, games int,
        minutes_played int, pct_3_10 double, pct_10_16 double, pct_16_3p double, pct_3p double
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a file or directory, inferring the schema so that missing columns are detected."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the declared schema of table ``name``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(source_dir)
