"""Standardize the schema, coordinate system and street names of raw road links, and measure their geometry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_replace,
    trim,
    upper,
)

from farelane.functions.crs import Projection, coordinate_system, projection
from farelane.functions.lines import unproject_line, line_measures, line_invalid_reason
from farelane.functions.wkt import wkb_from_wkt
from farelane.operators.columns import prevent_inlining, quoted, select_columns
from farelane.roads.rules import DEFAULT_LENGTH_CRS, WGS84_CRS

# Link attributes retained in the standard schema.
LINK_ATTRIBUTES = (
    "link_id",
    "ref_in_id",
    "nref_in_id",
    "st_name",
    "st_nm_pref",
    "st_typ_bef",
    "st_nm_base",
    "st_nm_suff",
    "st_typ_aft",
    "dir_travel",
    "func_class",
    "speed_cat",
    "bridge",
    "tunnel",
    "ramp",
    "tollway",
    "poiaccess",
    "contracc",
    "roundabout",
    "to_lanes",
    "from_lanes",
    "lane_cat",
    "expr_lane",
    "phys_lanes",
    "low_mblty",
    "priorityrd",
    "l_postcode",
    "r_postcode",
)
MEASURES = (
    "n_pieces",
    "n_points",
    "start_lon",
    "start_lat",
    "end_lon",
    "end_lat",
    "length_ft",
    "length_miles",
)
FEET_PER_MILE = 5280

_ID_COLUMNS = ("link_id", "ref_in_id", "nref_in_id")


def normalize_street_name(street_name: Column | str) -> Column:
    """Uppercase a street name and remove all ASCII whitespace. An empty string means unnamed."""
    return coalesce(upper(regexp_replace(street_name, r"\s", "")), lit(""))


def standardize_links(
    raw: DataFrame,
    geometry_column: str = "geometry_wkb",
    source_crs: int = WGS84_CRS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert every raw row to the standard schema, including rows with invalid geometry.

    The geometry may be WKB or WKT, and is returned as ``geometry_wkb`` in degrees. Ids are cast to strings; ``dt`` is
    the normalized direction code and ``name_norm`` the normalized street name. Missing attributes become null string
    columns, and other columns are dropped unless listed in ``keep``. Raises ValueError if the geometry column is
    missing.
    """
    links = select_columns(raw, LINK_ATTRIBUTES, required=[geometry_column, *keep])
    return links.select(
        *(
            col(name).cast("string").alias(name) if name in _ID_COLUMNS else name
            for name in LINK_ATTRIBUTES
        ),
        _wkb_in_degrees(links, geometry_column, source_crs).alias("geometry_wkb"),
        upper(trim("dir_travel")).alias("dt"),
        normalize_street_name("st_name").alias("name_norm"),
        *keep,
    )


def with_geometry_problem(links: DataFrame) -> DataFrame:
    """Add ``geometry_problem`` to standardized links: the validation error, or null for a valid, non-empty line."""
    return links.withColumn(
        "geometry_problem", prevent_inlining(line_invalid_reason("geometry_wkb"))
    )


def filter_usable_links(links: DataFrame) -> DataFrame:
    """Keep standardized links whose geometry is a valid, non-empty line. Does not deduplicate."""
    return links.filter(line_invalid_reason("geometry_wkb").isNull())


def with_measures(
    links: DataFrame,
    length_crs: int = DEFAULT_LENGTH_CRS,
    observation: Observation | None = None,
) -> DataFrame:
    """Keep usable links and add their part and point counts, endpoints and projected length.

    Lengths are in US survey feet and miles. If given, ``observation`` collects ``n_rows`` and ``n_usable`` during the
    first action on the result.
    """
    measured = links.withColumn(
        "measures",
        prevent_inlining(line_measures("geometry_wkb", projection(length_crs))),
    )
    is_usable = isnull("measures.geometry_problem")
    if observation is not None:
        measured = measured.observe(
            observation,
            count("*").alias("n_rows"),
            count_if(is_usable).alias("n_usable"),
        )
    return (
        measured.filter(is_usable)
        .selectExpr(
            "*", "measures.*", f"measures.length_ft / {FEET_PER_MILE} as length_miles"
        )
        .drop("measures", "geometry_problem")
    )


def measured_links(
    links: DataFrame,
    attributes: Sequence[str] = (),
    length_crs: int = DEFAULT_LENGTH_CRS,
) -> DataFrame:
    """Return deduplicated usable links with their id, the requested ``attributes`` and their measures.

    Rows that share a link id must be exact duplicates.
    """
    # Including the attributes in the key, instead of taking their first values, avoids two sorts.
    dedup_key = list(dict.fromkeys(["link_id", *attributes]))
    return (
        with_measures(links, length_crs)
        .select(*dedup_key, *MEASURES)
        .dropDuplicates(dedup_key)
    )


def _wkb_in_degrees(links: DataFrame, geometry_column: str, source_crs: int) -> Column:
    crs = coordinate_system(source_crs)
    geometry = col(quoted(geometry_column))
    if dict(links.dtypes)[geometry_column] == "string":
        geometry = wkb_from_wkt(geometry)
    return unproject_line(geometry, crs) if isinstance(crs, Projection) else geometry
