"""Build directed edges from road links, one per permitted direction of travel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from farelane.functions.compass import bearing, cardinal_direction
from farelane.functions.lines import orient_line
from farelane.roads.links import measured_links, standardize_links
from farelane.roads.rules import DEFAULT_LENGTH_CRS, DEFAULT_RULES, ChainRules

# Maps each edge column to its source link column for forward (F) and reverse (T) travel.
_FORWARD_AND_REVERSE = {
    "from_node": ("ref_in_id", "nref_in_id"),
    "to_node": ("nref_in_id", "ref_in_id"),
    "start_lon": ("start_lon", "end_lon"),
    "start_lat": ("start_lat", "end_lat"),
    "end_lon": ("end_lon", "start_lon"),
    "end_lat": ("end_lat", "start_lat"),
    "is_allowed": ("allows_forward", "allows_reverse"),
    "is_allowed_back": ("allows_reverse", "allows_forward"),
}


def edge_key(dir_code: Column | str = "dir_code") -> Column:
    """Build a string key for an edge.

    The NUL separator sorts before any other character, so keys sort lexicographically by link id, then F before T.
    """
    return concat("link_id", lit("\0"), dir_code)


def split_edge_key(key: str, prefix: str = "") -> list[Column]:
    """Split a column of `edge_key` values into ``link_id`` and ``dir_code``."""
    return [
        expr(f"left({key}, length({key}) - 2) as {prefix}link_id"),
        expr(f"right({key}, 1) as {prefix}dir_code"),
    ]


def travel_directions(rules: ChainRules = DEFAULT_RULES) -> tuple[Column, Column]:
    """Return predicates for whether ``dt`` allows forward (away from the reference node) and reverse travel."""
    return col("dt").isin(*rules.forward_codes), col("dt").isin(*rules.reverse_codes)


def travellable_links(links: DataFrame, rules: ChainRules = DEFAULT_RULES) -> DataFrame:
    """Keep links with non-null ids and a permitted direction, adding ``allows_forward`` and ``allows_reverse``."""
    forward, reverse = travel_directions(rules)
    links = links.withColumns({"allows_forward": forward, "allows_reverse": reverse})
    links_with_ids = links.filter(
        "link_id is not null and ref_in_id is not null and nref_in_id is not null"
    )
    return links_with_ids.filter("allows_forward or allows_reverse")


def expand_directions(links: DataFrame, rules: ChainRules = DEFAULT_RULES) -> DataFrame:
    """Explode each measured, travellable link into two rows, with ``dir_code`` F and T.

    Only rows where ``is_allowed`` is true are edges. Adds ``from_node``, ``to_node`` and ``bearing_deg``, and orients
    the start and end points in the direction of travel.
    """
    directions = travellable_links(links, rules).selectExpr(
        "*", "explode(array('F', 'T')) as dir_code"
    )
    oriented = {
        name: expr(f"if(dir_code = 'F', {f}, {t})")
        for name, (f, t) in _FORWARD_AND_REVERSE.items()
    }
    return with_bearing(directions.withColumns(oriented))


def directed_edges(
    links: DataFrame,
    attributes: Sequence[str] = (),
    rules: ChainRules = DEFAULT_RULES,
    length_crs: int = DEFAULT_LENGTH_CRS,
) -> DataFrame:
    """Return one row per directed edge of the standardized links.

    Includes the columns added by `expand_directions`, the link measures and the requested ``attributes``.
    """
    distinct_links = measured_links(
        links, ["ref_in_id", "nref_in_id", "dt", *attributes], length_crs
    )
    return expand_directions(distinct_links, rules).filter("is_allowed")


def edge_table(
    raw: DataFrame,
    rules: ChainRules = DEFAULT_RULES,
    length_crs: int = DEFAULT_LENGTH_CRS,
) -> DataFrame:
    """Build an edge table from raw links, with the columns needed for routing."""
    edges = directed_edges(
        standardize_links(raw), ["name_norm", "func_class"], rules, length_crs
    )
    return edges.select(
        "link_id",
        "dir_code",
        "from_node",
        "to_node",
        "name_norm",
        "func_class",
        "length_ft",
    )


def with_bearing(df: DataFrame) -> DataFrame:
    """Add ``bearing_deg``, the bearing from each row's start point to its end point."""
    return df.withColumn(
        "bearing_deg", bearing("start_lon", "start_lat", "end_lon", "end_lat")
    )


def with_cardinal_direction(df: DataFrame) -> DataFrame:
    """Add ``cardinal_direction``, derived from ``bearing_deg``."""
    return df.withColumn("cardinal_direction", cardinal_direction(col("bearing_deg")))


def with_travel_geometry(edges: DataFrame) -> DataFrame:
    """Orient ``geometry_wkb`` in the direction of travel."""
    return edges.withColumn(
        "geometry_wkb", orient_line("geometry_wkb", col("dir_code") == "T")
    )
