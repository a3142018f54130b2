"""Partition a road network into zones small enough for a single task.

A junction is a (node, street name) pair. A zone is a set of junctions and contains the edges that end at them.
Chains never span street names, so most streets map to a single zone. However, names are heavily skewed: the most common
one may cover a third of all links. Skewed streets are split by node id range, since map vendors assign ids by area.
Ids without spatial locality give the same result, but cause more chains to cross zone boundaries.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    xxhash64,
)

from farelane.operators.blocks import cluster_by_key
from farelane.roads.rules import PartitionSizes
from farelane.sources.scratch import materialize, materialize_with_metrics

# Expected number of sampled links for a junction at the size threshold. A junction four times that size then goes
# undetected with a probability below one in a trillion.
_SAMPLED_LINKS = 16


class SkewedKeys(NamedTuple):
    """Keys with too many links for a single task. Each DataFrame is None if it would be empty."""

    # The ``name_norm`` of each street that exceeds the link threshold or contains a hub.
    streets: DataFrame | None
    # The ``node`` and ``name_norm`` of each junction that exceeds the link threshold, and its estimated ``n_ends``.
    hubs: DataFrame | None


def detect_skewed_keys(links: DataFrame, sizes: PartitionSizes) -> SkewedKeys:
    """Detect skewed streets and junctions by sampling links. Duplicates count, so they alone can create a hub."""
    fraction = _SAMPLED_LINKS / max(
        min(sizes.street_links, sizes.hub_links), _SAMPLED_LINKS
    )
    junctions = (
        links.select("ref_in_id", "nref_in_id", "name_norm")
        .sample(fraction, seed=0)
        .selectExpr("explode(array(ref_in_id, nref_in_id)) as node", "name_norm")
        .filter("node is not null")
        .groupBy("node", "name_norm")
        .agg((count("*") / fraction).alias("n_ends"))
        .withColumn("is_hub", col("n_ends") > sizes.hub_links)
    )
    streets = junctions.groupBy("name_norm").agg(
        expr("sum(n_ends) / 2 as n_links"), expr("any(is_hub) as has_hub")
    )
    skewed_streets = streets.filter(f"has_hub or n_links > {sizes.street_links}")
    skewed_streets, metrics = materialize_with_metrics(
        skewed_streets, "crowded-streets", with_hub=count_if("has_hub")
    )
    return SkewedKeys(
        skewed_streets.select("name_norm") if metrics["n_rows"] else None,
        (
            materialize(junctions.filter("is_hub").drop("is_hub"), "hubs")
            if metrics["with_hub"]
            else None
        ),
    )


def assign_zones_by_street(links: DataFrame) -> DataFrame:
    """Assign one zone per street, in the output format of `assign_zones_by_endpoints`. No street may be skewed.

    Both directions of a link share a zone here, so links are shuffled before they are expanded into two rows.
    """
    zoned = cluster_by_key(links.withColumn("zone", xxhash64("name_norm")), "zone")
    return zoned.selectExpr("*", "true as has_ref", "true as has_nref")


def assign_zones_by_endpoints(links: DataFrame, zone_digits: int) -> DataFrame:
    """Cluster the links of streets without hubs by each endpoint's ``zone``, as defined by `assign_zones_by_nodes`.

    Only links that cross a boundary appear twice. ``has_ref`` and ``has_nref`` indicate which endpoints are in the zone.
    """
    endpoint_zones = links.withColumns(
        {
            f"{end}_zone": expr(_zone_id_sql(f"{end}_in_id", zone_digits))
            for end in ("ref", "nref")
        }
    )
    zoned = endpoint_zones.withColumn(
        "zone", explode(array_distinct(array("ref_zone", "nref_zone")))
    )
    flagged = zoned.selectExpr(
        "*", "zone = ref_zone as has_ref", "zone = nref_zone as has_nref"
    )
    return cluster_by_key(flagged.drop("ref_zone", "nref_zone"), "zone")


def assign_zones_by_nodes(
    ways: DataFrame, hubs: DataFrame | None, zone_digits: int
) -> DataFrame:
    """Add ``zone``, ``is_inlet`` (enters from another zone) and ``ends_at_hub`` to each way.

    Hubs belong to no zone: each link that ends at a hub gets its own. Zone ids are hashes, which sort quickly.
    A hash collision just merges two zones.
    """
    return (
        ways.transform(_with_hub_flag, hubs, "from_node", "starts_at_hub")
        .transform(_with_hub_flag, hubs, "to_node", "ends_at_hub")
        .withColumn(
            "zone",
            expr(
                f"if(ends_at_hub, xxhash64(link_id), {_zone_id_sql('to_node', zone_digits)})"
            ),
        )
        .withColumn(
            "is_inlet",
            expr(f"starts_at_hub or zone != {_zone_id_sql('from_node', zone_digits)}"),
        )
    )


def assign_zones_by_junction(ways: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Assign one ``zone`` per junction and add ``ends_at_hub``. Sufficient when no traversal is needed."""
    return _with_hub_flag(ways, hubs, "to_node", "ends_at_hub").withColumn(
        "zone", xxhash64("name_norm", "to_node")
    )


def _zone_id_sql(node: str, zone_digits: int) -> str:
    # Strip only trailing digits, so the number of nodes per zone is bounded regardless of the id format.
    return rf"xxhash64(name_norm, regexp_replace({node}, r'[0-9]{{0,{zone_digits}}}\z', ''))"


def _with_hub_flag(
    ways: DataFrame, hubs: DataFrame | None, node: str, flag: str
) -> DataFrame:
    if hubs is None:
        return ways.withColumn(flag, lit(False))
    hub_flags = hubs.selectExpr(f"node as {node}", "name_norm", f"true as {flag}")
    return ways.join(hub_flags, [node, "name_norm"], "left").fillna({flag: False})
