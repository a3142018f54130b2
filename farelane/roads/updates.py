"""Apply map updates to the link table and the dimension, and report changes to the ids that other tables reference.

Each update is either a full replacement record for a link or a delete. Only the latest update per link is applied, so
out-of-order and duplicate messages don't affect the result.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, min_by

from farelane.operators.keyed import get_latest_per_key, update_latest_state
from farelane.roads.dimension import build_dimension
from farelane.roads.links import standardize_links
from farelane.roads.network import NETWORK_COLUMNS, RoadNetwork
from farelane.roads.rules import DEFAULT_LENGTH_CRS, DEFAULT_RULES, ChainRules
from farelane.sources.scratch import materialize, scratch_scope
from farelane.sources.stored_table import StoredTable

_UPDATE_ORDER_COLUMNS = ["published_at", "update_id"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each link from a batch or streaming DataFrame."""
    return get_latest_per_key(updates, ["link_id"], _UPDATE_ORDER_COLUMNS)


def get_upsert_records(latest_updates: DataFrame) -> DataFrame:
    """Return the link records to insert or update."""
    return latest_updates.filter("change_type != 'DELETE'").drop(
        "update_id", "change_type", "published_at"
    )


def merge_updates(link_table: StoredTable, updates: DataFrame) -> None:
    """Apply upserts and deletes to the link table. Replaying the same or older updates has no effect."""
    latest_updates = update_latest_state(
        link_table, updates, ["link_id"], _UPDATE_ORDER_COLUMNS
    )
    link_table.replace(
        latest_updates.select("link_id"), get_upsert_records(latest_updates)
    )


def refresh_affected_streets(
    dimension: StoredTable,
    links: DataFrame,
    updates: DataFrame,
    length_crs: int = DEFAULT_LENGTH_CRS,
    rules: ChainRules = DEFAULT_RULES,
) -> None:
    """Incrementally refresh the dimension by rebuilding only the street names affected by ``updates``.

    ``links`` must still be the release the dimension was built from, because it provides the old names of renamed
    links. Refresh the dimension before merging the updates into the link table.
    """
    with scratch_scope():
        affected = _find_affected_streets(
            links,
            update_latest_state(dimension, updates, ["link_id"], _UPDATE_ORDER_COLUMNS),
        )
        rebuilt = build_dimension(RoadNetwork(affected.links_after, rules, length_crs))
        dimension.replace(affected.names.toDF("street_name_norm"), rebuilt)


def chain_id_changes(
    links: DataFrame, updates: DataFrame, rules: ChainRules = DEFAULT_RULES
) -> DataFrame:
    """Return the chain ids that the updates retire or introduce."""

    def build_chain_edges(snapshot: DataFrame, status: str) -> DataFrame:
        return (
            RoadNetwork(snapshot, rules)
            .chains("name_norm", "link_id")
            .withColumn("status", lit(status))
        )

    affected = _find_affected_streets(links, get_latest_updates(updates))
    edges = build_chain_edges(affected.links_before, "retired").union(
        build_chain_edges(affected.links_after, "introduced")
    )
    chains = edges.groupBy("chain_id").agg(
        expr("if(min(status) = max(status), min(status), null)").alias("status"),
        F.min("name_norm").alias("name_norm"),
        count("*").alias("n_edges"),
        min_by("link_id", "seq").alias("first_link_id"),
    )
    return chains.filter("status is not null")


class _AffectedStreets(NamedTuple):
    """Old and new names of updated links, and all standardized links with those names. No other chain can change."""

    names: DataFrame
    links_before: DataFrame
    links_after: DataFrame


def _find_affected_streets(
    links: DataFrame, latest_updates: DataFrame
) -> _AffectedStreets:
    latest_updates = materialize(latest_updates, "updates")
    old_links, new_links = (
        standardize_links(df).select(*NETWORK_COLUMNS)
        for df in (links, get_upsert_records(latest_updates))
    )
    updated_ids = latest_updates.selectExpr(
        "string(link_id) as link_id", "'before' as only_in"
    )

    old_names = old_links.join(updated_ids, "link_id", "left_semi").select("name_norm")
    names = materialize(
        old_names.union(new_links.select("name_norm")).distinct(), "streets"
    )
    # A network reads its links several times, so materialize them to avoid recomputing these joins.
    old_links = old_links.join(names, "name_norm", "left_semi").join(
        updated_ids, "link_id", "left"
    )
    combined = materialize(
        old_links.unionByName(new_links.withColumn("only_in", lit("after"))), "links"
    )
    return _AffectedStreets(
        names,
        combined.filter("only_in is distinct from 'after'"),
        combined.filter("only_in is distinct from 'before'"),
    )
