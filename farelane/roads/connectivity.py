"""Connected components of the road network, ignoring direction of travel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farelane.functions.lines import z_order_cell
from farelane.operators.blocks import BLOCK_ROWS
from farelane.operators.components import with_components
from farelane.operators.keyed import join_group_aggregates
from farelane.roads.edges import travellable_links
from farelane.roads.links import measured_links
from farelane.roads.rules import DEFAULT_RULES, ChainRules
from farelane.sources.scratch import materialize_with_metrics


def street_components(
    links: DataFrame, rules: ChainRules = DEFAULT_RULES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Assign each link to a street: a connected component of same-name links, identified by its smallest link id."""
    labelled = _label_components(
        links,
        rules,
        block_rows,
        "link_id",
        "name_norm",
        "ref_in_id || ' ' || name_norm as u",
        "nref_in_id || ' ' || name_norm as v",
        "shiftleft(bigint(hash(name_norm)), 32) + cell as place",
    )
    streets = labelled.groupBy("component").agg(
        F.min("link_id").alias("street_id"), count("*").alias("n_links")
    )
    return join_group_aggregates(labelled, streets, "component").select(
        "link_id", "name_norm", "street_id", "n_links"
    )


def network_components(
    links: DataFrame, rules: ChainRules = DEFAULT_RULES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per connected component of the network, identified by its smallest node id."""
    labelled = _label_components(
        links,
        rules,
        block_rows,
        "length_miles",
        "ref_in_id as u",
        "nref_in_id as v",
        "cell as place",
    )
    # Attribute each link to its first node only, to avoid double counting.
    endpoints = labelled.selectExpr(
        "component",
        "stack(2, u, 1, length_miles, v, 0, 0D) as (node, n_links, length_miles)",
    )
    totals = [F.sum(name).alias(name) for name in ("n_links", "length_miles")]
    nodes = endpoints.groupBy("component", "node").agg(*totals)
    components = nodes.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("n_nodes"), *totals
    )
    return components.drop("component")


def _label_components(
    links: DataFrame, rules: ChainRules, block_rows: int, *columns: str
) -> DataFrame:
    """Select ``columns``, which may reference the Z-order ``cell``, from travellable links and add ``component``."""
    links = measured_links(links, ["ref_in_id", "nref_in_id", "dt", "name_norm"])
    indexed = travellable_links(links, rules).withColumn(
        "cell", z_order_cell(col("start_lon"), col("start_lat"))
    )
    graph, metrics = materialize_with_metrics(indexed.selectExpr(*columns), "links")
    return with_components(graph, metrics["n_rows"], block_rows)
