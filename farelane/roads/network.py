"""Graph operations on the road network: successor selection, chain building and cycle detection."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from farelane.roads.edges import (
    expand_directions,
    directed_edges,
    edge_key,
    split_edge_key,
    travellable_links,
)
from farelane.roads.links import with_geometry_problem, with_measures
from farelane.roads.rules import (
    DEFAULT_LENGTH_CRS,
    DEFAULT_RULES,
    DEFAULT_SIZES,
    ChainRules,
    PartitionSizes,
)
from farelane.roads.stitching import STITCHING_COLUMNS, stitch_walks
from farelane.roads.successors import (
    best_option,
    compare_rules,
    successor_candidates,
    with_candidates,
)
from farelane.roads.walks import (
    WalkKind,
    select_successors_and_walk,
    is_of_kind,
    walk_zones,
)
from farelane.roads.zones import (
    SkewedKeys,
    detect_skewed_keys,
    assign_zones_by_endpoints,
    assign_zones_by_junction,
    assign_zones_by_nodes,
    assign_zones_by_street,
)
from farelane.sources.scratch import get_observed_metrics

# Standardized link columns required to build the network.
NETWORK_COLUMNS = (
    "link_id",
    "ref_in_id",
    "nref_in_id",
    "dt",
    "name_norm",
    "func_class",
    "geometry_wkb",
)


class RoadNetwork:
    """A directed graph built from the output of `farelane.roads.links.standardize_links`.

    Rows that share a link id must be exact duplicates. Successor selection and traversal share a single shuffle into
    `farelane.roads.zones`. The links are scanned up to three times, so pass a table or a cheap view of one. With
    ``counts_links``, row counts are observed while the links are measured, and the instance is meant for a single job.
    """

    def __init__(
        self,
        links: DataFrame,
        rules: ChainRules = DEFAULT_RULES,
        length_crs: int = DEFAULT_LENGTH_CRS,
        sizes: PartitionSizes = DEFAULT_SIZES,
        counts_links: bool = False,
    ):
        self._links = links
        self._rules = rules
        self._length_crs = length_crs
        self._sizes = sizes
        self._counts: list[Observation] | None = [] if counts_links else None

    def candidates(self) -> DataFrame:
        """Pair each edge with all its candidate successors, including the turn angle and a same-class flag."""
        edges = directed_edges(
            self._links, ["name_norm", "func_class"], self._rules, self._length_crs
        )
        return successor_candidates(edges, self._rules, self._crowding.hubs)

    def successors(self) -> DataFrame:
        """Return each edge with its best successor, as ranked by `farelane.roads.successors`, or nulls if none."""
        edges = self._options([self._rules.turn_limit]).withColumn(
            "next", best_option(self._rules)
        )
        return edges.select(
            *split_edge_key("edge"), "name_norm", *split_edge_key("next", "next_")
        )

    def settings_sweep(self, turn_limits: Sequence[int]) -> DataFrame:
        """Compare the configured rules with each turn limit, with and without the class preference, in one pass."""
        settings = [
            (limit, prefer) for limit in turn_limits for prefer in (True, False)
        ]
        alternatives = [
            replace(self._rules, turn_limit=limit, prefer_same_class=prefer)
            for limit, prefer in settings
        ]
        return compare_rules(
            self._options([self._rules.turn_limit, *turn_limits]),
            self._rules,
            alternatives,
        )

    def chains(self, *columns: str) -> DataFrame:
        """Return one row per chain and position: ``chain_id``, a 1-based ``seq`` and the requested edge ``columns``.

        A chain starts at every edge with no predecessor, and ends when there is no successor or an edge would repeat.
        Chains that merge each include the shared edges. Of the rings (cycles that no chain reaches), only the one with
        the smallest edge key is kept, and only for streets with no other chain; with ``all_cycles`` in the rules, all
        are kept. The id is the SHA-256 of the first node and all link ids, joined by '-', so it is stable while the
        chain is unchanged. ``is_mixed`` indicates whether the chain contains both direction codes, and
        ``geometry_wkb`` is oriented in the direction of travel.
        """
        walks = self._walks(
            [name for name in columns if name != "is_mixed"] or ["link_id"]
        )
        return walks.filter(is_of_kind(*self._chain_kinds)).select(
            "chain_id", "seq", *columns
        )

    def link_counts(self) -> tuple[int, int]:
        """Return the total row count and the count with usable geometry. With ``counts_links``, run the job first."""
        # Spark prunes empty stages from the plan, which also drops their observed metrics.
        metrics = [
            get_observed_metrics(observation) for observation in self._counts or []
        ]
        if metrics and all(metrics):
            return sum(m["n_rows"] for m in metrics), sum(
                m["n_usable"] for m in metrics
            )
        counts = with_geometry_problem(self._links).selectExpr(
            "count(*)", "count_if(geometry_problem is null)"
        )
        return tuple(counts.first())

    def seeds(self) -> DataFrame:
        """Return the edges at which chains start. ``reason`` is 'no_predecessor', or 'fallback' for a ring."""
        columns = ["link_id", "dir_code", "name_norm"]
        seeds = (
            self._walks(columns)
            .filter(is_of_kind(*self._chain_kinds, WalkKind.TWIN))
            .filter("seq = 1")
        )
        reason = when(
            is_of_kind(WalkKind.OPEN, WalkKind.TWIN), "no_predecessor"
        ).otherwise("fallback")
        return seeds.select(*columns, reason.alias("reason"))

    def cycles(self) -> DataFrame:
        """Return one row per cycle in the successor graph, identified by its smallest edge key."""
        cycle_edges = self._walks(["edge", "name_norm", "length_ft"]).filter(
            ~is_of_kind(WalkKind.OPEN, WalkKind.TWIN)
        )
        cycles = cycle_edges.groupBy(
            "chain_id",
            "name_norm",
            is_of_kind(WalkKind.ENTERED_CYCLE).alias("is_entered"),
        ).agg(
            F.min("edge").alias("edge"),
            count("*").alias("n_edges"),
            F.sum("length_ft").alias("length_ft"),
        )
        return cycles.select(
            *split_edge_key("edge"), "name_norm", "n_edges", "length_ft", "is_entered"
        )

    def memberships(self) -> DataFrame:
        """Map each edge to the ``chain_id`` of every chain that contains it.

        Every edge appears at least once. Rows from walks that are not chains have a null ``chain_id``.
        """
        chain_id = when(is_of_kind(*self._chain_kinds), col("chain_id"))
        return self._walks(["link_id", "dir_code"]).select(
            "link_id", "dir_code", chain_id.alias("chain_id")
        )

    @property
    def _chain_kinds(self) -> list[WalkKind]:
        return [
            WalkKind.OPEN,
            WalkKind.FIRST_RING,
            *([WalkKind.OTHER_RING] if self._rules.all_cycles else []),
        ]

    @cached_property
    def _crowding(self) -> SkewedKeys:
        return detect_skewed_keys(self._links, self._sizes)

    def _measured(self, links: DataFrame) -> DataFrame:
        if self._counts is None:
            return with_measures(links, self._length_crs)
        self._counts.append(Observation())
        return with_measures(links, self._length_crs, self._counts[-1])

    def _ways(self, links: DataFrame) -> DataFrame:
        return expand_directions(self._measured(links), self._rules)

    def _options(self, turn_limits: Sequence[float]) -> DataFrame:
        hubs = self._crowding.hubs
        return with_candidates(
            assign_zones_by_junction(self._ways(self._links), hubs),
            hubs is not None,
            turn_limits,
        )

    def _walks(self, columns: Sequence[str]) -> DataFrame:
        """Return the complete walks of every `WalkKind`, which together cover all edges."""
        skewed_streets = self._crowding.streets
        if skewed_streets is None:
            return self._walks_of_small_streets(self._links, columns)
        regular = self._walks_of_small_streets(
            self._links.join(skewed_streets, "name_norm", "left_anti"), columns
        )
        skewed = self._walks_of_crowded_streets(
            self._links.join(skewed_streets, "name_norm", "left_semi"), columns
        )
        return regular.union(skewed.select(*regular.columns))

    def _walks_of_small_streets(
        self, links: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        return self._walk(assign_zones_by_street(self._measured(links)), columns)

    def _walks_of_crowded_streets(
        self, links: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        hubs = self._crowding.hubs
        columns = list(dict.fromkeys([*columns, *STITCHING_COLUMNS]))
        if hubs is None:
            travellable = travellable_links(self._measured(links), self._rules)
            return stitch_walks(
                self._walk(
                    assign_zones_by_endpoints(travellable, self._sizes.zone_digits),
                    columns,
                )
            )
        directions = assign_zones_by_nodes(
            self._ways(links), hubs, self._sizes.zone_digits
        )
        edges = with_candidates(
            directions, True, [self._rules.turn_limit], keep=["is_inlet", *columns]
        )
        return stitch_walks(
            walk_zones(edges.withColumn("next", best_option(self._rules)), columns)
        )

    def _walk(self, zoned_links: DataFrame, columns: Sequence[str]) -> DataFrame:
        edge_columns = {
            "edge": edge_key(),
            "is_inlet": expr("not if(dir_code = 'F', has_ref, has_nref)"),
            "is_outlet": expr("not if(dir_code = 'F', has_nref, has_ref)"),
        }
        edges = (
            expand_directions(zoned_links, self._rules)
            .filter("is_allowed")
            .withColumns(edge_columns)
        )
        return select_successors_and_walk(edges, columns, self._rules)
