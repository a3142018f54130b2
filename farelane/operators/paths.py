"""Traversal and cycle detection by pointer doubling, for graphs in which every node has at most one successor.

Self-joining the n-step jump table gives the 2n-step jump table, so the number of joins is logarithmic in the length of
the longest walk. No step needs a whole walk in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from farelane.sources.scratch import materialize_with_metrics


class SuccessorGraph:
    """A graph built from rows with a unique ``node``, a nullable ``next`` node, a ``size`` and a unique ``label``."""

    def __init__(self, nodes: DataFrame):
        self._nodes, metrics = materialize_with_metrics(
            nodes, "nodes", n_jumps=count("next")
        )
        # Table k maps each node to the node 2^k steps ahead, with the total size and minimum label of the nodes
        # traversed, excluding the destination.
        self._jumps: list[DataFrame] = []
        # Jumps on non-terminating walks, each with the minimum label of the ``cycle`` it reaches.
        self._endless: DataFrame | None = None

        jumps = self._nodes.filter("next is not null").select(
            "node", "next", "size", "label"
        )
        n_jumps = metrics["n_jumps"]
        while n_jumps and not self.has_cycles:
            self._jumps.append(jumps)
            doubled, metrics = materialize_with_metrics(
                _double_pointers(jumps), "jumps", news=count_if("is_news")
            )
            # If no jump was dropped, all lead into cycles. If none found a smaller label, each spans its whole
            # cycle. If the doubled jumps also reach the same nodes, every destination is on a cycle.
            if (
                metrics["n_rows"] == n_jumps
                and not metrics["news"]
                and jumps.join(doubled, "next", "left_anti").isEmpty()
            ):
                self._endless = doubled
            jumps, n_jumps = doubled, metrics["n_rows"]

    @property
    def has_cycles(self) -> bool:
        return self._endless is not None

    def sources(self) -> DataFrame:
        """Return each ``node`` that has no predecessor."""
        return self._nodes.select("node").join(
            self._nodes.selectExpr("next as node").distinct(), "node", "left_anti"
        )

    def cycles(self) -> DataFrame:
        """Return one row per cycle, with its minimum ``label`` and whether it ``is_entered`` from an outside node."""
        if self._endless is None:
            return self._nodes.selectExpr("label", "false as is_entered").limit(0)
        by_cycle = self._endless.groupBy(col("cycle").alias("label"))
        return by_cycle.agg(expr("count(*) > count(distinct next) as is_entered"))

    def follow(self, start_nodes: DataFrame) -> DataFrame:
        """Traverse from each start ``node``, returning a row for it and for the first visit to each later node.

        The ``offset`` accumulates the sizes of the preceding nodes. The other columns identify the walk.
        """
        walk_key = start_nodes.drop("node", "offset").columns
        visits = start_nodes
        for jumps in self._jumps:
            visits = (
                visits.join(jumps.select("node", "next", "size"), "node", "left")
                .selectExpr(
                    *walk_key,
                    "stack(2, node, offset, next, offset + size) as (node, offset)"
                )
                .filter("node is not null")
            )
            if self.has_cycles:
                visits = visits.groupBy(*walk_key, "node").agg(
                    F.min("offset").alias("offset")
                )
        return visits


def _double_pointers(jumps: DataFrame) -> DataFrame:
    pairs = jumps.alias("first").join(
        jumps.alias("second"), expr("first.next = second.node")
    )
    return pairs.selectExpr(
        "first.node",
        "second.next",
        "first.size + second.size as size",
        "least(first.label, second.label) as label",
        "second.label < first.label as is_news",
        "second.label as cycle",
    )
