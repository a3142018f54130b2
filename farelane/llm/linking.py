"""Shared utilities for near-duplicate search: splitting skewed buckets and computing connected components."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from farelane.llm.arrays import iter_group_batches
from farelane.llm.frames import repartition_and_sort
from farelane.operators.components import with_components
from farelane.operators.keyed import join_group_aggregates
from farelane.sources.scratch import materialize, materialize_with_metrics

SearchTile = Callable[[pa.RecordBatch, slice, slice], Iterable[pa.RecordBatch]]


def search_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    search: SearchTile,
    schema: str,
    part_rows: int,
) -> DataFrame:
    """Call ``search(tile, left, right)`` so that each pair of rows in a bucket is covered by exactly one call.

    Buckets with more than ``part_rows`` rows are split into parts by hashing the unique ``node`` column. Each pair of
    parts forms a tile, the unit of work for a task. ``left`` and ``right`` are the row slices of the two parts within
    the tile, and are equal when a part is compared with itself.
    """
    sizes = df.groupBy(*bucket_cols).agg(ceil(count("*") / part_rows).alias("n_parts"))
    n_parts = coalesce("n_parts", lit(1))
    tiled = (
        df.join(
            materialize(sizes.filter("n_parts > 1"), "crowded-buckets"),
            list(bucket_cols),
            "left",
        )
        .withColumn("part", pmod(xxhash64("node"), n_parts))
        .withColumn("faces", explode(sequence(lit(0), n_parts - 1)))
        .withColumns(
            {"low_part": least("part", "faces"), "high_part": greatest("part", "faces")}
        )
        .drop("n_parts", "faces")
    )
    tile_key = [*bucket_cols, "low_part", "high_part"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_group_batches(batches, tile_key):
            part = tile["part"].to_numpy()
            n_left, n_right = (
                int((part == tile[name][0].as_py()).sum())
                for name in ("low_part", "high_part")
            )
            if n_left and n_right and len(tile) > 1:
                yield from search(
                    tile, slice(0, n_left), slice(len(tile) - n_right, len(tile))
                )

    return repartition_and_sort(tiled, tile_key, ["part"]).mapInArrow(
        search_partition, schema
    )


class SpanningForest:
    """Union-find over a tile's rows. Preserves the connectivity of any number of links with fewer than ``n_rows``."""

    def __init__(self, n_rows: int):
        self.root = np.arange(n_rows)

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        while (roots_differ := self.root[src] != self.root[dst]).any():
            src = self.root[src[roots_differ]]
            dst = self.root[dst[roots_differ]]
            np.minimum.at(self.root, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparent := self.root[self.root]) != self.root).any():
                self.root = grandparent


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each ``node``'s connected component over ``(u, v)`` edges."""
    edges, metrics = materialize_with_metrics(
        edges.select("u", "v", col("u").alias("place")).distinct(), "links"
    )
    members = (
        with_components(edges, metrics["n_rows"])
        .selectExpr("explode(array(u, v)) as node", "component")
        .distinct()
    )
    members = materialize(
        members.join(nodes.select("node", "first_id"), "node"), "members"
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = join_group_aggregates(members, component_ids, "component").select(
        "node", "component_id"
    )
    return nodes.join(assignments, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
