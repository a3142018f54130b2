"""Streaming updates to the directed edge table from map change messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farelane.roads.edges import edge_table
from farelane.roads.rules import DEFAULT_LENGTH_CRS, DEFAULT_RULES, ChainRules
from farelane.roads.updates import get_latest_updates, get_upsert_records
from farelane.sources.scratch import materialize, scratch_scope
from farelane.sources.stored_table import StoredTable
from farelane.sources.tables import read_stream
from farelane.streaming.sink import (
    FILES_PER_BATCH,
    build_foreach_batch_writer,
    with_rocksdb_state_store,
)


def edge_updates_writer(
    source: str,
    edges: StoredTable,
    rules: ChainRules = DEFAULT_RULES,
    length_crs: int = DEFAULT_LENGTH_CRS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Build a writer that applies the updates in ``source`` to a stored `farelane.roads.edges.edge_table`.

    RocksDB state holds each link's latest update, including deletes, so an out-of-order update can't restore a
    deleted link.
    """

    def apply_updates(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            # The batch is read for both keys and records; materialize it to avoid updating the state twice.
            batch_df = materialize(batch_df, "updates")
            updated_edges_df = edge_table(
                get_upsert_records(batch_df), rules, length_crs
            )
            edges.replace(
                batch_df.selectExpr("string(link_id) as link_id"), updated_edges_df
            )

    updates_df = read_stream(
        with_rocksdb_state_store(edges.spark),
        source,
        "road_link_updates",
        files_per_batch,
    )
    return build_foreach_batch_writer(
        get_latest_updates(updates_df), edges, apply_updates
    )
