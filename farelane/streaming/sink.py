"""Sink and state store helpers shared by the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from farelane.sources.stored_table import StoredTable

# Maximum files per micro-batch, so that the backlog after a long outage is processed incrementally.
FILES_PER_BATCH = 1000

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config and a RocksDB state store, so that state can exceed the heap."""
    session = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - session.conf.getAll.items()
    for name, value in (*inherited_conf, *_ROCKSDB_STATE_SETTINGS.items()):
        session.conf.set(name, value)
    return session


def build_foreach_batch_writer(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's updated rows to ``write_batch``. Set a trigger and start it.

    The checkpoint is stored in the table directory, so a restart resumes in sync with the table. Spark replays an
    interrupted batch, so ``write_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/progress"
    )
    return writer.foreachBatch(write_batch)
