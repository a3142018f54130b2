"""Vectorized processing of sorted rows in blocks of bounded size.

Road graphs have strong locality. When rows are sorted by street or location, most of a row's neighbours fall in the
same block and can be processed together. Only links that cross a block boundary need joins.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_ROWS = 250_000

BlockTransform = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]

# Large enough to amortize the fixed overhead of an array operation, and small enough to fit in the CPU cache.
_GROUP_BATCH_ROWS = 30_000


def map_blocks(
    df: DataFrame,
    order_by: Sequence[str],
    transform: BlockTransform,
    schema: StructType | str,
    n_rows: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Sort ``df``, split it into blocks of at most ``block_rows`` rows, and apply ``transform`` to each block.

    End ``order_by`` with a unique key, so that range partitioning can split hot keys. ``n_rows`` is the row count, or
    an upper bound on it.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_size(batches, block_rows):
            yield from transform(block)

    max_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(1, min(max_tasks, math.ceil(n_rows / block_rows)))
    return (
        df.repartitionByRange(n_tasks, *order_by)
        .sortWithinPartitions(*order_by)
        .mapInArrow(map_partition, schema)
    )


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort within partitions by ``key``. Spark skips the shuffle and sort if already satisfied."""
    return df.repartition(key).sortWithinPartitions(key)


def map_group_batches(
    df: DataFrame, key: str, transform: BlockTransform, schema: StructType | str
) -> DataFrame:
    """Apply ``transform`` to blocks of complete groups: like ``applyInArrow``, but with many small groups per call.

    Each group's rows must be contiguous, as produced by `cluster_by_key`. The ``key`` must not be null, and the caller
    is responsible for bounding group size.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_at_group_boundaries(batches, key):
            yield from transform(block)

    return df.mapInArrow(map_partition, schema)


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_capacity = [], block_rows
    for batch in batches:
        while len(batch) >= remaining_capacity:
            yield pa.concat_batches([*buffer, batch.slice(0, remaining_capacity)])
            batch = batch.slice(remaining_capacity)
            buffer = []
            remaining_capacity = block_rows
        buffer.append(batch)
        remaining_capacity -= len(batch)
    if remaining_capacity < block_rows:
        yield pa.concat_batches(buffer)


def _rebatch_at_group_boundaries(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        last_group_start = batch[key].index(batch[key][-1]).as_py()
        if last_group_start and sum(map(len, buffer)) >= _GROUP_BATCH_ROWS:
            buffer.append(batch.slice(0, last_group_start))
            yield _flush_buffer(buffer)
            batch = batch.slice(last_group_start)
        buffer.append(batch)
    if buffer:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the buffer, so that rows aren't held in memory twice during processing."""
    block = pa.concat_batches(buffer)
    buffer.clear()
    return block
