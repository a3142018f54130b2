"""DataFrame utilities shared by several operators."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import iadd
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, pmod, xxhash64

_HASH_RANGE = 1 << 40
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are very few input files. Use before work far costlier than a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Count the files in the JVM. Fetching a million names one by one would take minutes.
    return (
        df.repartition(cores) if 0 < len(df._jdf.inputFiles()) < min(cores, 4) else df
    )


def repartition_and_sort(
    df: DataFrame, key_cols: Sequence[str], sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Repartition by key and sort each partition. Avoids AQE coalescing, since a small group can still be expensive."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(
        *key_cols, *sort_cols
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest key hashes. The result is independent of partitioning.

    A prefilter with a generous margin keeps the total task output close to the sample size.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def sum_vectors(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    length: int,
) -> np.ndarray:
    """Sum the integer vectors that ``vector_fn`` yields for each partition. Integer sums are order-independent."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = reduce(iadd, vector_fn(batches), np.zeros(length, np.int64))
        index = np.flatnonzero(total)
        yield pa.record_batch({"index": index, "amount": total[index]})

    sums = (
        df.mapInArrow(sum_partition, "index long, amount long")
        .groupBy("index")
        .sum("amount")
        .toArrow()
    )
    total = np.zeros(length, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


@contextmanager
def batches_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``n_bytes``. Each is buffered several times in transfer to Python."""
    previous = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code, so executors don't need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self._model),)
