"""A two-pass external shuffle into shards, using only built-in Spark functions.

The first pass partitions records by a seeded hash, using enough buckets that each fits in memory.
The second assigns each bucket to a task, which applies a Fisher-Yates shuffle and writes the result. Concatenating
the buckets gives a uniformly random permutation of all records, which is split into equal contiguous shards.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from farelane.sources.files import escape_glob
from farelane.sources.scratch import materialize_with_metrics

# Estimated memory overhead per record, added to its stated size so that tiny records can't overfill a bucket.
_RECORD_OVERHEAD = 256


def shuffle_into_shards(
    records: DataFrame,
    key: Sequence[str],
    size: Column,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Randomly order the records, returning ``shard``, ``slot`` (zero-based per shard) and the full ``record``.

    Shard row counts differ by at most one. The order depends on the seed, the ``key`` columns and the sum of ``size``
    (the record size in bytes), but not on the input partitioning.

    All rows are kept, including nulls and duplicates, and a null size counts as 0. Rows with equal keys share a bucket,
    so the key should be nearly unique; duplicate texts with different ids are distributed like any other rows. A
    record larger than ``bucket_bytes`` just enlarges its bucket. Input columns are nested in ``record`` to avoid name
    collisions. Empty input produces empty output.
    """
    key_hash = xxhash64(lit(seed), *key).alias("draw")
    estimated_bytes = (coalesce(size, lit(0)).cast("long") + _RECORD_OVERHEAD).alias(
        "weight"
    )
    hashed_keys, metrics = materialize_with_metrics(
        records.select(key_hash, estimated_bytes), "draws", weight=F.sum("weight")
    )
    n_rows = max(metrics["n_rows"], 1)
    n_buckets = math.ceil((metrics["weight"] or 1) / bucket_bytes)
    bucket = pmod("draw", lit(n_buckets)).cast("int").alias("bucket")

    # To avoid a join, add one row per bucket holding its offset: the number of records in all preceding buckets.
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    offset_rows = (
        hashed_keys.groupBy(bucket)
        .count()
        .select("bucket", bucket_offset.alias("before"))
    )
    entries = records.select(key_hash, struct("*").alias("record")).select(
        bucket, struct("*").alias("entry")
    )
    # Rows arrive in arbitrary order; sort them first so that task retries are deterministic.
    sorted_entries = array_sort(
        collect_list("entry"), lambda a, b: _compare(a["draw"], b["draw"])
    )
    buckets = (
        entries.unionByName(offset_rows, allowMissingColumns=True)
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .agg(sorted_entries.alias("entries"), F.max("before").alias("before"))
    )

    swap_targets = transform(
        "entries", lambda _, step: pmod(xxhash64(lit(seed), "bucket", step), step + 1)
    )
    shuffled = transform(
        fisher_yates_order(swap_targets), lambda index: get("entries", index)["record"]
    )
    position = col("before") + col("place")
    shard = call_function("div", position * n_shards, lit(n_rows))
    shard_start = call_function("div", shard * n_rows + (n_shards - 1), lit(n_shards))
    return buckets.select(
        "before", posexplode(shuffled).alias("place", "record")
    ).select(
        shard.cast("int").alias("shard"),
        (position - shard_start).alias("slot"),
        "record",
    )


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write records to a new ``path``, partitioned by shard with consecutive slots per file, and read them back."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return (
        shuffled.sparkSession.read.schema(shuffled.schema)
        .parquet(escape_glob(path))
        .select(*shuffled.columns)
    )


def fisher_yates_order(swap_targets: Column) -> Column:
    """Permute ``0 .. n-1`` by swapping positions ``step`` and ``swap_targets[step]`` for steps ``n-1`` down to 0.

    Spark arrays are immutable, and copying one per swap would be quadratic. However, each step finalizes its position
    with the value currently at its target. That value is the target index itself, unless an earlier swap had the same
    target. In that case it is the value from that swap's own position, which is resolved the same way. Pointer
    doubling resolves all these chains at once, so the shuffle takes O(n log n) operations.
    """
    return _let(
        swap_targets,
        lambda targets: _let(
            sort_array(transform(targets, _encode_swap)),
            lambda swaps: _order(targets, swaps),
        ),
    )


def _order(targets: Column, swaps: Column) -> Column:
    exponents = sequence(floor(log2(F.size(targets))), lit(0))

    def find_previous_swap(target: Column, step: Column) -> Column:
        """Binary-search the sorted swaps for the smallest step above ``step`` with this ``target``, or return null."""

        def advance(cursor: Column, exponent: Column) -> Column:
            candidate = cursor + call_function("shiftleft", lit(1), exponent)
            return when(
                get(swaps, candidate - 1) <= _encode_swap(target, step), candidate
            ).otherwise(cursor)

        def decode_step(cursor: Column) -> Column:
            swap_step = get(swaps, cursor) - _encode_swap(target, lit(0))
            return when(swap_step < F.size(targets), swap_step.cast("int"))

        return aggregate(exponents, lit(0), advance, decode_step)

    def resolve_sources(pointers: Column) -> Column:
        sources = transform(
            targets,
            lambda target, step: coalesce(
                get(pointers, find_previous_swap(target, step)), target
            ),
        )
        return sources.cast("array<int>")

    initial_pointers = transform(
        targets, lambda _, step: coalesce(find_previous_swap(step, step), step)
    )
    return aggregate(
        exponents,
        initial_pointers,
        lambda acc, _: transform(acc, lambda i: get(acc, i)),
        resolve_sources,
    )


def _encode_swap(target: Column, step: Column) -> Column:
    return shiftleft(target.cast("long"), 32) + step


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every element of an array."""
    return transform(array(value), body)[0]


def _compare(left: Column, right: Column) -> Column:
    return (left > right).cast("int") - (left < right).cast("int")
