"""Per-key operations that are robust to data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from farelane.sources.scratch import materialize
from farelane.sources.stored_table import StoredTable


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Uses partial aggregation and also works on streams."""
    value_cols = [name for name in df.columns if name not in key]
    return (
        df.groupBy(*key)
        .agg(max_by(struct(*value_cols), struct(*order_by)).alias("_row"))
        .select(*key, "_row.*")
    )


def update_latest_state(
    table: StoredTable, messages: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """For each key in ``messages``, upsert and return the latest message received since ``table`` was created.

    The state is stored in the table's directory, so that late-arriving older messages don't overwrite newer ones.
    """
    state_table = table.companion("latest_messages")
    if state_table.exists():
        previous_state = state_table.read().join(
            messages.select(*key).distinct(), list(key), "left_semi"
        )
        messages = messages.unionByName(previous_state)
    latest = get_latest_per_key(messages, key, order_by)
    state_table.upsert(latest, key)
    return latest


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, key: str | list[str]
) -> DataFrame:
    """Join per-key aggregates back to rows whose keys may be skewed.

    Spark can't split a skewed join partition when the other side comes directly from an aggregation on the same key.
    Once materialized, the aggregates are broadcast if their actual size allows; otherwise the partition is split.
    """
    return df.join(materialize(aggregates, "figures"), key)


def salt_skewed_join(
    left: DataFrame, right: DataFrame, key: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides for a join on ``key`` and ``part``. ``hot_keys`` lists keys skewed on both, with ``n_parts``.

    Such a key has small input but large output, so Spark would leave it in one task. Its left rows are hashed into
    parts, its right rows are replicated to each part, and the parts are spread over a fixed number of tasks.
    """
    n_parts = coalesce("n_parts", lit(1))
    n_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = left.join(hot_keys, key, "left").withColumn(
        "part", pmod(xxhash64(*left.columns), n_parts)
    )
    replicated = right.join(hot_keys, key, "left").withColumn(
        "part", explode(sequence(lit(0), n_parts - 1))
    )
    salted, replicated = (
        side.drop("n_parts").repartition(n_tasks, *key, "part")
        for side in (salted, replicated)
    )
    return salted, replicated
