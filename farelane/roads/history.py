"""Maintain a type 2 slowly changing dimension (SCD2) of road links for point-in-time joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from farelane.operators.keyed import get_latest_per_key
from farelane.operators.ordered import (
    with_range_buckets,
    with_running_total,
    with_neighbour,
)
from farelane.sources.scratch import materialize, scratch_scope
from farelane.sources.stored_table import StoredTable

_VERSION_COLUMNS = ("link_id", "version", "valid_from", "valid_to", "update_id")


def initialize_history(history: StoredTable, links: DataFrame) -> None:
    """Overwrite the history with a map release, storing each link as version 1 with unbounded validity."""
    validity_exprs = [
        f"cast(null as timestamp_ntz) as {name}" for name in ("valid_from", "valid_to")
    ]
    select_exprs = [
        "link_id",
        "1 as version",
        *validity_exprs,
        "bigint(null) as update_id",
        "* except (link_id)",
    ]
    history.overwrite(links.distinct().selectExpr(*select_exprs))


def merge_into_history(history: StoredTable, updates: DataFrame) -> None:
    """Merge change messages into the history. A version is valid from its message until the next change or deletion.

    For messages with the same link and timestamp, the highest ``update_id`` takes precedence. A no-op message creates
    no version but stays in the change log, since a late-arriving message may precede it. The merge is therefore
    idempotent and independent of delivery order. Only the versions of links in ``updates`` are rewritten.
    """
    change_log = history.companion("messages")
    existing = history.read()
    change_log.upsert(updates, ["update_id"])
    state = struct(*existing.drop(*_VERSION_COLUMNS).columns).alias("state")
    with scratch_scope():
        affected_ids = materialize(
            updates.select("link_id").distinct(), "touched-links"
        )
        initial_states = existing.filter("valid_from is null").select(
            "link_id", "valid_from", "update_id", state
        )
        new_state = when(col("change_type") != "DELETE", state)
        logged_states = change_log.read().select(
            "link_id", "published_at", "update_id", new_state
        )
        states = initial_states.union(logged_states).join(
            affected_ids, "link_id", "left_semi"
        )
        history.replace(
            affected_ids,
            _versions(
                get_latest_per_key(states, ["link_id", "valid_from"], ["update_id"])
            ),
        )


def _versions(states: DataFrame) -> DataFrame:
    """Build numbered versions with validity intervals from each link's state changes.

    ``state`` holds the link's attributes, or null while the link does not exist. Links with many states are spread
    across range buckets to limit skew.
    """
    states = with_range_buckets(
        materialize(states, "states"), ["link_id", "valid_from"]
    )
    changes = with_neighbour(states, "state", "valid_from", "link_id").filter(
        "state is distinct from neighbour"
    )
    changes = materialize(changes.drop("neighbour"), "changes")
    intervals = with_neighbour(
        changes, "valid_from", "valid_from", "link_id", following=True
    ).filter("state is not null")
    numbered = with_running_total(
        intervals.withColumn("one", lit(1)), "one", ["valid_from"], by=["link_id"]
    )
    return numbered.selectExpr(
        "link_id",
        "int(before + 1) as version",
        "valid_from",
        "neighbour as valid_to",
        "update_id",
        "state.*",
    )
