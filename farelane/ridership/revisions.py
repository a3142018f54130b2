"""Corrected and late-arriving daily counts. The latest revision per route-day applies, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from farelane.operators.keyed import update_latest_state
from farelane.sources.stored_table import StoredTable

ROUTE_DAY_KEY = ["route_id", "service_date"]
REVISION_ORDER_COLUMNS = ["received_at", "revision_id"]


def split_revisions(revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split revisions into (valid, invalid). A valid revision has a non-null route and date."""
    has_key = expr("route_id is not null and service_date is not null")
    return revisions.filter(has_key), revisions.filter(~has_key)


def initialize_counts_table(table: StoredTable, counts: DataFrame) -> None:
    """Overwrite the ridership table with the initial counts, setting ``revised`` to false."""
    table.overwrite(counts.withColumn("revised", lit(False)))


def merge_revisions(
    table: StoredTable, revisions: DataFrame, rejects_table: StoredTable
) -> None:
    """Upsert the latest revision of each route-day, replacing all stored rows for that key. The merge is idempotent."""
    valid, invalid = split_revisions(revisions)
    rejects_table.upsert(invalid, ["revision_id"])
    latest = update_latest_state(table, valid, ROUTE_DAY_KEY, REVISION_ORDER_COLUMNS)
    table.upsert(
        latest.selectExpr(*ROUTE_DAY_KEY, "riders", "is_fare_free", "true as revised"),
        ROUTE_DAY_KEY,
    )
