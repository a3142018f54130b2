"""Streaming updates to the ridership tables from counts, revisions and exports.

Corrections arrive months late and must not be dropped, so there is no watermark. State is one row per output group.
The latest-revisions stream also tracks every revision id for deduplication, so it uses the RocksDB state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from farelane.ridership.exports import EXPORT_FIELDS, with_dataset
from farelane.ridership.periods import route_changes, route_periods
from farelane.ridership.pilot import DEFAULT_PILOT, Pilot
from farelane.ridership.revisions import (
    REVISION_ORDER_COLUMNS,
    ROUTE_DAY_KEY,
    split_revisions,
)
from farelane.ridership.series import daily_means
from farelane.sources.csv_files import (
    rejected_records,
    read_csv_stream,
    valid_records,
    parse_csv,
    rejected_lines,
)
from farelane.sources.scratch import materialize, scratch_scope
from farelane.sources.stored_table import StoredTable
from farelane.sources.tables import read_stream
from farelane.streaming.sink import (
    FILES_PER_BATCH,
    build_foreach_batch_writer,
    with_rocksdb_state_store,
)


def daily_series_writer(
    source: str,
    series: StoredTable,
    pilot: Pilot = DEFAULT_PILOT,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Build a writer that upserts the daily means of pilot and other routes from the counts in ``source``."""
    daily_df = daily_means(
        read_stream(series.spark, source, "total_ridership", files_per_batch), pilot
    )
    return build_foreach_batch_writer(
        daily_df,
        series,
        lambda df, _: series.upsert(df, ["route_group", "service_date"]),
    )


def route_changes_writer(
    source: str,
    changes: StoredTable,
    pilot: Pilot = DEFAULT_PILOT,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Build a writer that upserts each route's before-and-after change from the counts in ``source``."""
    routes_df = route_changes(
        route_periods(
            read_stream(changes.spark, source, "total_ridership", files_per_batch),
            pilot,
        )
    )
    return build_foreach_batch_writer(
        routes_df,
        changes,
        lambda df, _: changes.upsert(df, ["route_group", "route_id"]),
    )


def latest_revisions_writer(
    source: str, target: StoredTable, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamWriter:
    """Build a writer that upserts the latest revision and the revision count for each route-day."""
    revisions_df = read_stream(
        with_rocksdb_state_store(target.spark),
        source,
        "ridership_revisions",
        files_per_batch,
    )
    valid_df, _ = split_revisions(revisions_df)
    latest_revision = max_by(
        struct("revision_id", "riders", "is_fare_free"), struct(*REVISION_ORDER_COLUMNS)
    )
    route_days_df = (
        valid_df.dropDuplicates(["revision_id"])
        .groupBy(*ROUTE_DAY_KEY)
        .agg(latest_revision.alias("newest"), count("*").alias("n_revisions"))
        .select(*ROUTE_DAY_KEY, "newest.*", "n_revisions")
    )
    return build_foreach_batch_writer(
        route_days_df, target, lambda df, _: target.upsert(df, ROUTE_DAY_KEY)
    )


def rejected_revisions_writer(
    source: str, rejects: StoredTable, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamWriter:
    """Build a writer that quarantines revisions with no route or date. Run it alongside `latest_revisions_writer`."""
    _, rejected_df = split_revisions(
        read_stream(rejects.spark, source, "ridership_revisions", files_per_batch)
    )
    return build_foreach_batch_writer(
        rejected_df,
        rejects,
        lambda df, batch_id: rejects.append_once(df, f"batch{batch_id}"),
    )


def build_exports_writer(
    source: str,
    counts: StoredTable,
    rejects: StoredTable,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Build a writer that loads each CSV export in ``source`` exactly once.

    Valid records go to ``counts`` and rejected records to ``rejects``.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            records_df = materialize(parse_csv(batch_df, EXPORT_FIELDS), "csv")
            rejects.append_once(rejected_lines(records_df), f"batch{batch_id}")
            counts.append_once(
                with_dataset(valid_records(records_df)), f"batch{batch_id}"
            )

    return build_foreach_batch_writer(
        read_csv_stream(counts.spark, source, files_per_batch), counts, load_batch
    )


def summarize_loaded_files(
    counts_df: DataFrame, rejected_lines_df: DataFrame
) -> DataFrame:
    """Count valid and rejected records, and sum the valid records' riders, for each ``file`` with stored records."""
    rejected_df = rejected_records(rejected_lines_df).selectExpr(
        "file", "false", "null"
    )
    records_df = counts_df.selectExpr("file", "true as is_good", "riders").union(
        rejected_df
    )
    return records_df.groupBy("file").agg(
        count_if("is_good").alias("good_records"),
        expr("count_if(not is_good) as bad_records"),
        expr("zeroifnull(sum(riders)) as riders_sum"),
    )
