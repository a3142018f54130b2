"""Test each stream with out-of-order micro-batches and a simulated crash between a batch write and its commit.

The file that arrives after the restart has a modification time one month older than the others.
"""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelane.roads.edges import edge_table
from farelane.sources.csv_files import file_name
from farelane.sources.stored_table import StoredTable
from farelane.sources.tables import read_table, table_path
from farelane.streaming import ridership, roads
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import write_rows, write_tables


@pytest.fixture
def arrivals(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("arrivals")


@pytest.fixture
def table(spark, tmp_path_factory) -> StoredTable:
    return StoredTable(spark, str(tmp_path_factory.mktemp("table")))


def run_available_now(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def delete_last_commit(table: StoredTable) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the last batch was written."""
    commits_dir = Path(table.path.removeprefix("file:")) / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        path.unlink()


def backdate(path: Path) -> None:
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


def uses_rocksdb_state_store(table: StoredTable) -> bool:
    return (
        "RocksDBStateStoreProvider"
        in Path(table.path.removeprefix("file:"), "progress/offsets/0").read_text()
    )


def replay_stream(
    input_dir: str, name: str, landing_dir: Path, table: StoredTable, build_writer
) -> None:
    rows = pq.read_table(table_path(input_dir, name)).to_pylist()
    random.Random(8).shuffle(rows)
    for file_index in range(2):
        write_rows(landing_dir / f"{file_index}.parquet", name, rows[file_index::3])
    run_available_now(build_writer(str(landing_dir), table, files_per_batch=1))
    delete_last_commit(table)
    write_rows(landing_dir / "2.parquet", name, rows[2::3])
    backdate(landing_dir / "2.parquet")
    run_available_now(build_writer(str(landing_dir), table, files_per_batch=1))


@pytest.mark.parametrize(
    ("source", "writer", "definition"),
    [
        ("total_ridership", ridership.daily_series_writer, "daily_means"),
        ("total_ridership", ridership.route_changes_writer, "route_ridership_change"),
        ("ridership_revisions", ridership.latest_revisions_writer, "latest_revisions"),
    ],
)
def test_stream_output_matches_batch_query(
    odd_dir, arrivals, table, source, writer, definition
):
    replay_stream(odd_dir, source, arrivals, table, writer)
    assert_matches_sql(table.read(), definition, odd_dir)
    assert uses_rocksdb_state_store(table) == (source == "ridership_revisions")


def test_revisions_without_route_or_date_are_quarantined_exactly_once(
    spark, odd_dir, arrivals, table
):
    replay_stream(
        odd_dir,
        "ridership_revisions",
        arrivals,
        table,
        ridership.rejected_revisions_writer,
    )
    revisions_df = read_table(spark, odd_dir, "ridership_revisions")
    expected = revisions_df.filter("route_id is null or service_date is null").collect()
    assert expected
    assert_same_rows(table.read(), expected)


def test_link_updates_are_applied_to_stored_edges(
    spark, odd_dir, arrivals, table, tmp_path
):
    table.overwrite(edge_table(read_table(spark, odd_dir, "road_links")))
    replay_stream(
        odd_dir, "road_link_updates", arrivals, table, roads.edge_updates_writer
    )
    merged_dir = write_tables(
        tmp_path, {"road_links": fetch_sql_rows("road_links_merge_updates", odd_dir)}
    )
    assert_matches_sql(table.read(), "directed_edges", merged_dir, slack=1e-6)
    assert uses_rocksdb_state_store(table)


def test_each_export_is_loaded_exactly_once(spark, arrivals, table, tmp_path):
    rejects_table = StoredTable(spark, str(tmp_path))
    (arrivals / "total-1 [a].csv").write_text("route_id,riders\nA,5\nA,5\nB,pending\n")
    (arrivals / "paid-1.csv").write_text('riders,date\nNA,x\n1,"open\n2,y\n')
    run_available_now(
        ridership.build_exports_writer(
            str(arrivals), table, rejects_table, files_per_batch=1
        )
    )
    delete_last_commit(table)
    (arrivals / "total-2.csv").write_text("riders\n7\n")
    backdate(arrivals / "total-2.csv")
    (arrivals / "total-3.csv").write_text("")
    run_available_now(
        ridership.build_exports_writer(
            str(arrivals), table, rejects_table, files_per_batch=1
        )
    )

    report_df = ridership.summarize_loaded_files(
        table.read(), rejects_table.read()
    ).withColumn("file", file_name())
    assert_same_rows(
        report_df,
        [
            ("total-1 [a].csv", 2, 1, 10),
            ("paid-1.csv", 1, 1, 0),
            ("total-2.csv", 1, 0, 7),
        ],
    )
    assert_same_rows(
        table.read().groupBy("dataset").count(), [("total", 3), ("paid", 1)]
    )
