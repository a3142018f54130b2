from farelane.ridership.revisions import merge_revisions, initialize_counts_table
from farelane.sources.stored_table import StoredTable
from farelane.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows


def test_merge_handles_out_of_order_batches_and_is_idempotent(spark, odd_dir, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/counts")
    rejects = StoredTable(spark, f"{tmp_path}/rejects")
    revisions_df = read_table(spark, odd_dir, "ridership_revisions")
    initialize_counts_table(table, read_table(spark, odd_dir, "total_ridership"))
    for batch_filter in ("received_at >= '2023-11-03'", "received_at < '2023-11-03'"):
        merge_revisions(table, revisions_df.filter(batch_filter), rejects)
    assert_matches_sql(table.read(), "ridership_merge_revisions", odd_dir)
    expected_rejects = revisions_df.filter(
        "route_id is null or service_date is null"
    ).collect()
    assert_same_rows(rejects.read(), expected_rejects)

    merge_revisions(table, revisions_df, rejects)
    assert_matches_sql(table.read(), "ridership_merge_revisions", odd_dir)
    assert_same_rows(rejects.read(), expected_rejects)


def test_revision_state_survives_compaction_but_not_reinitialization(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/counts")
    rejects = StoredTable(spark, f"{tmp_path}/rejects")
    counts_df = spark.sql(
        "select 'A' as route_id, '2023-01-01' as service_date, 1L as riders, 0 as is_fare_free"
    )

    def merge_and_read_riders(riders: int) -> int:
        metadata_exprs = (
            f"{riders}L as revision_id",
            "timestamp_ntz'2023-02-01' as received_at",
        )
        merge_revisions(
            table,
            counts_df.selectExpr(
                *metadata_exprs, "* except (riders)", f"{riders}L as riders"
            ),
            rejects,
        )
        return table.read().first().riders

    initialize_counts_table(table, counts_df)
    assert merge_and_read_riders(999) == 999
    table.compact()
    assert merge_and_read_riders(7) == 999
    initialize_counts_table(table, counts_df)
    assert merge_and_read_riders(7) == 7
