import pytest

from farelane.plans import roads
from farelane.roads.dimension import refresh_dimension, release_from_table
from farelane.roads.updates import merge_updates, refresh_affected_streets
from farelane.sources.stored_table import StoredTable
from farelane.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import write_tables


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def before_and_after(request, tmp_path_factory) -> tuple[str, str]:
    before_dir = request.getfixturevalue(request.param)
    merged_tables = {
        "road_links": fetch_sql_rows("road_links_merge_updates", before_dir)
    }
    return before_dir, write_tables(tmp_path_factory.mktemp("merged"), merged_tables)


def test_incremental_refresh_matches_full_refresh(spark, before_and_after):
    before_dir, after_dir = before_and_after
    assert_matches_sql(
        roads.road_dimension_incremental_refresh(spark, before_dir),
        "road_dimension",
        after_dir,
        slack=1e-6,
    )


def test_refresh_rewrites_only_affected_streets_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    first_run_rows = roads.road_dimension_incremental_refresh(
        spark, odd_dir, str(tmp_path)
    ).collect()
    table = StoredTable(spark, str(tmp_path))
    refresh_affected_streets(
        table,
        *(
            read_table(spark, odd_dir, name)
            for name in ("road_links", "road_link_updates")
        ),
    )
    assert_same_rows(table.read(), first_run_rows)
    rewritten_streets = {
        row.route_name for row in spark.read.parquet(f"{tmp_path}/*-change").collect()
    }
    assert "LONGRD" in rewritten_streets and "RINGWITHSTEM" not in rewritten_streets


def test_merge_updates_is_idempotent(spark, odd_dir, tmp_path):
    roads.road_links_merge_updates(spark, odd_dir, str(tmp_path))
    table = StoredTable(spark, str(tmp_path))
    merge_updates(table, read_table(spark, odd_dir, "road_link_updates"))
    assert_matches_sql(table.read(), "road_links_merge_updates", odd_dir)


def test_late_arriving_updates_do_not_overwrite_newer_data(spark, odd_dir, tmp_path):
    links_table = StoredTable(spark, f"{tmp_path}/links")
    dimension_table = StoredTable(spark, f"{tmp_path}/dimension")
    links_table.overwrite(read_table(spark, odd_dir, "road_links").distinct())
    refresh_dimension(release_from_table(links_table.read()), dimension_table)
    for batch_filter in ("published_at >= '2025-09-03'", "published_at < '2025-09-03'"):
        updates_df = read_table(spark, odd_dir, "road_link_updates").filter(
            batch_filter
        )
        refresh_affected_streets(dimension_table, links_table.read(), updates_df)
        merge_updates(links_table, updates_df)

    assert_matches_sql(links_table.read(), "road_links_merge_updates", odd_dir)
    merged_dir = write_tables(
        tmp_path, {"road_links": fetch_sql_rows("road_links_merge_updates", odd_dir)}
    )
    assert_matches_sql(dimension_table.read(), "road_dimension", merged_dir, slack=1e-6)


def test_chain_id_changes(spark, before_and_after):
    def load_chain_summaries(input_dir: str) -> dict:
        summaries = {}
        for row in sorted(
            fetch_sql_rows("road_chains", input_dir), key=lambda row: row["seq"]
        ):
            summaries.setdefault(
                row["chain_id"], [row["name_norm"], 0, row["link_id"]]
            )[1] += 1
        return summaries

    old_chains, new_chains = map(load_chain_summaries, before_and_after)
    expected = [
        (chain_id, "retired", *old_chains[chain_id])
        for chain_id in old_chains.keys() - new_chains.keys()
    ]
    expected += [
        (chain_id, "introduced", *new_chains[chain_id])
        for chain_id in new_chains.keys() - old_chains.keys()
    ]
    assert_same_rows(roads.chain_id_changes(spark, before_and_after[0]), expected)
