"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from farelane.operators.keyed import join_group_aggregates
from farelane.operators.ordered import with_running_total
from farelane.plans import ridership, roads, shooting
from farelane.sources.stored_table import StoredTable


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark):
    """Yield a DataFrame with a third of its rows on one key, with broadcast joins off and low AQE skew thresholds."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "md5(string(id)) as text"
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan)))
    )


@pytest.mark.parametrize(
    "query",
    [
        roads.directed_edges,
        roads.best_successor,
        roads.road_chains,
        ridership.route_ridership_change,
        ridership.ridership_daily_series,
        shooting.season_shot_means,
    ],
    ids=lambda query: query.__name__,
)
def test_query_uses_one_scan_and_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, "Exchange"),
    ) == (1, 1)


def test_chains_decode_and_sort_once_and_prune_columns(plan_of):
    plan = plan_of(roads.road_chains)
    assert (
        count_operators(plan, "ArrowEvalPython"),
        count_operators(plan, "Sort"),
    ) == (1, 1)
    required_columns = {
        "link_id",
        "ref_in_id",
        "nref_in_id",
        "st_name",
        "dir_travel",
        "func_class",
        "geometry_wkb",
    }
    assert get_scanned_columns(plan) == required_columns


def test_chains_sort_links_before_single_explode_without_window(plan_of):
    operators = re.findall(
        r"^\(\d+\) (Sort|Generate|Window)\b", plan_of(roads.road_chains), re.MULTILINE
    )
    assert operators[operators.index("Sort") :] == ["Sort", "Generate"]


def test_links_are_deduplicated_without_sorting(plan_of):
    assert count_operators(plan_of(roads.edge_attributes), "Sort") == 0


def test_filling_all_columns_preserves_column_pruning(plan_of):
    assert get_scanned_columns(plan_of(shooting.three_point_eras)) == {
        "season",
        "pct_3p",
    }


def test_previews_apply_limit_before_shuffle(plan_of):
    assert count_operators(plan_of(shooting.shooting_preview), "WindowGroupLimit") == 2
    assert (
        count_operators(plan_of(ridership.ridership_preview), "TakeOrderedAndProject")
        == 2
    )


def test_join_group_aggregates_splits_skewed_partition(hot_rows, capsys):
    joined_df = join_group_aggregates(hot_rows, hot_rows.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_read_after_upsert_splits_skewed_partition(spark, hot_rows, tmp_path, capsys):
    table = StoredTable(spark, str(tmp_path))
    table.overwrite(hot_rows)
    table.upsert(spark.sql("select 0L as key, 'new' as text"), ["key"])
    current_df = table.read()
    assert len(current_df.collect()) == 20_001
    current_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_large_change_to_few_keys_does_not_shuffle_table(
    spark, hot_rows, tmp_path, plan_of, monkeypatch
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    table = StoredTable(spark, str(tmp_path), "changed_in_few_keys")
    table.overwrite(hot_rows)
    table.replace(
        spark.range(2).toDF("key"),
        hot_rows.filter("key = 0").selectExpr("key", "'new' || text as text"),
    )
    for current_df in (table.read(), spark.table(table.name)):
        assert (
            count_operators(plan_of(lambda *_, df=current_df: df), "SortMergeJoin") == 0
        )
        assert current_df.selectExpr(
            "count(*)", "count_if(text like 'new%')"
        ).first() == (29_999, 10_000)

    monkeypatch.setattr("farelane.sources.stored_table._BROADCAST_BYTES", 100)
    assert count_operators(plan_of(lambda *_: table.read()), "BroadcastExchange") == 0


def test_data_check_uses_no_join(plan_of):
    assert "Join" not in plan_of(ridership.ridership_data_check)


def test_extra_group_totals_are_added_to_every_bucket_without_extra_shuffle(
    spark, plan_of
):
    rows = [
        ("a", 0, 1, 2, 0.5),
        ("a", 0, 2, 3, None),
        ("a", 1, 3, 4, 2.0),
        (None, 1, 1, 5, None),
    ]
    bucketed_df = spark.createDataFrame(
        rows, "name string, bucket int, place int, amount long, weight double"
    )
    baseline_df = with_running_total(bucketed_df, "amount", ["place"], ["name"])
    extra_totals_df = with_running_total(
        bucketed_df, "amount", ["place"], ["name"], weights=bucketed_df["weight"]
    )
    expected = {
        ("a", 0, 9, 2.5),
        ("a", 2, 9, 2.5),
        ("a", 5, 9, 2.5),
        (None, 0, 5, None),
    }
    assert (
        set(extra_totals_df.select("name", "before", "total", "weights").collect())
        == expected
    )
    extra_totals_plan = plan_of(lambda *_: extra_totals_df)
    baseline_plan = plan_of(lambda *_: baseline_df)
    assert count_operators(extra_totals_plan, "Exchange") == count_operators(
        baseline_plan, "Exchange"
    )
