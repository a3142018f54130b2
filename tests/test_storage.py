from contextlib import suppress
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from farelane.sources.catalog import replace_table
from farelane.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from farelane.sources.stored_table import MAX_PENDING_CHANGES, StoredTable
from tests.compare import assert_same_rows


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), "k string, v int").coalesce(1)


def test_failed_overwrite_leaves_catalog_table_intact(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/a table", "stopped_overwrite")
    table.overwrite(make_df(spark, ("a", 1)))
    with pytest.raises(PySparkException, match="stop"):
        table.overwrite(
            spark.range(8, numPartitions=8).selectExpr(
                "if(id = 7, raise_error('stop'), id) as id"
            )
        )
    assert_same_rows(spark.table("stopped_overwrite"), [("a", 1)])
    assert_same_rows(table.read(), [("a", 1)])

    for n_rows in (3, 2):
        StoredTable(spark, table.path, "stopped_overwrite").overwrite(
            spark.range(n_rows)
        )
        assert_same_rows(
            spark.table("stopped_overwrite"), [(n,) for n in range(n_rows)]
        )
    assert [Path(folder).name for folder in table.superseded()] == [
        f"0000000{n}-full" for n in (1, 2, 3)
    ]


@pytest.mark.parametrize("was_a_view", [True, False])
def test_catalog_table_stays_readable_when_publish_fails_at_any_step(
    spark, tmp_path, monkeypatch, was_a_view
):
    for fail_at in count():
        name, path, call_counter = (
            f"published_{was_a_view}_{fail_at}",
            f"{tmp_path}/{fail_at}",
            count(),
        )
        if was_a_view:
            StoredTable(spark, path, name).overwrite(make_df(spark, ("a", 1)))
        else:
            make_df(spark, ("a", 1)).write.saveAsTable(name, path=f"{path}-before")

        def failing_sql(
            statement: str,
            original_sql=spark.sql,
            call_counter=call_counter,
            fail_at=fail_at,
        ):
            if next(call_counter) == fail_at:
                raise InterruptedError
            return original_sql(statement)

        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(spark, "sql", failing_sql)
            StoredTable(spark, path, name).overwrite(spark.range(1, numPartitions=1))
            break
        assert spark.table(name).collect() in ([("a", 1)], [(0,)])
    assert spark.table(name).collect() == [(0,)] and fail_at == (1 if was_a_view else 3)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_table_output_is_readable_by_external_tools(
    spark, tmp_path, table_format
):
    name = f"in_{table_format}"
    path = f"{tmp_path}/a table"
    make_df(spark, ("a", 1)).write.saveAsTable(name, table_format, path=path)
    for unsupported_format in ("no_such_format", "delta", "text"):
        with pytest.raises((PySparkException, Py4JJavaError)):
            replace_table(spark.range(1), name, path, unsupported_format)
        assert_same_rows(spark.table(name), [("a", 1)])

    for n_rows in (3, 0):
        replace_table(spark.range(n_rows), name, path, table_format)
        for rows in (
            spark.table(name),
            pyarrow.dataset.dataset(path, format=table_format).to_table().to_pylist(),
        ):
            assert_same_rows(rows, [(n,) for n in range(n_rows)])
    assert spark.read.load(path, table_format).columns == ["id"]


def test_write_without_success_marker_raises(spark, tmp_path):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        with pytest.raises(OSError, match="_SUCCESS"):
            StoredTable(spark, str(tmp_path)).overwrite(spark.range(1))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_overwrite_rejects_managed_table(spark, tmp_path):
    make_df(spark, ("a", 1)).write.saveAsTable("managed_by_spark")
    with pytest.raises(ValueError, match="not an external table"):
        StoredTable(spark, str(tmp_path), "managed_by_spark").overwrite(spark.range(1))
    assert_same_rows(spark.table("managed_by_spark"), [("a", 1)])


@pytest.mark.parametrize("name", [None, "merged_in_place"])
def test_changes_apply_in_order(spark, tmp_path, name):
    table = StoredTable(spark, str(tmp_path), name)
    table.overwrite(
        make_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5))
    )
    initial_snapshot_df = table.read()
    table.replace(
        make_df(spark, ("a", 0), ("b", 0)).select("k"),
        make_df(spark, ("a", 6), ("a", 7)),
    )
    table.upsert(make_df(spark, (None, 8), ("d", 9)), ["k"])
    table.append_once(make_df(spark, ("b", 10)), "first")
    table.append_once(make_df(spark, ("b", 10)), "first")
    expected = [("a", 6), ("a", 7), ("b", 10), ("c", 4), ("c", 4), ("d", 9), (None, 8)]
    assert_same_rows(spark.table(name) if name else table.read(), expected)
    assert initial_snapshot_df.count() == 6

    table.compact()
    assert_same_rows(table.read(), expected)
    assert all(
        Path(file).parent.name.endswith("-full") for file in table.read().inputFiles()
    )


def test_pending_changes_are_compacted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    for n in range(MAX_PENDING_CHANGES + 1):
        table.upsert(spark.sql(f"select {n % 2} as k, {n} as v"), ["k"])
    assert {row.v for row in table.read().collect()} == {
        MAX_PENDING_CHANGES - 1,
        MAX_PENDING_CHANGES,
    }
    assert len(table.superseded()) == MAX_PENDING_CHANGES


def test_merges_do_not_rewrite_catalog_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("farelane.sources.stored_table.MAX_PENDING_CHANGES", 3)
    table = StoredTable(spark, str(tmp_path), "merged_cheaply")
    table.overwrite(spark.range(1000).selectExpr("string(id) as k", "0 as v"))
    table.append_once(make_df(spark, ("appended", 0), ("1", 0)), "first")
    table.replace(make_df(spark, ("0", 0)).select("k"), make_df(spark))
    for n in range(1, 6):
        table.upsert(spark.sql(f"select '{n % 3 + 1}' as k, {n} as v"), ["k"])
    unchanged_rows = [(str(n), 0) for n in range(4, 1000)]
    assert_same_rows(
        spark.table("merged_cheaply"),
        [("appended", 0), ("1", 3), ("2", 4), ("3", 5), *unchanged_rows],
    )
    assert (
        len(list(tmp_path.glob("*-full"))) == 1
        and spark.read.parquet(f"{tmp_path}/*-change").count() < 25
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "passing").removeprefix("file:"))
        assert (
            scoped_dir.parent == Path(get_scratch_root(spark).removeprefix("file:"))
            and scoped_dir.exists()
        )
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def test_scratch_root_uses_shared_storage():
    def resolve_root(conf_overrides: dict) -> str:
        spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": "s3a://w"} | conf_overrides
        return get_scratch_root(SimpleNamespace(conf=conf, sparkContext=spark_context))

    assert resolve_root({"spark.checkpoint.dir": "hdfs:///x"}) == "hdfs:///x"
    assert resolve_root({}) == "s3a://w/farelane-scratch"
