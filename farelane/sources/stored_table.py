"""Versioned Parquet tables that stay consistent when a job is interrupted or retried.

Spark's overwrite mode deletes the existing Parquet files first. Here every write goes to a new version directory
under the table path, and is committed only once Spark has written its ``_SUCCESS`` marker::

    00000001-full            full snapshot
    00000002-change          rows that replace earlier rows with the same keys
    00000003-append-batch7   appended rows

Merge cost therefore scales with the size of the change, not of the table. No files are ever deleted: `superseded`
lists the directories that a retention job may remove. A table supports one writer at a time.
"""

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from farelane.operators.columns import quoted
from farelane.sources.catalog import check_replaceable, publish_view
from farelane.sources.files import Folder, escape_glob

# Pending changes are merged on every read, so they are compacted into one version at this threshold.
MAX_PENDING_CHANGES = 16

_VERSION_NAME_PATTERN = re.compile(r"\d{8}-((folded-)?(full|change)|append-\w+)")
_MAX_CONCURRENT_WRITES = 4
# Size limit for broadcasting replaced keys, and the hash table overhead added to each key's string length.
_BROADCAST_BYTES, _BYTES_PER_KEY = 64 << 20, 64


class StoredTable:
    """A versioned table at ``path``. If ``name`` is given, its current rows are also published as a catalog view."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, path)

    @property
    def path(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes don't affect the returned DataFrame."""
        return self.spark.sql(self._select(self._live_versions()))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's data and schema with those of ``df``."""
        self._write(df, "full")
        self._publish()

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all stored rows that match ``keys_df`` with ``df``. Keys without new rows are deleted."""
        markers_df = keys_df.selectExpr("struct(*) as _replaces", "true as _is_marker")
        self._write(df.unionByName(markers_df, allowMissingColumns=True), "change")
        self._fold_if_due()
        self._publish()

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``df``, replacing stored rows that match on ``key_columns``."""
        self._write(
            df.withColumns(
                {"_replaces": struct(*key_columns), "_is_marker": lit(False)}
            ),
            "change",
        )
        self._fold_if_due()
        self._publish()

    def append_once(self, df: DataFrame, idempotency_key: str) -> None:
        """Append ``df`` unless a write with the same alphanumeric ``idempotency_key`` is already committed."""
        suffix = f"append-{idempotency_key}"
        if not any(
            version.endswith(f"-{suffix}") and self._is_finished(version)
            for version in self._versions()
        ):
            self._write(df, suffix)
        self._publish()

    def compact(self) -> None:
        """Rewrite the current rows as a full snapshot, so that readers have no pending changes to merge."""
        self._write(self.read(), "folded-full")
        self._publish()

    def companion(self, label: str) -> "StoredTable":
        """Return a nested table for merge state. It survives compaction but is reset by `overwrite`."""
        overwrites = (
            version for version in reversed(self._versions()) if version[8:] == "-full"
        )
        return StoredTable(
            self.spark,
            f"{self.path}/{label}-since-{next(filter(self._is_finished, overwrites), 'ever')}",
        )

    def superseded(self) -> list[str]:
        """Return the version directories that new readers no longer use."""
        live = self._live_versions()
        return [
            f"{self.path}/{v}"
            for v in self._versions()
            if live and v < live[-1] and v not in live
        ]

    def _versions(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def _is_finished(self, version: str) -> bool:
        return self._folder.holds(f"{version}/_SUCCESS")

    def _live_versions(self) -> list[str]:
        """Return the latest committed snapshot and later commits not superseded by compaction, oldest first."""
        live, is_compacted = [], False
        for version in filter(self._is_finished, reversed(self._versions())):
            if version.endswith("-full"):
                return [version, *live]
            live = live if is_compacted else [version, *live]
            is_compacted |= version.endswith("-folded-change")
        return live

    def _files(self, versions: Sequence[str]) -> str:
        version_glob = (
            versions[0] if len(versions) == 1 else "{" + ",".join(versions) + "}"
        )
        return f"parquet.{quoted(f'{escape_glob(self.path)}/{version_glob}')}"

    def _select(self, versions: list[str]) -> str:
        """Build the SQL that reads ``versions``, excluding rows whose key is replaced by a later change."""
        if not versions:
            raise FileNotFoundError(f"No finished write at {self.path}")
        changes = _filter_change_versions(versions)
        if not changes:
            return f"SELECT * FROM {self._files(versions)}"

        schema = self.spark.sql(f"SELECT * FROM {self._files(changes[-1:])}").schema
        columns = ", ".join(
            quoted(name)
            for name in schema.names
            if name not in ("_replaces", "_is_marker")
        )
        key_columns = map(quoted, schema["_replaces"].dataType.names)
        join_conditions = [
            f"layers.{name} <=> replaced._replaces.{name}" for name in key_columns
        ]
        layers = []
        for age, (change, group) in enumerate(
            groupby(reversed(versions), lambda v: v in changes and v)
        ):
            metadata_columns = (
                "_replaces, _is_marker"
                if change
                else "null AS _replaces, false AS _is_marker"
            )
            layers.append(
                f"SELECT {columns}, {metadata_columns}, {age} AS _age FROM {self._files(list(group))}"
            )
        return f"""
            WITH layers AS ({" UNION ALL ".join(layers)}),
            replaced AS (SELECT _replaces, min(_age) AS _age FROM layers WHERE _replaces IS NOT NULL GROUP BY _replaces)
            SELECT {self._join_hint(changes)} {columns} FROM layers LEFT ANTI JOIN replaced
                ON {" AND ".join(join_conditions)} AND layers._age > replaced._age WHERE _age > 0 AND _is_marker IS NOT true
            UNION ALL SELECT {columns} FROM layers WHERE _age = 0 AND _is_marker IS NOT true"""

    def _join_hint(self, changes: list[str]) -> str:
        """Return a broadcast hint if broadcasting is enabled and the replaced keys are small enough.

        Spark estimates their size from the changed rows, so it would otherwise shuffle the whole table on every read.
        """
        if self.spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return ""
        size_expr = (
            f"zeroifnull(sum(octet_length(string(_replaces)) + {_BYTES_PER_KEY}))"
        )
        n_bytes = self.spark.sql(
            f"SELECT {size_expr} FROM {self._files(changes)}"
        ).first()[0]
        return "/*+ BROADCAST(replaced) */" if n_bytes <= _BROADCAST_BYTES else ""

    def _write(self, df: DataFrame, suffix: str) -> None:
        if self.name:
            check_replaceable(self.spark, self.name)
        version_number = (
            max((int(version[:8]) for version in self._versions()), default=0) + 1
        )
        version = f"{version_number:08d}-{suffix}"
        df.write.parquet(f"{self.path}/{version}")
        if not self._is_finished(version):
            raise OSError(
                "No _SUCCESS was written: set mapreduce.fileoutputcommitter.marksuccessfuljobs to true"
            )

    def _fold_if_due(self) -> None:
        """At `MAX_PENDING_CHANGES`, compact the versions after the base snapshot without rewriting the snapshot."""
        base, *deltas = live = self._live_versions()
        if len(_filter_change_versions(live)) < MAX_PENDING_CHANGES:
            return
        if not base.endswith("-full"):
            self._write(self.read(), "folded-full")
            return
        change_files = self._files(_filter_change_versions(deltas))
        markers_df = self.spark.sql(
            f"SELECT DISTINCT _replaces, true AS _is_marker FROM {change_files}"
        )
        self._write(
            self.spark.sql(self._select(deltas)).unionByName(
                markers_df, allowMissingColumns=True
            ),
            "folded-change",
        )

    def _publish(self) -> None:
        if self.name:
            publish_view(self.spark, self.name, self._select(self._live_versions()))


def store_tables(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, StoredTable]:
    """Overwrite ``<output_dir>/<name>`` with each DataFrame, in parallel as one small table won't saturate a cluster."""

    @inheritable_thread_target(spark)
    def write_table(name: str) -> StoredTable:
        table = StoredTable(spark, f"{output_dir}/{name}")
        table.overwrite(tables[name])
        return table

    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        return dict(zip(tables, pool.map(write_table, tables)))


def _filter_change_versions(versions: list[str]) -> list[str]:
    return [version for version in versions if version.endswith("-change")]
