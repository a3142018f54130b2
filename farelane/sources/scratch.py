"""Materialize intermediate results in the cluster's shared checkpoint directory.

Like ``checkpoint()``, writing to Parquet truncates lineage and survives executor loss. It also computes the result
only once, allows column pruning, and gives the planner accurate size statistics.

Every scratch folder has a unique random name, and only folders created by this module are ever deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from farelane.sources.files import Folder, escape_glob

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ScratchFolder(Folder):
    """A randomly named temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(
            spark, f"{get_scratch_root(spark)}/farelane-{label}-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def free(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


_scoped_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Where that is unset, one in the warehouse, which is shared too."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/farelane-scratch"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    folder = _ScratchFolder(spark, label)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Jobs must write their results before leaving it."""
    created_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.free()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to scratch Parquet files and return a DataFrame that reads them."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize`, collecting ``n_rows`` and the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [
        metric.alias(name) for name, metric in {"n_rows": count("*"), **metrics}.items()
    ]
    return materialize(df.observe(observation, *metric_columns), label), observation.get


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return a finished job's metrics, or an empty dict if the observed step never ran (``get`` would raise)."""
    return observation.get if observation._jo.getRow().length() else {}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup. A finished write's shuffle files are never reread, so they needn't wait for GC."""
    # Only the thread that enabled the setting disables it again.
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
