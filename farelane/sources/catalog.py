"""Register tables and views in the catalog so that a failed replacement doesn't leave the name unreadable."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.files import Folder

# These formats commit overwrites atomically and retain the previous data files.
_TRANSACTIONAL_FORMATS = ("delta", "iceberg", "hudi", "paimon")


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the view ``name``. Altering an existing view updates its query and schema atomically."""
    if _get_table_type(spark, name) == "VIEW":
        spark.sql(f"ALTER VIEW {name} AS {query}")
        return
    with _rename_with_rollback(spark, name):
        spark.sql(f"CREATE VIEW {name} AS {query}")


def replace_table(rows: DataFrame, name: str, path: str, table_format: str) -> None:
    """Overwrite the table ``name`` at ``path`` with ``rows``, so any engine can read the path as ``table_format``.

    The data is fully written before anything is replaced, so an unavailable or incompatible format leaves the target
    unchanged. For non-transactional formats, the previous files move to a hidden ``_superseded-<uuid>`` folder. This
    swap is not atomic: a concurrent reader may miss some files, and an interrupted swap requires a rerun.
    """
    spark = rows.sparkSession
    check_replaceable(spark, name)
    if table_format.lower() in _TRANSACTIONAL_FORMATS:
        rows.write.saveAsTable(
            name, table_format, "overwrite", path=path, overwriteSchema="true"
        )
        return

    target = Folder(spark, path)
    swap_folder = Folder(spark, f"{target.path}/_superseded-{uuid.uuid4().hex}")
    rows.write.save(swap_folder.path, table_format)
    new_files = _list_visible_names(swap_folder)
    target.move(_list_visible_names(target), swap_folder)
    swap_folder.move(new_files, target)
    with _rename_with_rollback(spark, name):
        spark.catalog.createTable(name, target.path, table_format, rows.schema)
    spark.catalog.refreshTable(name)


def check_replaceable(spark: SparkSession, name: str) -> None:
    """Raise ValueError for a managed table, because dropping it would also delete its data files."""
    if _get_table_type(spark, name) not in (None, "VIEW", "EXTERNAL"):
        raise ValueError(
            f"{name} is not an external table or a view; replacing it would remove its contents"
        )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _list_visible_names(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


@contextmanager
def _rename_with_rollback(spark: SparkSession, name: str) -> Iterator[None]:
    """Rename any existing table or view to a backup to free ``name``. Restore it on failure; drop it on success."""
    if not (table_type := _get_table_type(spark, name)):
        yield
        return
    object_type = "VIEW" if table_type == "VIEW" else "TABLE"
    backup_name = f"{name[: name.rfind('.') + 1]}replaced_{uuid.uuid4().hex}"
    spark.sql(f"ALTER {object_type} {name} RENAME TO {backup_name}")
    try:
        yield
    except BaseException:
        spark.sql(f"ALTER {object_type} {backup_name} RENAME TO {name}")
        raise
    spark.sql(f"DROP {object_type} {backup_name}")
