"""Read a folder of shapefiles as one table, even if their schemas differ.

An initial job streams through each shapefile to validate it and compute split boundaries. The splits are then
distributed across the cluster and each task reads only its own byte ranges, so no file has to fit in memory and one
large shapefile doesn't create a straggler. The .shx index isn't read, so a corrupt index can't affect the result.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    map_keys,
    regexp_replace,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelane.sources.files import list_paths, resolve_arrow_file_system
from farelane.sources.scratch import materialize_with_metrics
from farelane.sources.shapefile_format import (
    Unreadable,
    find_shape_parts,
    read_dbf_header,
    read_exactly,
    read_records,
    read_shp_header,
    shapes_wkb,
)

logger = logging.getLogger(__name__)

SPLIT_BYTES = 16 * 2**20

_FILE_EXTENSIONS = ("shp", "shx", "dbf", "cpg")
_DBF_DELETED_FLAG = b"*"
_MAX_LOGGED_NAMES = 20
_SPLIT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("first_record", "n_records", "shp_at", "shp_bytes", "dbf_at")
    ]
)
_SHEET_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("sheet", *_FILE_EXTENSIONS, "problem"), pa.string()),
        "shape_type": pa.int32(),
        **dict.fromkeys(("n_records", "n_deleted", "record_bytes"), pa.int64()),
        "is_latin1": pa.bool_(),
        "fields": pa.map_(pa.string(), pa.list_(pa.int32())),
        "splits": pa.list_(_SPLIT_TYPE),
    }
)


class ShapefileFolder:
    """Reader for all shapefiles under a folder. Each is a ``sheet``, identified by its path without the extension."""

    def __init__(
        self, spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
    ):
        files = list_paths(spark, folder).select(
            "path",
            regexp_replace("path", r"\.\w+\z", "").alias("sheet"),
            lower(substring_index("path", ".", -1)).alias("extension"),
        )
        # Each row is tiny but represents a whole file, so use an explicit partition count rather than a size-based one.
        self._n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        sheets = (
            files.where(col("extension").isin(*_FILE_EXTENSIONS, "prj"))
            .repartition(self._n_tasks, "sheet")
            .groupBy("sheet")
            .agg(
                *(
                    expr(f"min(path) filter (where extension = '{ext}') as {ext}")
                    for ext in _FILE_EXTENSIONS
                )
            )
        )
        inspect = partial(_inspect_sheets, split_bytes=split_bytes)
        self._sheets, metrics = materialize_with_metrics(
            sheets.mapInArrow(inspect, from_arrow_schema(_SHEET_SCHEMA)),
            "sheets",
            unreadable=F.count("problem"),
        )
        if metrics["unreadable"]:
            logger.warning(
                "%d of %d shapefiles are unreadable and give no rows",
                metrics["unreadable"],
                metrics["n_rows"],
            )
            for row in self.unreadable().orderBy("sheet").take(_MAX_LOGGED_NAMES):
                logger.warning("Unreadable shapefile %s: %s", row.sheet, row.problem)

    def unreadable(self) -> DataFrame:
        """Return every unreadable ``sheet`` with its ``problem``. Only the first few are logged."""
        return self._sheets.where("problem is not null").select("sheet", "problem")

    def audit(self, wanted: Sequence[str]) -> DataFrame:
        """Report whether each sheet is readable and indexed and, if readable, its type, counts and missing fields."""
        missing = array_except(
            lit(sorted(name.upper() for name in wanted)), map_keys("fields")
        )
        return self._sheets.select(
            "sheet",
            isnull("problem").alias("readable"),
            "shape_type",
            "n_records",
            "n_deleted",
            missing.alias("missing_fields"),
            isnotnull("shx").alias("has_index"),
            "problem",
        )

    def records(self, wanted: Sequence[str]) -> DataFrame:
        """Read the non-deleted records of readable sheets: ``sheet``, ``record_number``, fields and ``geometry_wkb``.

        Fields are matched case-insensitively and returned as trimmed strings; blank and missing fields are null.
        Text is decoded as UTF-8 unless the .cpg file specifies ISO-8859-1.
        """
        splits = self._sheets.selectExpr(
            "sheet",
            "shp",
            "dbf",
            "record_bytes",
            "is_latin1",
            "fields",
            "inline(splits)",
        )
        fields_ddl = "".join(f"{name} binary, " for name in wanted)
        raw_records = splits.repartition(
            self._n_tasks, "sheet", "first_record"
        ).mapInArrow(
            partial(_read_splits, wanted=list(wanted)),
            f"sheet string, is_latin1 boolean, record_number int, {fields_ddl}geometry_wkb binary",
        )
        decoded_fields = [
            f"nullif(trim(if(is_latin1, decode({name}, 'ISO-8859-1'), make_valid_utf8(string({name})))), '') as {name}"
            for name in wanted
        ]
        return raw_records.selectExpr(
            "sheet", "record_number", *decoded_fields, "geometry_wkb"
        )


def _open(path: str) -> pa.NativeFile:
    file_system, location = resolve_arrow_file_system(path)
    return file_system.open_input_file(location)


def _inspect_sheets(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sheets = batch.to_pylist()
        for sheet in sheets:
            try:
                sheet.update(_inspect_sheet(sheet, split_bytes))
            except Unreadable as error:
                sheet["problem"] = str(error)
        yield pa.RecordBatch.from_pylist(sheets, _SHEET_SCHEMA)


def _inspect_sheet(sheet: dict, split_bytes: int) -> dict:
    """Compute a sheet's splits and validate every record, so that a corrupt sheet is rejected in full."""
    if not (sheet["shp"] and sheet["dbf"]):
        raise Unreadable("the .shp or the .dbf file is missing")
    with _open(sheet["shp"]) as shp, _open(sheet["dbf"]) as dbf:
        shape_type, end = read_shp_header(shp)
        header = read_dbf_header(dbf)
        splits, n_shapes, n_deleted = [], 0, 0
        while (start := shp.tell()) < end:
            records, bounds = read_records(
                shp, end, split_bytes, max(1, split_bytes // header.record_bytes)
            )
            count = len(find_shape_parts(records, bounds).n_pieces)
            splits.append((n_shapes + 1, count, start, shp.tell() - start, dbf.tell()))
            n_shapes += count
            if n_shapes > header.n_records:
                break
            n_deleted += read_exactly(dbf, count * header.record_bytes)[
                :: header.record_bytes
            ].count(_DBF_DELETED_FLAG)
    if n_shapes != header.n_records:
        raise Unreadable("the .shp and the .dbf file hold different numbers of records")

    encoding = b""
    if sheet["cpg"]:
        with _open(sheet["cpg"]) as cpg:
            encoding = cpg.read()
    return {
        "shape_type": shape_type,
        "n_records": n_shapes,
        "n_deleted": n_deleted,
        "record_bytes": header.record_bytes,
        "is_latin1": encoding == b"ISO-8859-1",
        "fields": header.fields,
        "splits": splits,
    }


def _read_splits(
    batches: Iterator[pa.RecordBatch], wanted: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            yield _read_split(split, wanted)


def _read_split(split: dict, wanted: list[str]) -> pa.RecordBatch:
    count = split["n_records"]
    fields = dict(split["fields"])
    with _open(split["shp"]) as shp, _open(split["dbf"]) as dbf:
        shp.seek(split["shp_at"])
        records, bounds = read_records(
            shp, split["shp_at"] + split["shp_bytes"], split["shp_bytes"], count
        )
        table = np.frombuffer(
            dbf.read_at(count * split["record_bytes"], split["dbf_at"]), np.uint8
        ).reshape(count, -1)

    columns = {
        "sheet": pa.repeat(split["sheet"], count),
        "is_latin1": pa.repeat(split["is_latin1"], count),
        "record_number": np.arange(count, dtype=np.int32) + split["first_record"],
        **{
            name: _field_bytes(table, *fields.get(name.upper(), (0, 0)))
            for name in wanted
        },
        "geometry_wkb": shapes_wkb(records, bounds),
    }
    return pa.record_batch(columns).filter(
        pa.array(table[:, 0] != ord(_DBF_DELETED_FLAG))
    )


def _field_bytes(table: np.ndarray, start: int, stop: int) -> pa.Array:
    """Extract the byte range [start, stop) from every record of an attribute table."""
    offsets = np.arange(len(table) + 1, dtype=np.int32) * (stop - start)
    values = table[:, start:stop].tobytes()
    return pa.Array.from_buffers(
        pa.binary(), len(table), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
