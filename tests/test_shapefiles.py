import struct

import pytest

from farelane.sources.shapefiles import SPLIT_BYTES, ShapefileFolder
from tests.compare import assert_same_rows
from tests.made_up import (
    encode_dbf,
    encode_linestring_wkb,
    encode_multilinestring_wkb,
    encode_shp,
)

A = (-74.0, 40.0)
B = (-74.5, 40.25)
C = (-73.0, 41.0)


@pytest.fixture
def delivery(tmp_path) -> str:
    # Synthetic shapefiles, most of them deliberately corrupted.
    line_shp = encode_shp([[[A, B]]])
    single_record_dbf = encode_dbf({"ID": 3}, [(1,)])
    files = {
        "roads.shp": encode_shp([[[A, B]], [[A, C]], [[A, B], [B, C, A]], [], None]),
        "roads.dbf": encode_dbf(
            {"X": 2, "name": 9, "ID": 4},
            [("x", " Straße", n) for n in range(1, 6)],
            deleted=(2,),
        ),
        "roads.shx": b"a misleading index",
        "old sheet.1.SHP": encode_shp([A, B], shape_type=1),
        "old sheet.1.DBF": encode_dbf({"NAME": 7}, [("Straße\t",), ("  ",)], "latin-1"),
        "old sheet.1.cpg": b"ISO-8859-1",
        "blank.shp": encode_shp([]),
        "blank.dbf": encode_dbf({}, []),
        "blank.shx": b"",
        "no bytes.shp": b"",
        "no bytes.dbf": b"",
        "no table.shp": line_shp,
        "cut.shp": line_shp[:-4],
        "cut table.shp": line_shp,
        "cut table.dbf": single_record_dbf[:-3],
        "too many.shp": encode_shp([[[A, B]]] * 2),
        "too few.shp": encode_shp([]),
        "not a shapefile.shp": b"?" * 200,
        "overrun.shp": line_shp[:148] + struct.pack("<i", 2**30) + line_shp[152:],
        **{
            f"{name}.dbf": single_record_dbf
            for name in ("cut", "too many", "too few", "not a shapefile", "overrun")
        },
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


def with_sheet_basename(df):
    return df.selectExpr("substring_index(sheet, '/', -1)", "* except (sheet)")


@pytest.mark.parametrize("split_bytes", [SPLIT_BYTES, 150])
def test_reads_records_from_all_readable_shapefiles(spark, delivery, split_bytes):
    assert_same_rows(
        with_sheet_basename(
            ShapefileFolder(spark, delivery, split_bytes).records(["id", "name"])
        ),
        [
            ("roads", 1, "1", "Straße", encode_linestring_wkb([A, B])),
            (
                "roads",
                3,
                "3",
                "Straße",
                encode_multilinestring_wkb([[A, B], [B, C, A]]),
            ),
            ("roads", 4, "4", "Straße", encode_linestring_wkb([])),
            ("roads", 5, "5", "Straße", None),
            ("old sheet.1", 1, None, "Straße\t", struct.pack("<BIdd", 1, 1, *A)),
            ("old sheet.1", 2, None, None, struct.pack("<BIdd", 1, 1, *B)),
        ],
    )


def test_audit_is_distributed_across_tasks(spark, delivery):
    assert len(ShapefileFolder(spark, delivery).audit([]).inputFiles()) > 1


def test_audit_reports_unreadable_files_and_missing_fields(spark, delivery, caplog):
    unreadable = [
        "no bytes",
        "no table",
        "cut",
        "cut table",
        "too many",
        "too few",
        "not a shapefile",
        "overrun",
    ]
    assert_same_rows(
        with_sheet_basename(
            ShapefileFolder(spark, delivery).audit(["name", "id"]).drop("problem")
        ),
        [
            ("roads", True, 3, 5, 1, [], True),
            ("old sheet.1", True, 1, 2, 0, ["ID"], False),
            ("blank", True, 3, 0, 0, ["ID", "NAME"], True),
            *((name, False, None, None, None, None, False) for name in unreadable),
        ],
    )
    assert "8 of 11 shapefiles are unreadable" in caplog.text
