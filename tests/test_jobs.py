"""End-to-end tests that run the jobs through the CLI, from synthetic input files to output tables."""

import pytest

from farelane.cli import main
from farelane.plans import roads
from farelane.roads.dimension import run_road_dimension
from farelane.shooting.seasons import SEASONS
from farelane.sources.stored_table import StoredTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import encode_dbf, encode_linestring_wkb, node_position, encode_shp

FIELDS = {"LINK_ID": 4, "REF_IN_ID": 4, "NREF_IN_ID": 4, "ST_NAME": 12, "DIR_TRAVEL": 3}


@pytest.fixture
def source(tmp_path_factory):
    return tmp_path_factory.mktemp("source")


def read_stored_table(spark, base_dir, name: str = ""):
    return StoredTable(spark, str(base_dir / name)).read()


def test_chains_span_shapefiles_and_dedup_keeps_first_valid_record(
    spark, source, tmp_path, caplog
):
    a, b, c, d = map(node_position, (1, 2, 3, 4))
    shapefiles = {
        "1": [
            (("01", 1, 2, "Elm St", "F"), [[a, b]]),
            (("02", 2, 3, "Lost", "F"), None),
            (("", 7, 8, "", "F"), [[a, d]]),
        ],
        "2": [
            (("01", 1, 2, "Later", "B"), [[a, b]]),
            (("02", 3, 2, "ELM  ST", "T"), [[c, b]]),
        ],
    }
    for name, records in shapefiles.items():
        (source / f"{name}.shp").write_bytes(
            encode_shp([shape for _, shape in records])
        )
        (source / f"{name}.dbf").write_bytes(
            encode_dbf(FIELDS, [attributes for attributes, _ in records])
        )

    main(
        [
            "road-dimension",
            str(source),
            str(tmp_path / "dimension"),
            "--table",
            "from_the_command_line",
        ]
    )
    assert_same_rows(
        spark.table("from_the_command_line").select(
            "link_direction", "sequence", "route_name", "geometry"
        ),
        [
            ("01F", 1, "ELMST", encode_linestring_wkb([a, b])),
            ("02T", 2, "ELMST", encode_linestring_wkb([b, c])),
        ],
    )
    for message in (
        "read: 5 raw",
        "normalize: 4 rows",
        "chain: 2 rows",
        "check: 1 chains",
    ):
        assert message in caplog.text

    main(["shapefile-audit", str(source), str(tmp_path / "audit")])
    audit_df = read_stored_table(spark, tmp_path, "audit")
    assert_same_rows(
        audit_df.selectExpr("n_records", "size(missing_fields)"), [(3, 23), (2, 23)]
    )


def test_no_valid_links_writes_empty_table_with_full_schema(spark, source, tmp_path):
    assert run_road_dimension(spark, str(source), "without_links", str(tmp_path)) == (
        0,
        0,
        0,
        0,
    )
    assert spark.table("without_links").toPandas().shape == (0, 17)


def test_records_all_unreadable_shapefiles_regardless_of_table_format(
    spark, source, tmp_path
):
    for file_index in range(25):
        (source / f"{file_index}.shp").write_bytes(b"?" * file_index)
    main(
        [
            "road-dimension",
            str(source),
            str(tmp_path),
            "--table",
            "only_unreadable",
            "--table-format",
            "orc",
        ]
    )
    assert read_stored_table(spark, tmp_path, "_unreadable_shapefiles").count() == 25
    assert spark.read.orc(str(tmp_path)).toPandas().shape == (0, 17)


def test_named_query_does_not_modify_production_table(spark, empty_dir, tmp_path):
    StoredTable(spark, str(tmp_path), "dim_road_links").overwrite(spark.range(1))
    roads.road_dimension(spark, empty_dir)
    assert_same_rows(spark.table("dim_road_links"), [(0,)])


def test_named_query_writes_output_table(spark, data_dir, tmp_path):
    main(["query", "--name", "season_comparison", data_dir, str(tmp_path)])
    assert_matches_sql(
        read_stored_table(spark, tmp_path), "season_comparison", data_dir
    )


def test_fare_free_study_end_to_end(spark, source, tmp_path):
    exports = {
        "total-ridership-1.csv": "P,2020-01-01,10,0\nQ,2020-01-01,20,0\nGONE,2020-01-01,40,0\n",
        "total-ridership-2.csv": "P,2020-01-02,30,1\nQ,2020-01-02,24,0\nQ,2020-01-02,lots,0\n",
        "paid-ridership.csv": "P,2020-01-01,999,0\n",
    }
    for name, records in exports.items():
        (source / name).write_text(f"route_id,date,riders,is_fare_free\n{records}")

    main(
        [
            "fare-free-study",
            str(source),
            str(tmp_path),
            "--start",
            "2020-01-02",
            "--routes",
            "P",
        ]
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path, "summary"),
        [
            ("Affected Routes", 10.0, 30.0, 20.0, 20.0, 5.0),
            ("Non-Affected Routes", 30.0, 24.0, -6.0, 4.0, 1.0),
        ],
    )
    shapes_df = (
        read_stored_table(spark, tmp_path, "data_check")
        .select("dataset", "n_rows", "n_columns")
        .distinct()
    )
    assert_same_rows(shapes_df, [("total", 5, 4), ("paid", 1, 4)])
    expected_counts = {
        "rejected_records": 1,
        "non_affected_pre_free": 2,
        "category_means": 4,
        "daily_series": 4,
        "tick_dates": 1,
    }
    assert {
        name: read_stored_table(spark, tmp_path, name).count()
        for name in expected_counts
    } == expected_counts


def test_shot_mix_study_end_to_end(spark, source, tmp_path):
    for season_number, season in enumerate(SEASONS, 1):
        csv_text = f"Player_ID,10-16_Pct_Shot,16-3P_Pct_Shot,3P_Pct_Shot\n1,.1,.3,.{season_number}\n2,NA,,\n"
        (source / f"{season} league.csv").write_text(csv_text)

    main(["shot-mix-study", str(source), str(tmp_path)])
    findings = {
        (row.measure, row.subject): row.figure
        for row in read_stored_table(spark, tmp_path, "findings").collect()
    }
    expected = {
        ("3-Pointer", "2023-2024"): 0.4,
        ("Mid-Range", "1996-97"): 0.2,
        ("Short-Range", "2000-2001"): 0.0,
        ("era_mean", "early"): 0.125,
        ("era_change", "early"): 0.1,
        ("era_change", "late"): 0.15,
        ("welch", "t_statistic"): -4.381780,
        ("welch", "p_value"): 0.004659,
    }
    assert len(findings) == 30
    assert {key: findings[key] for key in expected} == pytest.approx(expected, abs=1e-6)
    expected_counts = {
        "rejected_records": 0,
        "data_check": 88,
        "two_season_comparison": 3,
        "four_season_comparison": 3,
    }
    assert {
        name: read_stored_table(spark, tmp_path, name).count()
        for name in expected_counts
    } == expected_counts
