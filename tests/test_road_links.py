import logging
import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from farelane.plans import roads
from farelane.roads.classes import CLASSES, predict_classes
from farelane.roads.links import LINK_ATTRIBUTES, standardize_links, filter_usable_links
from farelane.sources.tables import SCHEMAS, read_table
from tests.brute_force import parse_wkb_parts
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import encode_linestring_wkb, write_tables

FEET_PER_METRE = 3937 / 1200
RADIUS, FLATTENING = 6378137.0, 1 / 298.257222101
E2 = FLATTENING * (2 - FLATTENING)


def length(parts: list) -> float:
    return sum(math.dist(a, b) for part in parts for a, b in pairwise(part))


def project_to_new_jersey_plane(lon: float, lat: float) -> tuple[float, float]:
    """Project a point using Snyder's transverse Mercator series, as an independent check on the Krüger series."""
    phi = math.radians(lat)
    second_ecc_sq = E2 / (1 - E2)
    n = RADIUS / math.sqrt(1 - E2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = second_ecc_sq * math.cos(phi) ** 2
    a = math.radians(lon + 74.5) * math.cos(phi)
    meridian_arc = RADIUS * (
        (1 - E2 / 4 - 3 * E2**2 / 64 - 5 * E2**3 / 256) * phi
        - (3 * E2 / 8 + 3 * E2**2 / 32 + 45 * E2**3 / 1024) * math.sin(2 * phi)
        + (15 * E2**2 / 256 + 45 * E2**3 / 1024) * math.sin(4 * phi)
        - 35 * E2**3 / 3072 * math.sin(6 * phi)
    )
    x = n * (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t**2 + 72 * c - 58 * second_ecc_sq) * a**5 / 120
    )
    northing_series = a**2 / 2 + (5 - t + 9 * c + 4 * c**2) * a**4 / 24
    northing_series += (61 - 58 * t + t**2 + 600 * c - 330 * second_ecc_sq) * a**6 / 720
    return 0.9999 * FEET_PER_METRE * x, 0.9999 * FEET_PER_METRE * (
        meridian_arc + n * math.tan(phi) * northing_series
    )


def project_to_long_island_plane(lon: float, lat: float) -> tuple[float, float]:
    def m(degrees: float) -> float:
        return math.cos(math.radians(degrees)) / math.sqrt(
            1 - E2 * math.sin(math.radians(degrees)) ** 2
        )

    def t(degrees: float) -> float:
        s = math.sqrt(E2) * math.sin(math.radians(degrees))
        return math.tan(math.radians(45 - degrees / 2)) * ((1 + s) / (1 - s)) ** (
            math.sqrt(E2) / 2
        )

    north, south = 41 + 2 / 60, 40 + 40 / 60
    n = math.log(m(north) / m(south)) / math.log(t(north) / t(south))
    rho, rho_origin = (
        RADIUS * FEET_PER_METRE * m(north) / n * (t(d) / t(north)) ** n
        for d in (lat, 40 + 10 / 60)
    )
    angle = n * math.radians(lon + 74)
    return 984250 + rho * math.sin(angle), rho_origin - rho * math.cos(angle)


def load_county_shapes(spark, data_dir: str) -> list[tuple[str, list]]:
    rows = (
        read_table(spark, data_dir, "county_links")
        .filter(r"upper(shape_wkt) rlike r'LINESTRING.*\)$'")
        .collect()
    )
    return [
        (
            str(row.link_id),
            [[tuple(map(float, p.split())) for p in part.split(",")] for part in parts],
        )
        for row in rows
        if row.shape_wkt.count("(") == row.shape_wkt.count(")")
        if (parts := re.findall(r"\(([^()]+)\)", row.shape_wkt))
    ]


def test_output_schema_is_independent_of_source_schema(spark):
    schema = "LINK_ID int, St_Name string, other string, `the.shape` binary"
    raw_df = spark.createDataFrame(
        [(7, " 5th  Ave ", "x", encode_linestring_wkb([(1, 2)]))], schema
    )
    links_df = filter_usable_links(
        standardize_links(raw_df, geometry_column="the.shape")
    )
    assert links_df.columns == [*LINK_ATTRIBUTES, "geometry_wkb", "dt", "name_norm"]
    assert dict(links_df.dtypes)["to_lanes"] == "string"
    assert_same_rows(
        links_df.select("link_id", "name_norm", "dt", "to_lanes"),
        [("7", "5THAVE", None, None)],
    )


def test_missing_geometry_column_or_unsupported_crs_raises(spark, data_dir):
    with pytest.raises(ValueError, match="Missing column geometry_wkb"):
        standardize_links(read_table(spark, data_dir, "county_links"))
    with pytest.raises(ValueError, match="EPSG:1 is not supported"):
        roads.link_lengths_other_crs(spark, data_dir, length_crs=1)


def test_link_lengths_in_new_jersey_state_plane(spark, data_dir):
    expected = []
    for row in fetch_sql_rows("links_measured", data_dir):
        length_ft = length(
            [
                [project_to_new_jersey_plane(*point) for point in part]
                for part in row["pieces"]
            ]
        )
        expected.append((row["link_id"], length_ft, length_ft / 5280))
    assert_same_rows(
        roads.link_lengths_other_crs(spark, data_dir), expected, tolerance=1e-8
    )


def test_reprojected_links_round_trip_to_source_coordinates(spark, data_dir):
    shapes = load_county_shapes(spark, data_dir)
    links = roads.links_reprojected(spark, data_dir).collect()
    assert Counter(row.link_id for row in links) == Counter(
        link_id for link_id, _ in shapes
    )
    for row in links:
        parts = parse_wkb_parts(row.geometry_wkb)
        assert row[-5:] == (sum(map(len, parts)), *parts[0][0], *parts[-1][-1])
        for part, source_part in zip(parts, dict(shapes)[row.link_id], strict=True):
            assert all(
                math.dist(project_to_long_island_plane(*a), b) < 1e-4
                for a, b in zip(part, source_part, strict=True)
            )


def test_county_dimension_matches_dimension_built_from_reprojected_links(
    spark, data_dir, tmp_path
):
    id_columns = [
        col(name).cast("bigint") for name in ("link_id", "ref_in_id", "nref_in_id")
    ]
    links_df = roads.links_reprojected(spark, data_dir).select(
        *id_columns, "st_name", "dir_travel", "geometry_wkb"
    )
    reprojected_dir = write_tables(
        tmp_path, {"road_links": [row.asDict() for row in links_df.collect()]}
    )
    assert_matches_sql(
        roads.county_road_dimension(spark, data_dir),
        "road_dimension",
        reprojected_dir,
        slack=1e-6,
    )


def test_lengths_from_both_sources_are_consistent_across_local_projections(
    spark, data_dir
):
    expected = {
        ("county_links", link_id, length(parts))
        for link_id, parts in load_county_shapes(spark, data_dir)
    }
    expected |= {
        ("road_links", row["link_id"], row["length_ft"])
        for row in fetch_sql_rows("link_lengths", data_dir)
    }
    columns = ["source", "link_id", "length_ft"]
    assert_same_rows(
        roads.links_in_any_crs(spark, data_dir, length_crs=6538).select(*columns),
        expected,
        slack=1e-6,
    )
    # UTM scale distortion is below 0.1% within a zone.
    assert_same_rows(
        roads.links_in_any_crs(spark, data_dir).select(*columns),
        expected,
        tolerance=1e-3,
    )


@pytest.mark.parametrize("source", ["data_dir", "odd_dir", "empty_dir"])
def test_approximate_counts_are_within_five_percent(spark, request, source):
    input_dir = request.getfixturevalue(source)
    links = fetch_sql_rows("links_decoded", input_dir)
    estimates = roads.approx_network_counts(spark, input_dir).collect()
    assert {row.func_class: row.n_rows for row in estimates} == Counter(
        row["func_class"] for row in links
    )
    for func_class, _, *counts in estimates:
        for estimate, columns in zip(
            counts, (["link_id"], ["ref_in_id", "nref_in_id"], ["name_norm"])
        ):
            exact = len(
                {
                    row[c]
                    for row in links
                    if row["func_class"] == func_class
                    for c in columns
                }
                - {None, ""}
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_predicted_classes_beat_majority_class_baseline_on_held_out_links(
    spark, data_dir, caplog
):
    caplog.set_level(logging.INFO, "farelane")
    raw_df = read_table(spark, data_dir, "road_links")
    predictions = roads.functional_class_imputation(spark, data_dir).collect()
    assert_same_rows(
        raw_df.select("link_id", "func_class").distinct(),
        [row[:2] for row in predictions],
    )
    assert {row.predicted_class for row in predictions} <= set(CLASSES)
    labelled_rows = [row for row in predictions if row.func_class in CLASSES]
    baseline_errors = len(labelled_rows) - max(
        Counter(row.func_class for row in labelled_rows).values()
    )
    assert (
        sum(row.func_class != row.predicted_class for row in labelled_rows)
        <= 0.5 * baseline_errors
    )
    assert "Held-out accuracy" in caplog.text
    assert_same_rows(
        predict_classes(raw_df.repartition(5, col("st_name"))), predictions
    )


def test_predict_classes_has_no_label_leakage(spark):
    rows = [{"link_id": n, "func_class": "5", "speed_cat": "7"} for n in range(50)]
    rows += [{"link_id": 99, "func_class": "1", "speed_cat": "1"}] * 30 + [
        {"link_id": 100, "func_class": "x"}
    ]
    predictions = predict_classes(
        spark.createDataFrame(rows, SCHEMAS["road_links"])
    ).collect()
    assert [row.predicted_class for row in predictions] == ["5"] * 52


@pytest.mark.parametrize("n_links", [0, 1])
def test_predict_classes_without_training_data(spark, n_links):
    predictions = predict_classes(
        spark.createDataFrame([{"link_id": 1}] * n_links, SCHEMAS["road_links"])
    ).collect()
    assert [row.predicted_class in CLASSES for row in predictions] == [True] * n_links
