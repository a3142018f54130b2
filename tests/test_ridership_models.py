import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from farelane.operators.resampling import permutation_test
from farelane.plans import ridership
from farelane.ridership import inference
from farelane.ridership.pilot import DEFAULT_PILOT, Pilot, route_days
from farelane.sources.tables import read_table
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.made_up import write_tables


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def make_daily_ridership_df(spark, rows: list[tuple[str, int, float]]):
    dated_rows = [
        (route, DEFAULT_PILOT.start + timedelta(day), riders)
        for route, day, riders in rows
    ]
    return spark.createDataFrame(
        dated_rows, "route_id string, service_date date, riders double"
    )


def fit_dummy_variable_regression(rows: list[tuple[str, int, float]]) -> tuple:
    routes = sorted({row[0] for row in rows})
    days = sorted({row[1] for row in rows})

    def build_design_row(route: str, day: int) -> list[bool]:
        is_treated = route in DEFAULT_PILOT.routes and day >= 0
        return [
            is_treated,
            *(route == level for level in routes),
            *(day == level for level in days),
        ]

    design = np.array([build_design_row(route, day) for route, day, _ in rows], float)
    is_identifiable = bool(rows) and np.linalg.matrix_rank(
        design
    ) > np.linalg.matrix_rank(design[:, 1:])
    effect = (
        float(np.linalg.lstsq(design, [row[2] for row in rows])[0][0])
        if is_identifiable
        else None
    )
    return len(rows), len(routes), len(days), effect


def test_period_averages_accept_custom_pilot_and_register_category_views(
    spark, tmp_path
):
    counts = [
        ("X", "2020-01-01", 1, 0),
        ("X", "2020-01-02", 5, 1),
        ("A13", "2020-01-01", 7, 0),
    ]
    counts.append((None, "2020-01-03", 9, 1))
    rows = [
        dict(zip(["route_id", "service_date", "riders", "is_fare_free"], row))
        for row in counts
    ]
    input_dir = write_tables(tmp_path, {"total_ridership": rows})
    ridership.route_period_averages(spark, input_dir, Pilot(date(2020, 1, 2), ("X",)))
    change_sql = """select route_id, post.avg_ridership - pre.avg_ridership
                from affected_post_free as post left join affected_pre_free as pre using (route_id)"""
    assert_same_rows(spark.sql(change_sql), [("X", 4.0), (None, None)])
    assert_same_rows(spark.table("non_affected_pre_free"), [("A13", 7.0, 0)])


def test_fixed_effects_match_dummy_variable_regression(spark, tables):
    rows = [
        (row["route_id"], row["day"], row["riders"])
        for row in fetch_sql_rows("route_days", tables)
    ]
    assert_same_rows(
        ridership.ridership_fixed_effects(spark, tables),
        [fit_dummy_variable_regression(rows)],
    )


@pytest.mark.parametrize(
    "spans",
    [
        {"A13": (-3, 3), "S87": (-2, 2)},
        {"A13": (0, 3), "B": (-3, 3)},
        {"A13": (-3, 3), "B": (-3, 0), "C": (0, 3)},
        {
            "A13": (-2, 2),
            "B": (-4, -1),
            "C": (-2, 1),
            "D": (0, 4),
            "E": (3, 6),
            "APART": (20, 23),
        },
        {"A13": (-3, 3), "B": (-3, 3), "MISDATED": (2_900_000, 2_900_001)},
    ],
    ids=[
        "only pilots",
        "no pilot before",
        "no control across the start",
        "barely connected",
        "a far date",
    ],
)
def test_fixed_effects_on_sparse_panels(spark, spans):
    rng = random.Random(6)
    rows = [
        (route, day, rng.uniform(0, 100))
        for route, span in spans.items()
        for day in range(*span)
    ]
    assert_same_rows(
        inference.fixed_effects(make_daily_ridership_df(spark, rows)),
        [fit_dummy_variable_regression(rows)],
    )


def test_permutation_test_approximates_exact_p_value(spark, tables):
    changes = [
        row
        for row in fetch_sql_rows("route_ridership_change", tables)
        if row["avg_change"] is not None
    ]
    hundredths = [round(100 * row["avg_change"]) for row in changes]
    affected = [
        value
        for value, row in zip(hundredths, changes)
        if row["route_group"] == "Affected Routes"
    ]
    n = len(hundredths)
    k = len(affected)
    result = ridership.ridership_permutation_test(spark, tables).first()
    if not n:
        assert result == (0, 0, None, None)
        return
    sums = np.fromiter(map(sum, combinations(hundredths, k)), np.int64)
    observed = n * sum(affected) - k * sum(hundredths)
    assert result[:3] == (
        n,
        k,
        pytest.approx(observed / (100 * k * (n - k)), rel=1e-12),
    )
    assert result.p_value == pytest.approx(
        np.mean(abs(n * sums - k * sum(hundredths)) >= abs(observed)), abs=0.01
    )


def test_permutation_test_counts_ties_and_is_independent_of_partitioning(spark):
    rows = [(Decimal(value), value == "0.1") for value in ("0.1", "0.2", "0.2", "0.3")]
    df = spark.createDataFrame(rows, "v decimal(9,2), t boolean")
    result = permutation_test(df, "v", col("t")).first()
    assert result.p_value == pytest.approx(0.5, abs=0.01)
    assert permutation_test(df.repartition(3), "v", col("t")).first() == result


def test_counterfactual_covers_post_period_for_routes_seen_in_pre_period(spark, tables):
    daily_rows = fetch_sql_rows("route_days", tables)
    pre_period_routes = {row["route_id"] for row in daily_rows if row["day"] < 0}
    predictions = ridership.ridership_counterfactual(spark, tables).collect()
    post_period_rows = [
        row
        for row in daily_rows
        if row["day"] >= 0 and row["route_id"] in pre_period_routes
    ]
    expected = [
        (row["route_id"], row["service_date"], row["riders"])
        for row in post_period_rows
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.predicted < np.inf for row in predictions)


def test_counterfactual_beats_route_mean_baseline_without_data_leakage(spark, data_dir):
    daily_df = route_days(read_table(spark, data_dir, "total_ridership"))
    route_means = dict(
        daily_df.filter("service_date < '2023-09-24'")
        .groupBy("route_id")
        .avg("riders")
        .collect()
    )
    predictions_df = inference.counterfactual(daily_df)
    control_rows = [
        row
        for row in predictions_df.collect()
        if row.route_id not in DEFAULT_PILOT.routes
    ]
    baseline_error = sum(
        abs(row.riders - route_means[row.route_id]) for row in control_rows
    )
    assert (
        sum(abs(row.riders - row.predicted) for row in control_rows)
        <= 0.6 * baseline_error
    )

    perturbed_df = daily_df.withColumn(
        "riders", expr("if(service_date < '2023-09-24', riders, 1e6)")
    )
    assert_same_rows(
        inference.counterfactual(perturbed_df).drop("riders"),
        predictions_df.drop("riders").collect(),
    )


def test_approximate_quartiles_are_within_rank_tolerance(spark, tables):
    riders_by_route = defaultdict(list)
    for route, riders in (
        read_table(spark, tables, "total_ridership")
        .select("route_id", "riders")
        .dropna()
        .collect()
    ):
        riders_by_route[route].append(riders)
    result = ridership.approx_route_quartiles(spark, tables).collect()
    assert {row.route_id for row in result} == riders_by_route.keys()
    for route, n, min_riders, *quartiles, max_riders in result:
        route_riders = np.array(riders_by_route[route])
        assert (n, min_riders, max_riders) == (
            len(route_riders),
            route_riders.min(),
            route_riders.max(),
        )
        for p, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                np.abs(
                    np.flatnonzero(np.sort(route_riders) == quartile) + 1 - p * n
                ).min()
                <= 0.01 * n + 1
            )
