import math
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr

from farelane.functions.exact import exact_sum, mean_to_cents
from farelane.functions.student_t import two_sided_p_value
from farelane.operators.columns import rename_and_reorder
from farelane.operators.ordered import with_row_position
from farelane.operators.profile import profile_summary
from farelane.operators.quantiles import exact_quantiles
from farelane.operators.welch import welch_test
from tests.compare import assert_same_rows


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple buckets even for small inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_p_values_match_closed_forms_and_tables(spark):
    t_values = [0.0, 0.3, -1.0, 2.5, 40.0, 1e4]
    cases = [(t, 1.0, 2 / math.pi * math.atan2(1, abs(t))) for t in t_values]
    cases += [
        (t, 2.0, 2 / (2 + t * t + abs(t) * math.sqrt(2 + t * t))) for t in t_values
    ]
    cases += [(t, 1e15, math.erfc(t / math.sqrt(2))) for t in (0.1, 1.96, 7.0)]
    cases += [
        (2.2281388519862747, 10.0, 0.05),
        (2.7764451051977944, 4.0, 0.05),
        (1e3, 1e6, 0.0),
        (None, None, None),
    ]
    cases_df = spark.createDataFrame(
        [case[:2] for case in cases], "t double, df double"
    )
    assert_same_rows(
        cases_df.select("*", two_sided_p_value("t", "df")),
        cases,
        tolerance=1e-10,
        slack=0,
    )


def test_welch_requires_two_values_per_sample_and_nonzero_variance(spark):
    rows = [("constant", side, 0.1 + side) for side in (0, 1) for _ in range(37)]
    rows += [
        ("single", 0, 1.0),
        ("single", 1, 2.0),
        ("single", 1, 3.0),
        ("one side", 1, 4.0),
    ]
    rows += [("half constant", 0, 1.0)] * 3 + [
        ("half constant", 1, 2.0),
        ("half constant", 1, 4.0),
    ]
    samples_df = spark.createDataFrame(rows, "name string, side int, x double")
    result_df = welch_test(
        samples_df, "x", expr("side = 0"), ("a", "b"), ["name"], smallest_p=1e-12
    )
    assert_same_rows(
        result_df.select("name", "t_statistic", "df", "p_value"),
        [
            *((name, None, None, None) for name in ("constant", "single", "one side")),
            ("half constant", -2.0, 1.0, 2 / math.pi * math.atan(0.5)),
        ],
    )


def test_rounded_means_are_exact(spark):
    groups = [
        [201] + [0] * 199,
        [-201] + [0] * 199,
        [2**63 - 1] * 3 + [1],
        [-(2**63)] * 2,
        [1] * 999 + [0],
        [1, -2, 0],
    ]
    rows = [(n, x) for n, group in enumerate([*groups, [None]]) for x in group]
    df = spark.createDataFrame(rows, "n int, x bigint")
    expected = [
        (n, (Decimal(sum(g)) / len(g)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for n, g in enumerate(groups)
    ]
    means_df = df.groupBy("n").agg(mean_to_cents(exact_sum(col("x")), count("x")))
    assert_same_rows(means_df, [*expected, (len(groups), None)])


def test_quantiles_of_groups_that_span_buckets(spark, many_partitions):
    rng = random.Random(5)
    groups = {
        "hot": [rng.randrange(-50, 500) for _ in range(2000)],
        None: [3, 1, 1, 8],
        "one": [7],
        "two": [1, 2],
    }
    df = spark.createDataFrame(
        [(g, x) for g, values in groups.items() for x in [*values, None]],
        "g string, x int",
    )
    expected = [
        (g, *map(float, np.quantile(values, [0, 0.25, 0.9, 1])))
        for g, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, "x", ["g"], low=0.0, q1=0.25, most=0.9, high=1.0), expected
    )


def test_rows_are_numbered_across_buckets(spark, many_partitions):
    df = spark.range(500).selectExpr("id * 7 % 500 as x")
    assert_same_rows(with_row_position(df, ["x"]), [(x, x, 500) for x in range(500)])


def test_profile_summary_handles_arbitrary_schema(spark):
    values = "(double('NaN'), date '2020-01-01'), (null, date '2020-01-01'), (2D, null)"
    df = spark.sql(f"values {values} as t(`3-10.x`, value)")
    assert_same_rows(
        profile_summary(df),
        [
            ("3-10.x", 2, 3, 1, 2, 2.0, None, *[2.0] * 5, 0.0),
            ("value", 2, 3, 1, 1, *[None] * 8),
        ],
    )


def test_rename_and_reorder_keeps_unmapped_columns_and_ignores_missing_columns(spark):
    renamed_df = rename_and_reorder(
        spark.sql("select 1 a, 2 b, 3 c"), {"c": "z", "q": "r"}, ["r", "z"]
    )
    assert renamed_df.columns == ["z", "a", "b"]
