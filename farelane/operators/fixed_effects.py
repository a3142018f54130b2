"""Least squares with unit and day fixed effects on an unbalanced panel.

By the Frisch-Waugh-Lovell theorem, the effect is the slope of the outcome on the treatment after residualizing the
treatment on both sets of fixed effects. Demeaning within units removes the unit effects. The day effects come from a
linear system with one unknown per day, solved by matrix-free conjugate gradients: Spark computes each matrix-vector
product, and only vectors with one value per observed day are collected to the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from farelane.sources.scratch import materialize_with_metrics, scratch_scope

_TOLERANCE = 1e-11


def two_way_effect(
    panel: DataFrame, unit: str, date: str, outcome: str, treated: str
) -> DataFrame:
    """Return one row with ``n_observations``, ``n_units``, ``n_dates`` and the ``effect`` (null if not identified).

    ``panel`` has one row per unit and date, so the number of dates bounds the rows per unit. ``treated`` is boolean.
    """
    cell_expr = f"struct(unix_date({date}) as day, double({outcome}) as outcome, double({treated}) as treatment)"
    units = panel.groupBy(unit).agg(
        expr(f"collect_list({cell_expr}) as cells"),
        expr(f"avg({outcome}) as mean_outcome"),
        expr(f"avg(int({treated})) as mean_treatment"),
    )
    with scratch_scope():
        units, metrics = materialize_with_metrics(units, "panel")
        day_sums = _demeaned_sums_by_day(units)
        matvec = partial(_sum_demeaned_day_values, units, day_sums["day"])
        day_effects = _solve_conjugate_gradient(
            matvec, day_sums["treatment"], scale=day_sums["n"]
        )

    covariation = (
        day_sums["treatment_by_outcome"].sum() - day_effects @ day_sums["outcome"]
    )
    residual_ss = (
        day_sums["treatment_squared"].sum() - day_effects @ day_sums["treatment"]
    )
    # A treatment not collinear with the fixed effects has a residual sum of squares >= 1 / (2 * number of days).
    is_identified = residual_ss * len(day_sums["day"]) > 0.25
    counts = {
        "n_observations": int(day_sums["n"].sum()),
        "n_units": metrics["n_rows"],
        "n_dates": len(day_sums["day"]),
    }
    return panel.sparkSession.range(1, numPartitions=1).select(
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        lit(float(covariation / residual_ss) if is_identified else None)
        .cast("double")
        .alias("effect"),
    )


def _demeaned_sums_by_day(units: DataFrame) -> dict[str, np.ndarray]:
    """Return the observation count and sums for each day, after demeaning within units."""
    sums = (
        units.selectExpr("inline(cells)", "mean_outcome", "mean_treatment")
        .groupBy("day")
        .agg(
            expr("count(*) as n"),
            expr("sum(outcome - mean_outcome) as outcome"),
            expr("sum(treatment - mean_treatment) as treatment"),
            expr("sum(treatment * (outcome - mean_outcome)) as treatment_by_outcome"),
            expr("sum(treatment * (treatment - mean_treatment)) as treatment_squared"),
        )
    )
    day_sums = sums.toArrow().sort_by("day")
    return {name: day_sums[name].to_numpy() for name in day_sums.column_names}


def _sum_demeaned_day_values(
    units: DataFrame, days: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Assign each observation its day's value, demean within units, and sum by day."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(days))
        for batch in batches:
            unit = batch["day"].value_parent_indices().to_numpy()
            day = np.searchsorted(days, batch["day"].flatten())
            unit_means = np.bincount(unit, values[day]) / np.bincount(unit)
            total += np.bincount(day, values[day] - unit_means[unit], len(days))
        yield pa.record_batch({"day": days, "total": total})

    partial_sums = units.select("cells.day").mapInArrow(
        sum_partition, "day int, total double"
    )
    sums = partial_sums.groupBy("day").agg(F.sum("total").alias("total"))
    return sums.toArrow().sort_by("day")["total"].to_numpy()


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Solve matvec(x) = rhs for a positive semi-definite matrix.

    ``scale`` approximates the matrix diagonal and is used as the preconditioner.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / scale
    norm_sq = residual @ direction
    threshold = _TOLERANCE**2 * max(norm_sq, 1e-3)
    for _ in range(10 * len(rhs) + 1):
        if norm_sq <= threshold:
            return solution
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        norm_sq, previous_norm_sq = residual @ (residual / scale), norm_sq
        direction = residual / scale + norm_sq / previous_norm_sq * direction
    raise ArithmeticError("The day constants did not converge")
