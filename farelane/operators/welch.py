"""Welch's two-sample t-test, for any number of groups in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    var_samp,
    when,
)

from farelane.functions.student_t import two_sided_p_value

# Lower bound for p-values in multi-test reports; smaller values would not change any conclusion.
MIN_REPORTED_P_VALUE = 1e-12


def welch_test(
    input_df: DataFrame,
    value_col: str,
    in_first_sample: Column,
    labels: tuple[str, str],
    by: Sequence[str] = (),
    smallest_p: float = 0.0,
) -> DataFrame:
    """Compare the means of ``value_col`` where ``in_first_sample`` is true and false, allowing unequal variances.

    Returns ``n_<label>`` and ``mean_<label>`` for both samples, ``t_statistic`` (first minus second), the
    Welch-Satterthwaite degrees of freedom ``df`` and the two-sided ``p_value``. The last three are null if either
    sample has fewer than two values or both are constant.
    """
    first, second = labels
    samples = {
        first: when(in_first_sample, col(value_col)),
        second: when(~in_first_sample, col(value_col)),
    }
    moments_df = input_df.groupBy(*by).agg(
        *(count(sample).alias(f"n_{label}") for label, sample in samples.items()),
        *(avg(sample).alias(f"mean_{label}") for label, sample in samples.items()),
        *(
            _variance_of_mean(sample).alias(f"variance_{label}")
            for label, sample in samples.items()
        ),
    )

    variance = f"nullif(variance_{first} + variance_{second}, 0)"
    inverse_dof = " + ".join(
        f"try_divide(pow(variance_{label} / {variance}, 2), n_{label} - 1)"
        for label in labels
    )
    p_value = greatest(two_sided_p_value("t_statistic", "df"), lit(smallest_p))
    return (
        moments_df.withColumn(
            "t_statistic", expr(f"(mean_{first} - mean_{second}) / sqrt({variance})")
        )
        .withColumn("df", expr(f"1 / ({inverse_dof})"))
        .withColumn("p_value", when(isnotnull("df"), p_value))
        .drop(*(f"variance_{label}" for label in labels))
    )


def _variance_of_mean(sample: Column) -> Column:
    # Force zero for constant samples, since merging partial variances can leave floating-point error.
    has_variation = F.min(sample) != F.max(sample)
    return var_samp(sample) / count(sample) * has_variation.cast("int")
