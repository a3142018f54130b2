"""Bootstrap confidence intervals and permutation tests.

Random numbers are derived by hashing the seed and the data, so they are independent of partitioning and task retries.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    percentile,
    stddev,
    try_divide,
    xxhash64,
)

from farelane.functions.hashing import splitmix64_hash
from farelane.operators.ordered import with_row_position
from farelane.sources.scratch import materialize_with_metrics

# Round to this many decimals to remove floating-point noise from the order in which partial sums are added.
_STABLE_DIGITS = 12
_BINS_PER_BATCH = 256


def bootstrap_mean(
    df: DataFrame, value_col: str, by: str, n_resamples: int = 600, seed: int = 0
) -> DataFrame:
    """Return ``n_rows``, ``mean``, ``std_error`` and the 95% percentile interval per group for a non-null column.

    A Poisson bootstrap samples each row Poisson(1) times. The n rows sharing a value are therefore sampled
    Poisson(n) times in total, so only the histogram of values needs to be resampled.
    """
    histogram_df = df.groupBy(by, col(value_col).cast("double").alias("value")).agg(
        count("*").alias("frequency")
    )
    partial_sums_df = histogram_df.withColumn(
        "stream", xxhash64(lit(seed), by, "value")
    ).mapInArrow(
        partial(_compute_resample_sums, by=by, n_resamples=n_resamples),
        f"{by} {df.schema[by].dataType.simpleString()}, resample bigint, n bigint, total double",
    )
    means_df = partial_sums_df.groupBy(by, "resample").agg(
        F.sum("n").alias("n"), try_divide(F.sum("total"), F.sum("n")).alias("mean")
    )
    resampled_mean = expr("if(resample > 0, mean, null)")
    return means_df.groupBy(by).agg(
        expr("max(n) filter (where resample = 0)").alias("n_rows"),
        expr("max(mean) filter (where resample = 0)").alias("mean"),
        F.round(stddev(resampled_mean), _STABLE_DIGITS).alias("std_error"),
        F.round(percentile(resampled_mean, 0.025), _STABLE_DIGITS).alias("ci_low"),
        F.round(percentile(resampled_mean, 0.975), _STABLE_DIGITS).alias("ci_high"),
    )


def _compute_resample_sums(
    batches: Iterator[pa.RecordBatch], by: str, n_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield the count and sum of each resample, per batch and group. Resample 0 is the original data."""
    for batch in batches:
        groups = batch[by].dictionary_encode(null_encoding="encode")
        counts = np.zeros((len(groups.dictionary), n_resamples + 1), np.int64)
        totals = np.zeros(counts.shape)
        group_ids, values, frequencies = map(
            np.asarray, (groups.indices, batch["value"], batch["frequency"])
        )
        bin_seeds = batch["stream"].to_numpy().view(np.uint64)
        # n rows have fewer than sqrt(2n) distinct frequencies, which bounds this loop.
        for frequency in np.unique(frequencies).tolist():
            quantiles = _poisson_quantiles(frequency)
            matching_bins = np.flatnonzero(frequencies == frequency)
            for bins in np.array_split(
                matching_bins, math.ceil(len(matching_bins) / _BINS_PER_BATCH)
            ):
                hashes = splitmix64_hash(
                    bin_seeds[bins, None]
                    + np.arange(n_resamples // 4 + 1, dtype=np.uint64)
                )
                draws = quantiles.take(hashes.view(np.uint16)[:, : n_resamples + 1])
                draws[:, 0] = frequency
                present_groups = np.unique(group_ids[bins])
                group_mask = (present_groups[:, None] == group_ids[bins]).astype(float)
                counts[present_groups] += (group_mask @ draws).astype(np.int64)
                totals[present_groups] += np.where(group_mask, values[bins], 0) @ draws
        group_ids, resample_ids = np.indices(counts.shape).reshape(2, -1)
        output_arrays = [
            groups.dictionary.take(group_ids),
            resample_ids,
            counts.ravel(),
            totals.ravel(),
        ]
        yield pa.record_batch(output_arrays, names=[by, "resample", "n", "total"])


def _poisson_quantiles(mean: int) -> np.ndarray:
    """Build an inverse CDF lookup table that maps each of the 65,536 16-bit values to a Poisson draw."""
    half_width = 10 + 6 * math.isqrt(mean)
    support = np.arange(max(0, mean - half_width), mean + half_width, dtype=float)
    cumulative = np.exp(np.log(mean / np.maximum(support, 1)).cumsum()).cumsum()
    return support.repeat(
        np.diff(np.rint(2**16 * cumulative / cumulative[-1]).astype(int), prepend=0)
    )


def permutation_test(
    df: DataFrame,
    value_col: str,
    is_treated: Column,
    n_draws: int = 40_000,
    seed: int = 0,
) -> DataFrame:
    """Run a Monte Carlo permutation test on the difference in means between treated and control rows.

    Returns one row: ``n_rows``, ``n_treated``, the ``effect`` (treated mean minus control mean) and the two-sided
    ``p_value``, whose standard error is at most 0.5 / sqrt(n_draws). Use a decimal column to detect ties exactly.
    Designed for small treatment groups: each draw samples ``n_treated`` row positions and joins to get their values.
    """
    units_df = df.select(
        col(value_col).alias("value"), is_treated.alias("treated")
    ).filter("value is not null")
    units_df, metrics = materialize_with_metrics(
        units_df.withColumn("tie_break", monotonically_increasing_id()),
        "units",
        n_treated=count_if("treated"),
        total=expr("string(sum(value))"),
        treated_total=expr("string(sum(if(treated, value, 0)))"),
    )
    spark = df.sparkSession
    n_rows = metrics["n_rows"]
    n_treated = metrics["n_treated"]
    count_exprs = [f"{n_rows}L as n_rows", f"{n_treated}L as n_treated"]
    if n_treated in (0, n_rows):
        return spark.range(1).selectExpr(
            *count_exprs, "double(null) as effect", "double(null) as p_value"
        )

    def scaled_effect_expr(subtotal: str) -> str:
        """Return SQL for a subset's effect multiplied by both group sizes, which avoids division and stays exact."""
        return f"({n_rows} * {subtotal} - {n_treated} * {metrics['total']}BD)"

    subsets_df = _sample_random_subsets(spark, n_rows, n_treated, n_draws, seed)
    indexed_df = with_row_position(units_df, ["value", "tie_break"])
    subtotals_df = (
        subsets_df.join(indexed_df, "position")
        .groupBy("draw")
        .agg(F.sum("value").alias("subtotal"))
    )
    observed_expr = scaled_effect_expr(f"{metrics['treated_total']}BD")
    return subtotals_df.selectExpr(
        *count_exprs,
        f"double({observed_expr}) / {n_treated * (n_rows - n_treated)} as effect",
        f"avg(int(abs({scaled_effect_expr('subtotal')}) >= abs({observed_expr}))) as p_value",
    )


def _sample_random_subsets(
    spark: SparkSession, n_rows: int, subset_size: int, n_draws: int, seed: int
) -> DataFrame:
    """Sample ``subset_size`` distinct ``position`` values below ``n_rows`` for each ``draw``.

    Floyd's algorithm: for each j in the last ``subset_size`` positions, sample from [0, j], using j on a collision.
    """
    candidate = f"pmod(xxhash64({seed}, id, highest), highest + 1)"
    subset_expr = f"""aggregate(
        sequence({n_rows - subset_size}L, {n_rows - 1}L),
        cast(array() as array<bigint>),
        (taken, highest) -> array_append(taken, if(array_contains(taken, {candidate}), highest, {candidate})))"""
    return spark.range(n_draws).selectExpr(
        "id as draw", f"explode({subset_expr}) as position"
    )
