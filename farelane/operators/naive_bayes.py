"""Cross-fitted naive Bayes on categorical columns, implemented with counts and joins.

Each fold's model is the total counts minus that fold's own counts. One aggregation therefore trains all the models,
and every prediction is out-of-fold, which prevents label leakage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from farelane.operators.keyed import join_group_aggregates
from farelane.sources.scratch import materialize


def cross_val_predict(
    df: DataFrame,
    label: str,
    classes: Sequence[str],
    features: Sequence[str],
    fold_key: Column,
    n_folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Add ``predicted``, one of ``classes``, to every row. Rows with any other label are excluded from training.

    Null is treated as a regular feature value. Rows with the same ``fold_key`` are assigned to the same fold.
    """
    # Prepend a constant feature, whose counts are the class sizes.
    profile = array(lit(""), *(col(name).cast("string") for name in features))
    fold = pmod(xxhash64(lit(seed), fold_key), lit(n_folds))
    df = df.withColumns({"_profile": profile, "_fold": fold})
    count_cols = [f"n{i}" for i in range(len(classes))]

    # Rows with the same features and fold get the same prediction, so only score each distinct combination.
    profiles = df.groupBy("_profile", "_fold").agg(
        *(
            count_if(col(label) == name).alias(count_col)
            for name, count_col in zip(classes, count_cols)
        )
    )
    feature_values = materialize(profiles, "profiles").selectExpr(
        "*", "posexplode(_profile) as (feature, value)"
    )
    feature_values = feature_values.withColumn("cell", struct("feature", "value"))

    per_fold = feature_values.groupBy("cell", "_fold").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    out_of_fold = per_fold.withColumns(
        {c: F.sum(c).over(Window.partitionBy("cell")) - col(c) for c in count_cols}
    )
    feature_counts = join_group_aggregates(
        feature_values.drop(*count_cols), out_of_fold, ["cell", "_fold"]
    )

    def score_class(count_col: str) -> Column:
        """Return log P(class) + sum(log P(value | class)), smoothing each as (count + 1/2) / (class size + 1)."""
        term = f"if(feature = 0, {1 - len(features)} * ln({count_col} + 1), ln({count_col} + 0.5D))"
        # Round so that floating-point summation order can't decide a tie.
        return expr(f"if(max({count_col}) > 0, round(sum({term}), 9), double('-inf'))")

    scores = feature_counts.groupBy("_profile", "_fold").agg(
        array(*map(score_class, count_cols)).alias("scores")
    )
    best_class = element_at(
        lit(list(classes)), expr("int(array_position(scores, array_max(scores)))")
    )
    predictions = scores.select("_profile", "_fold", best_class.alias("predicted"))
    return join_group_aggregates(df, predictions, ["_profile", "_fold"]).drop(
        "_profile", "_fold"
    )
