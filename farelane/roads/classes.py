"""Predict a link's functional class from its other attributes. Missing classes degrade successor selection."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, when

from farelane.operators.naive_bayes import cross_val_predict
from farelane.sources.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

CLASSES = ("1", "2", "3", "4", "5")
# Speed, width and priority features. Names and postcodes are excluded because they would overfit to one region.
FEATURES = ("speed_cat", "lane_cat", "from_lanes", "to_lanes", "priorityrd", "contracc")


def predict_classes(raw_links: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``func_class`` and ``predicted_class`` per distinct link, and log held-out accuracy on labelled links."""
    links = materialize(
        raw_links.select("link_id", "func_class", *FEATURES).distinct(), "links"
    )
    predictions = cross_val_predict(
        links, "func_class", CLASSES, FEATURES, fold_key=col("link_id"), seed=seed
    )
    is_correct = when(
        col("func_class").isin(*CLASSES), expr("int(func_class = predicted_class)")
    )
    predictions, metrics = materialize_with_metrics(
        predictions.selectExpr("link_id", "func_class", "predicted as predicted_class"),
        "classes",
        n_labelled=count(is_correct),
        accuracy=avg(is_correct),
    )
    logger.info(
        "Held-out accuracy on %d labelled links: %s",
        metrics["n_labelled"],
        metrics["accuracy"],
    )
    return predictions
