"""Evaluate the calibration of a model's predicted probabilities on holdout loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.models.credit import default_model


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compare expected and observed events for rows with ``holdout``, ``label`` and ``score``.

    Each score band covers ``[score_from, 2 * score_from)``. ``z`` is the z-score of the band's
    observed event count under the predicted probabilities.
    """
    score, events = F.col("score"), F.sum("label")
    band = F.pow(2, F.floor(F.log2(score))).alias("score_from")
    return predictions.groupBy("holdout", band).agg(
        F.count("*").alias("cases"),
        events.alias("events"),
        F.sum(score).alias("expected"),
        ((events - F.sum(score)) / F.sqrt(F.sum(score * (1 - score)))).alias("z"),
    )


def default_model_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the loan default model and compare predicted with observed defaults by risk band.

    A model can rank loans well and still misprice them. An absolute ``z`` above 3 in the holdout
    set indicates that the band's predicted probabilities are miscalibrated.
    """
    return compute_calibration(default_model(spark, data_dir, output_dir))
