"""Sketch-based monthly estimates that shuffle a few kilobytes per month instead of loan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import LOAN_KEY_COLUMNS, is_delinquent
from loanfold.functions.measures import distinct_sketch
from loanfold.operators.records import Records
from loanfold.sources.data_folder import DataFolder

PERCENTS = [1, 10, 25, 50, 75, 90, 99]

# A quantile's rank error is at most the month's row count divided by this value.
RANK_ACCURACY = 1000


def estimate_balance_quantiles(monthly: Records) -> DataFrame:
    """Compute the exact count and approximate percentiles of positive balances per month."""
    balance = F.when((F.col("upb") > 0) & F.col("month").isNotNull(), F.col("upb"))
    quantiles = F.percentile_approx(
        balance, [pct / 100 for pct in PERCENTS], RANK_ACCURACY
    )
    monthly_quantiles = (
        monthly.checked("month", "upb")
        .groupBy("month")
        .agg(F.count(balance).alias("n"), quantiles.alias("upb"))
        .where("n > 0")
    )
    quantile_rows = F.inline(F.arrays_zip(F.lit(PERCENTS).alias("pct"), "upb"))
    return monthly_quantiles.select("month", "n", quantile_rows).select(
        "month", "pct", "n", "upb"
    )


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of outstanding balance per month using a quantile sketch.

    Each is an observed balance with a rank error of at most 0.1% of the month's row count.
    """
    return estimate_balance_quantiles(DataFolder(spark, data_dir).monthly)


def estimate_trailing_delinquent_loans(
    monthly: Records, window_months: int = 12
) -> DataFrame:
    """Count delinquent rows and estimate distinct delinquent loans in each month's trailing window.

    One HyperLogLog sketch is built per month and merged into every window that includes the month.
    """
    sketches = (
        monthly.checked(*LOAN_KEY_COLUMNS, "month", "dq", "reo")
        .groupBy(F.col("month").alias("reported"))
        .agg(
            F.count_if(is_delinquent()).alias("rows"),
            distinct_sketch(*LOAN_KEY_COLUMNS, where=is_delinquent()).alias("sketch"),
        )
    )
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {window_months - 1})) AS later")
        .groupBy(F.add_months("reported", F.col("later")).alias("month"))
        .agg(
            F.sum("rows").alias("delinquent_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("loans_estimate"),
            F.expr("bool_or(later = 0 AND reported IS NOT NULL)").alias("is_reported"),
        )
        .where("is_reported")
        .drop("is_reported")
    )


def approx_distinct_delinquents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct loans delinquent at any point in each trailing year.

    Summing monthly counts would double-count recurring loans, so sketches are merged instead.
    """
    return estimate_trailing_delinquent_loans(DataFolder(spark, data_dir).monthly)
