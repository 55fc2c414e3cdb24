"""Prepayment speeds and their sensitivity to market rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import LOAN_KEY_COLUMNS
from loanfold.functions.measures import total
from loanfold.operators.panel import loan_terms, get_months_at_risk
from loanfold.operators.ranks import lower_median
from loanfold.operators.records import Records
from loanfold.session import materialize
from loanfold.sources.data_folder import DataFolder


def compute_market_rates(loans: DataFrame) -> DataFrame:
    """Compute ``market_rate`` as the median loan rate for each first-payment ``month``.

    There is one row per calendar month, so the result is always small enough to broadcast.
    """
    rate_counts = loans.groupBy(
        F.col("fp_dt").alias("month"), F.col("rate").alias("value")
    ).count()
    medians = lower_median(materialize(rate_counts.dropna(), "rate-counts"), ["month"])
    return F.broadcast(medians.selectExpr("month", "double(median) AS market_rate"))


def compute_prepayment_speeds(static: Records, monthly: Records) -> DataFrame:
    """Compute the monthly and annualized share of balance prepaid by first-payment year and month."""
    first_payment_dates = loan_terms(static, "fp_dt").where("fp_dt IS NOT NULL")
    prepays = F.col("prepays")
    smm = total("upb", prepays) / total("upb")
    return (
        get_months_at_risk(monthly)
        .join(first_payment_dates, list(LOAN_KEY_COLUMNS))
        .groupBy(F.year("fp_dt").alias("fp_year"), F.col("next_month").alias("month"))
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if(prepays).alias("prepaid"),
            total("upb").alias("start_upb"),
            total("upb", prepays).alias("prepaid_upb"),
            smm.alias("smm"),
            (1 - (1 - smm) ** 12).alias("cpr"),
        )
    )


def prepayment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report single monthly mortality (``smm``) and conditional prepayment rate (``cpr``) by cohort.

    These speeds are used to value mortgage pools. Partial prepayments are excluded.
    """
    data = DataFolder(spark, data_dir)
    return compute_prepayment_speeds(data.static, data.monthly)


def summarize_prepayment_by_incentive(static: Records, monthly: Records) -> DataFrame:
    """Aggregate prepayments by rate incentive (loan rate minus market rate) in 25 bp bands."""
    market_rates = compute_market_rates(loan_terms(static, "fp_dt", "rate"))
    incentive_bp = 25 * F.floor(4 * (F.col("cur_rate") - F.col("market_rate")))
    return (
        get_months_at_risk(monthly, "cur_rate")
        .where("cur_rate IS NOT NULL")
        .join(market_rates, "month")
        .groupBy(incentive_bp.cast("int").alias("incentive_bp"))
        .agg(
            F.count("*").alias("cases"),
            F.count_if("prepays").alias("prepaid"),
            (total("upb", F.col("prepays")) / total("upb")).alias("smm"),
        )
    )


def prepay_incentive_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the refinancing S-curve: prepayment speed by rate incentive.

    Each month's market rate is derived from the portfolio as the median rate of its new loans.
    """
    data = DataFolder(spark, data_dir)
    return summarize_prepayment_by_incentive(data.static, data.monthly)
