"""Workout outcomes for distressed loans: foreclosure, modification and borrower assistance.

These events are rare, so each report first filters the monthly rows to the affected loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.functions.loans import (
    ZB_LIQUIDATED,
    LOAN_KEY_COLUMNS,
    ZB_PREPAID,
    STATUS_FIELDS,
    is_terminated,
    is_default,
    is_delinquent,
    is_liquidated,
)
from loanfold.functions.measures import report_total, weighted_mean
from loanfold.operators.panel import (
    loan_history_window,
    loan_months,
    loan_terms,
    previous_value,
)
from loanfold.operators.ranks import value_at_percentile, with_ranks
from loanfold.operators.records import Records
from loanfold.sources.data_folder import DataFolder

FOLLOW_UP_MONTHS = 12

# Borrower assistance plans: forbearance (F), repayment plan (R) and trial modification (T).
ASSISTANCE_CODES = ("F", "R", "T")


def compute_time_to_liquidation(static: Records, monthly: Records) -> DataFrame:
    """Summarize the months from each loan's last current status to liquidation, by state."""
    history = loan_months(monthly.of_loans_with("zb", *ZB_LIQUIDATED), *STATUS_FIELDS)
    liquidation_month_no = F.min(F.when(is_liquidated(), F.col("month_no"))).over(
        Window.partitionBy(*LOAN_KEY_COLUMNS)
    )
    timelines = (
        history.withColumn("months_left", liquidation_month_no - F.col("month_no"))
        .groupBy(*LOAN_KEY_COLUMNS)
        .agg(
            F.expr("min(months_left) FILTER (WHERE dq = 0 AND months_left > 0)").alias(
                "value"
            ),
            F.expr("bool_or(reo = 'Y' AND months_left >= 0)").alias("repossessed"),
        )
        .where("value IS NOT NULL")
    )
    histogram = (
        timelines.join(
            loan_terms(static, "state").fillna("XX", ["state"]), list(LOAN_KEY_COLUMNS)
        )
        .groupBy("state", "value")
        .agg(
            F.count("*").alias("count"), F.count_if("repossessed").alias("repossessed")
        )
    )
    return (
        with_ranks(histogram, ["state"])
        .groupBy("state")
        .agg(
            F.sum("count").alias("loans"),
            weighted_mean(F.col("value"), F.col("count")).alias("mean_months"),
            value_at_percentile(50).alias("median_months"),
            value_at_percentile(90).alias("p90_months"),
            (F.sum("repossessed") / F.sum("count")).alias("reo_share"),
        )
    )


def foreclosure_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months from the last on-time payment to liquidation, by state.

    Foreclosure law differs between states, and each additional month adds interest and costs.
    """
    data = DataFolder(spark, data_dir)
    return compute_time_to_liquidation(data.static, data.monthly)


def compute_modification_outcomes(monthly: Records) -> DataFrame:
    """Return each modification with its old and new terms and first redefault within a year."""
    history = loan_months(
        monthly.of_loans_with("mod", "Y"), "mod", "cur_rate", "upb", *STATUS_FIELDS
    )
    follow_up_window = loan_history_window().rangeBetween(1, FOLLOW_UP_MONTHS)
    outcomes = history.select(
        "batch",
        "ln_id",
        "mod",
        F.col("month").alias("mod_month"),
        previous_value("cur_rate").alias("rate_before"),
        F.col("cur_rate").alias("rate_after"),
        previous_value("upb").alias("upb_before"),
        F.col("upb").alias("upb_after"),
        previous_value("dq").alias("dq_before"),
        F.count("*").over(follow_up_window).cast("int").alias("months_seen"),
        F.min(F.when(is_default(), F.col("month")))
        .over(follow_up_window)
        .alias("redefault_month"),
    )
    return outcomes.where("mod = 'Y'").drop("mod")


def modification_redefault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each modification's change in terms and whether the loan redefaulted within a year.

    ``months_seen`` distinguishes successful modifications from those too recent to evaluate.
    """
    return compute_modification_outcomes(DataFolder(spark, data_dir).monthly)


def compute_assistance_outcomes(monthly: Records) -> DataFrame:
    """Count assistance episodes by outcome: termination within a year, else status at one year."""
    history = loan_months(
        monthly.of_loans_with("bap", *ASSISTANCE_CODES), "bap", "dq_dis", *STATUS_FIELDS
    )
    follow_up_window = loan_history_window().rangeBetween(0, FOLLOW_UP_MONTHS)
    final_month_window = loan_history_window().rangeBetween(
        FOLLOW_UP_MONTHS, FOLLOW_UP_MONTHS
    )
    termination_reason = (
        F.when(F.col("zb") == ZB_PREPAID, "prepaid")
        .when(is_liquidated(), "liquidated")
        .when(is_terminated(), "removed")
    )
    payment_status = F.when(is_delinquent(), "delinquent").when(
        F.col("dq") == 0, "current"
    )
    outcome = F.coalesce(
        F.first(termination_reason, ignorenulls=True).over(follow_up_window),
        F.first(payment_status).over(final_month_window),
        F.lit("unknown"),
    )
    is_episode_start = F.col("bap").isin(*ASSISTANCE_CODES) & ~F.col("bap").eqNullSafe(
        previous_value("bap")
    )
    episodes = (
        history.withColumns({"starts": is_episode_start, "outcome": outcome})
        .where("starts")
        .groupBy("bap", F.col("dq_dis").eqNullSafe("Y").alias("disaster"), "outcome")
        .agg(F.count("*").alias("episodes"))
    )
    group_total = report_total("episodes", "bap", "disaster")
    return episodes.withColumn("share", F.col("episodes") / group_total)


def assistance_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of each type of borrower assistance twelve months after it starts.

    Disaster assistance is reported separately, since those borrowers are otherwise creditworthy.
    """
    return compute_assistance_outcomes(DataFolder(spark, data_dir).monthly)
