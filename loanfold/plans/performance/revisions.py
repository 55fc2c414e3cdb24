"""Point-in-time monthly totals as of each day the update feed revised them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.functions.loans import (
    IS_NOT_DELETE,
    LOAN_KEY_COLUMNS,
    SENT_DAY,
    VERSION_COLUMNS,
    is_open,
    is_serious,
)
from loanfold.operators.panel import loan_months
from loanfold.operators.records import Records
from loanfold.sources.data_folder import DataFolder

FIELDS = ("upb", "zb", "dq", "reo")


def compute_point_in_time_totals(monthly: Records, updates: Records) -> DataFrame:
    """Compute end-of-day totals and their changes for each reporting month and update day.

    Totals are incremental: each loan-month version contributes its delta from the previous version,
    and the deltas are accumulated by day. Both windows have at most one row per day in a partition.
    """
    loan_month_key = (*LOAN_KEY_COLUMNS, "month")
    distinct_updates = (
        updates.checked(*loan_month_key, *VERSION_COLUMNS, "op", *FIELDS)
        .dropna(subset="month")
        .distinct()
    )
    upsert_values = F.when(F.expr(IS_NOT_DELETE), F.struct(*FIELDS))
    daily_versions = distinct_updates.groupBy(
        *loan_month_key, F.expr(SENT_DAY).alias("sent_day")
    ).agg(
        F.count("*").alias("n_updates"),
        F.max_by(upsert_values, F.struct(*VERSION_COLUMNS)).alias("standing"),
    )
    versions = daily_versions.select(
        *loan_month_key, "sent_day", "n_updates", "standing.*"
    ).unionByName(
        loan_months(monthly, *FIELDS).drop("month_no"), allowMissingColumns=True
    )

    metrics = {
        "open": F.when(is_open(), 1).otherwise(0),
        "upb": F.when(is_open(), F.col("upb").cast("double")).otherwise(0.0),
        "serious": F.when(is_open() & is_serious(), 1).otherwise(0),
    }
    version_window = Window.partitionBy(*loan_month_key).orderBy("sent_day")
    deltas = {
        name: metric - F.lag(metric, 1, 0).over(version_window)
        for name, metric in metrics.items()
    }
    daily_deltas = (
        versions.select(
            "month",
            "sent_day",
            "n_updates",
            *(delta.alias(name) for name, delta in deltas.items()),
        )
        .groupBy("month", "sent_day")
        .agg(*(F.sum(name).alias(name) for name in ("n_updates", *metrics)))
    )
    cumulative_window = Window.partitionBy("month").orderBy("sent_day")
    open_loans = F.sum("open").over(cumulative_window)
    return daily_deltas.select(
        "month",
        "sent_day",
        "n_updates",
        open_loans.alias("open_loans"),
        F.when(open_loans > 0, F.sum("upb").over(cumulative_window))
        .otherwise(0.0)
        .alias("upb_total"),
        F.sum("serious").over(cumulative_window).alias("serious_loans"),
        F.col("open").alias("open_change"),
        F.col("serious").alias("serious_change"),
    ).where("sent_day IS NOT NULL")


def reported_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's open and seriously delinquent loans as of each update day.

    Use this to reproduce a published report or explain a later restatement.
    """
    data = DataFolder(spark, data_dir)
    return compute_point_in_time_totals(data.monthly, data.records("monthly_updates"))
