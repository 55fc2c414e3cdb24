"""Exposure reports: point-in-time loan tape and outstanding balance by geography."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import ZB_OPEN, FieldGetter, is_open
from loanfold.functions.measures import ROLLUP_LABEL, report_total, total
from loanfold.functions.months import MISSING_DATE, month_number
from loanfold.operators.fold import any_entry, last_entry
from loanfold.operators.loan_table import LoanSource, age_in_table
from loanfold.sources.data_folder import DataFolder

DEFAULT_SNAPSHOT_MONTH = date(2021, 12, 1)
UNREADABLE_CODE = "X"


def build_loan_tape(loans: LoanSource, month: date) -> DataFrame:
    """Return the latest record as of ``month`` for each loan that had not terminated by then."""

    def is_reported_by_cutoff(get_field: FieldGetter) -> Column:
        return (get_field("month") > MISSING_DATE) & (get_field("month") <= month)

    def is_terminated_by_cutoff(get_field: FieldGetter) -> Column:
        return is_reported_by_cutoff(get_field) & ~get_field("zb").isin(
            ZB_OPEN, UNREADABLE_CODE
        )

    static_columns = ("file_static", "ln_id", "vintage", "state", "fico")
    monthly_fields = ("month", "upb", "dq", "reo", "cur_rate")
    loans_df = loans.select(
        *static_columns,
        "fp_dt",
        latest=last_entry(*monthly_fields, where=is_reported_by_cutoff),
        ended=any_entry(is_terminated_by_cutoff, "month", "zb"),
    )
    return loans_df.where("latest IS NOT NULL AND NOT ended").select(
        *static_columns,
        *(f"latest.{field}" for field in monthly_fields),
        age_in_table("latest.month").alias("age_fp_dt"),
        (month_number(F.lit(month)) - month_number("latest.month")).alias(
            "months_stale"
        ),
    )


def portfolio_snapshot(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_SNAPSHOT_MONTH
) -> DataFrame:
    """Build a point-in-time loan tape as of ``month``.

    Includes each loan that had not terminated by then, with its latest record and that record's
    age in ``months_stale``. Records for later months are ignored.
    """
    return build_loan_tape(DataFolder(spark, data_dir).book, month)


def summarize_exposure_by_geography(loans: LoanSource) -> DataFrame:
    """Aggregate outstanding and underwater balances by state and MSA, with subtotals."""
    get_latest = F.col("latest").getField
    loans_df = loans.select("state", "msa_d", latest=last_entry("upb", "zb", "e_ltv"))
    exposure = (
        loans_df.where(is_open(get_latest))
        .rollup("state", "msa_d")
        .agg(
            F.count("*").alias("loans"),
            total(get_latest("upb")).alias("upb_total"),
            total(get_latest("upb"), get_latest("e_ltv") > 100).alias("underwater_upb"),
        )
    )
    portfolio_upb = report_total(F.when(F.col("state").isNull(), F.col("upb_total")))
    return exposure.withColumn("book_share", F.col("upb_total") / portfolio_upb).fillna(
        ROLLUP_LABEL
    )


def geographic_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outstanding balance by geography, with state subtotals and a grand total.

    ``underwater_upb`` is the balance of loans that exceed the property's value, where a default is
    likely to cause a loss.
    """
    return summarize_exposure_by_geography(DataFolder(spark, data_dir).book)
