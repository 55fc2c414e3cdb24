"""Shared model inputs: the holdout split, loan term features and offered rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanfold.functions.loans import bucket
from loanfold.operators.panel import loan_terms
from loanfold.operators.records import Records

FIRST_HOLDOUT_BUCKET = 16

# Features are centred on a typical loan using constants, so a saved model needs no fitted scaler.
CREDIT_SCORE = "(fico - 740) / 50"
LEVERAGE = "(if(ltv > 150, 150, ltv) - 75) / 15"
DEBT_BURDEN = "(dti - 35) / 10"
INSURANCE = "mi / 25"
LOAN_SIZE = "ln(opb / 200000)"
INVESTOR = "occ = 'I'"
CASH_OUT = "purpose = 'C'"
SHORT_TERM = "term <= 180"
SOLE_BORROWER = "num_borr = 1"


def loans_with_holdout(static: Records, *fields: str) -> DataFrame:
    """Return each loan's terms with a ``holdout`` flag marking loans excluded from training."""
    is_holdout = F.expr(bucket()) >= FIRST_HOLDOUT_BUCKET
    return loan_terms(static, *fields).withColumn("holdout", is_holdout)


def offered_rates(loans_df: DataFrame) -> DataFrame:
    """Compute ``offered_rate``, the mean loan rate for each first payment month (``fp_dt``)."""
    return (
        loans_df.groupBy("fp_dt")
        .agg(F.round(F.avg("rate"), 6).alias("offered_rate"))
        .dropna()
    )


def with_offered_rate(
    df: DataFrame, month_col: str, rates_df: DataFrame, as_of: date
) -> DataFrame:
    """Join the ``offered_rate`` for each row's month from the output of :func:`offered_rates`.

    Months without new loans are forward-filled, which avoids look-ahead bias. The rates have one
    row per calendar month, so both the unpartitioned window and the broadcast stay small.
    """
    range_end = F.add_months(F.lead("fp_dt").over(Window.orderBy("fp_dt")), -1)
    ranges_df = rates_df.withColumn(
        "last", F.coalesce(range_end, F.greatest("fp_dt", F.lit(as_of)))
    )
    filled_rates_df = ranges_df.selectExpr(
        f"explode(sequence(fp_dt, last, INTERVAL 1 MONTH)) AS {month_col}",
        "offered_rate",
    )
    return df.join(F.broadcast(filled_rates_df), month_col, "left")
