"""Prepayment model: the probability that an open loan is paid off next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import LOAN_KEY_COLUMNS
from loanfold.functions.months import payment_age
from loanfold.models import inputs
from loanfold.models.linear import fit_logistic
from loanfold.operators.panel import get_months_at_risk
from loanfold.operators.records import Records
from loanfold.session import materialize, resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.table import Table

PREPAYMENT_FIELDS = ("fp_dt", "rate", "fico", "ltv", "harp")

# Prepayment follows an S-curve in the refinance incentive, modelled as three shifted tanh terms.
PREPAYMENT_INPUTS = (
    *(f"tanh(2 * (incentive - {offset}))" for offset in (0, 0.5, 1.25)),
    "if(loan_age > 12, 0, loan_age / 12 - 1)",
    "dq > 0",
    "month(month) IN (4, 5, 6, 7, 8)",
    "ln(upb / 200000)",
    "harp = 'Y'",
    inputs.CREDIT_SCORE,
    inputs.LEVERAGE,
)


def load_offered_rates(spark: SparkSession, model_dir: str) -> Table:
    """Return the offered rates table that the saved model uses for both training and scoring."""
    return Table(spark, f"{model_dir}/offered-rates")


def with_incentive(
    loan_months_df: DataFrame, rates_df: DataFrame, as_of: date
) -> DataFrame:
    """Add ``loan_age`` and the refinance ``incentive`` to loan-months joined with their terms."""
    return inputs.with_offered_rate(
        loan_months_df, "month", rates_df, as_of
    ).withColumns(
        {
            "incentive": F.expr("coalesce(cur_rate, rate) - offered_rate"),
            "loan_age": payment_age("fp_dt", "month"),
        }
    )


def prepayment_examples(
    loans_df: DataFrame, monthly: Records, rates_df: DataFrame
) -> DataFrame:
    """Return point-in-time features per open loan-month, labelled 1 if it prepaid the next month."""
    loan_months_df = get_months_at_risk(monthly, "cur_rate", "dq").join(
        loans_df, list(LOAN_KEY_COLUMNS)
    )
    return with_incentive(loan_months_df, rates_df, monthly.layout.as_of).select(
        *LOAN_KEY_COLUMNS,
        *(
            "month",
            "holdout",
            "upb",
            "dq",
            "fico",
            "ltv",
            "harp",
            "incentive",
            "loan_age",
        ),
        F.col("prepays").cast("int").alias("label"),
    )


def prepayment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model of next-month prepayment, and score all open loan-months.

    The model is a logistic regression driven mainly by the refinance incentive. Loans in the
    ``holdout`` are excluded from training, and no feature uses data from after the row's month.
    """
    data = DataFolder(spark, data_dir)
    loans_df = inputs.loans_with_holdout(data.static, *PREPAYMENT_FIELDS)
    rates_df = materialize(
        inputs.offered_rates(loans_df.where("NOT holdout")), "offered-rates"
    )
    examples_df = materialize(
        prepayment_examples(loans_df, data.monthly, rates_df), "prepayment-examples"
    )
    model = fit_logistic(examples_df.where("NOT holdout"), "label", PREPAYMENT_INPUTS)
    model_dir = resolve_output_dir(spark, output_dir, "prepayment-model")
    load_offered_rates(spark, model_dir).write(rates_df, "reset")
    model.save(spark, model_dir)
    score = model.chance().alias("score")
    return examples_df.select("batch", "ln_id", "month", "holdout", "label", score)
