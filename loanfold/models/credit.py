"""Credit risk models: early default probability, loss severity and credit score imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import ZB_LIQUIDATED, LOAN_KEY_COLUMNS, is_liquidated
from loanfold.functions.months import payment_age
from loanfold.models import inputs
from loanfold.models.linear import LinearModel, fit_linear, fit_logistic
from loanfold.operators.panel import get_first_defaults, loan_months, loan_terms
from loanfold.operators.records import Records
from loanfold.session import materialize, resolve_output_dir
from loanfold.sources.data_folder import DataFolder

EARLY_PAYMENTS = 24
DEFAULT_FIELDS = ("fico", "ltv", "dti", "num_borr", "occ", "purpose")
DEFAULT_INPUTS = (
    inputs.CREDIT_SCORE,
    inputs.LEVERAGE,
    inputs.DEBT_BURDEN,
    inputs.SOLE_BORROWER,
    inputs.INVESTOR,
    inputs.CASH_OUT,
)

SEVERITY_RANGE = (-0.5, 1.5)
ASSUMED_SEVERITY = 0.3
SEVERITY_FIELDS = ("fp_dt", "ltv", "mi", "opb", "rate")
SEVERITY_INPUTS_AT_ORIGINATION = (
    inputs.LEVERAGE,
    inputs.INSURANCE,
    inputs.LOAN_SIZE,
    "rate - 4",
)
SEVERITY_INPUTS = (
    *SEVERITY_INPUTS_AT_ORIGINATION,
    "ln(try_divide(latest_ltv, ltv))",
    "(loan_age - 36) / 36",
    "(months_behind - 12) / 12",
)

SCORE_RANGE = (301, 850)
TYPICAL_SCORE = 740.0
SCORE_INPUTS = (
    "tanh((rate - offered_rate) / 1.5)",
    inputs.LEVERAGE,
    inputs.DEBT_BURDEN,
    inputs.INSURANCE,
    inputs.INVESTOR,
    inputs.CASH_OUT,
    inputs.SHORT_TERM,
)


def default_examples(static: Records, monthly: Records) -> DataFrame:
    """Return each loan's terms and a ``label`` that is 1 if it defaulted within 24 payments."""
    loans_df = inputs.loans_with_holdout(static, "fp_dt", *DEFAULT_FIELDS)
    is_early_default = payment_age("fp_dt", "default_month") <= EARLY_PAYMENTS
    return (
        loans_df.where("fp_dt IS NOT NULL")
        .join(get_first_defaults(monthly), list(LOAN_KEY_COLUMNS))
        .select(
            *loans_df.columns, F.when(is_early_default, 1).otherwise(0).alias("label")
        )
    )


def default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model of default in the first two years, and score all loans.

    The model is a logistic regression on origination features, so it can be used to price new
    loans. Loans in the ``holdout`` are excluded from training and reserved for evaluation.
    """
    data = DataFolder(spark, data_dir)
    examples_df = materialize(
        default_examples(data.static, data.monthly), "default-examples"
    )
    model = fit_logistic(examples_df.where("NOT holdout"), "label", DEFAULT_INPUTS)
    model.save(spark, resolve_output_dir(spark, output_dir, "default-model"))
    return examples_df.select(
        "batch", "ln_id", "holdout", "label", model.chance().alias("score")
    )


def predict_default_probabilities(static: Records, model_dir: str) -> DataFrame:
    """Score new loans with the default model in ``model_dir``. No payment history is required."""
    score = (
        LinearModel.load(static.rows.sparkSession, model_dir).chance().alias("score")
    )
    return loan_terms(static, *DEFAULT_FIELDS).select("batch", "ln_id", score)


def severity_history_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that derive severity features from a loan's history."""
    return {
        "latest_ltv": F.max_by("e_ltv", F.when(F.col("e_ltv") > 0, F.col("month"))),
        "months_behind": F.count_if(F.col("dq") > 0),
    }


def severity_examples(static: Records, monthly: Records) -> DataFrame:
    """Return each liquidated loan's terms, history features and ``severity`` (loss / balance)."""
    loan_months_df = loan_months(
        monthly.of_loans_with("zb", *ZB_LIQUIDATED),
        "zb",
        "zb_upb",
        "fcl_loss",
        "dq",
        "e_ltv",
    )
    is_settled = is_liquidated() & (F.col("zb_upb") > 0) & F.col("fcl_loss").isNotNull()
    outcomes_df = loan_months_df.groupBy(*LOAN_KEY_COLUMNS).agg(
        F.max(F.when(is_settled, F.struct("month", "zb_upb", "fcl_loss"))).alias(
            "sale"
        ),
        *(
            agg_expr.alias(name)
            for name, agg_expr in severity_history_aggregates().items()
        ),
    )
    loans_df = inputs.loans_with_holdout(static, *SEVERITY_FIELDS)
    lower_bound, upper_bound = map(F.lit, SEVERITY_RANGE)
    loss_ratio = 0 - F.col("sale.fcl_loss") / F.col("sale.zb_upb")
    return loans_df.join(
        outcomes_df.where("sale IS NOT NULL"), list(LOAN_KEY_COLUMNS)
    ).select(
        *loans_df.columns,
        "latest_ltv",
        "months_behind",
        payment_age("fp_dt", "sale.month").alias("loan_age"),
        F.least(F.greatest(loss_ratio, lower_bound), upper_bound).alias("severity"),
    )


def severity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a loss severity model, and score the liquidated loans.

    Features come from the loan's terms and history. Sale amounts are excluded to avoid target
    leakage. Loans in the ``holdout`` are excluded from training.
    """
    data = DataFolder(spark, data_dir)
    loans_df = materialize(
        severity_examples(data.static, data.monthly), "severity-examples"
    )
    model = fit_linear(
        loans_df.where("NOT holdout"), "severity", SEVERITY_INPUTS, ASSUMED_SEVERITY
    )
    model.save(spark, resolve_output_dir(spark, output_dir, "severity-model"))
    predicted = model.estimate(*SEVERITY_RANGE).alias("predicted")
    return loans_df.select("batch", "ln_id", "holdout", "severity", predicted)


def impute_credit_scores(static: Records) -> DataFrame:
    """Predict each loan's credit score from its other terms, and impute the invalid scores.

    Lenders price the score into the rate, so the spread over the same month's offered rate is the
    strongest predictor.
    """
    fields = ("fico", "fp_dt", "rate", "ltv", "dti", "mi", "occ", "purpose", "term")
    loans_df = inputs.loans_with_holdout(static, *fields)
    training_filter = "NOT holdout AND fico IS NOT NULL"
    rates_df = inputs.offered_rates(loans_df.where(training_filter))
    with_rates_df = inputs.with_offered_rate(
        loans_df, "fp_dt", rates_df, static.layout.as_of
    )
    examples_df = materialize(with_rates_df, "score-examples")
    model = fit_linear(
        examples_df.where(training_filter), "fico", SCORE_INPUTS, TYPICAL_SCORE
    )
    predicted = model.estimate(*SCORE_RANGE)
    return examples_df.select(
        "batch",
        "ln_id",
        "holdout",
        "fico",
        predicted.alias("predicted_fico"),
        F.coalesce("fico", predicted).alias("filled_fico"),
    )


def failed_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a credit score for every loan, imputing those that failed validation.

    This lets downstream analyses retain those loans. Valid scores are never overwritten, and the
    ``holdout`` predictions indicate the accuracy of the imputed values.
    """
    return impute_credit_scores(DataFolder(spark, data_dir).static)
