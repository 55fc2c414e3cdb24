"""Batch scoring of unseen loans with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanfold.functions.loans import LOAN_KEY_COLUMNS, is_open
from loanfold.models import credit, prepayment
from loanfold.models.linear import LinearModel
from loanfold.operators.loan_table import LoanBook
from loanfold.operators.panel import loan_history_window, loan_months, loan_terms
from loanfold.session import resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.release_store import ReleaseStore
from loanfold.sources.table import Table

# Maps each model's subdirectory to its training job.
MODEL_JOBS = {
    "default": credit.default_model,
    "prepayment": prepayment.prepayment_model,
    "severity": credit.severity_model,
}


def score_open_months(book: LoanBook, models_dir: str) -> DataFrame:
    """Score every open loan-month, including the latest, with the three saved models.

    Features use the loan's terms and its history up to that month. Nothing is fitted on ``book``,
    not even the offered rates, so a loan gets the same scores in any release that contains it.
    """
    spark = book.monthly.rows.sparkSession
    default_model, prepayment_model, severity_model = (
        LinearModel.load(spark, f"{models_dir}/{name}") for name in MODEL_JOBS
    )
    loan_months_df = loan_months(
        book.monthly, "upb", "zb", "cur_rate", "dq", "e_ltv"
    ).withColumns(
        {
            name: agg_expr.over(loan_history_window())
            for name, agg_expr in credit.severity_history_aggregates().items()
        }
    )
    fields = (
        *credit.DEFAULT_FIELDS,
        *credit.SEVERITY_FIELDS,
        *prepayment.PREPAYMENT_FIELDS,
    )
    open_months_df = loan_months_df.where(is_open()).join(
        loan_terms(book.static, *fields), list(LOAN_KEY_COLUMNS)
    )
    rates_df = prepayment.load_offered_rates(spark, f"{models_dir}/prepayment").read()
    return prepayment.with_incentive(
        open_months_df, rates_df, book.monthly.layout.as_of
    ).select(
        *("batch", "ln_id", "month", "upb"),
        default_model.chance().alias("default_score"),
        prepayment_model.chance().alias("prepay_score"),
        severity_model.estimate(*credit.SEVERITY_RANGE).alias("predicted_severity"),
    )


def release_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save default, prepayment and severity scores for the next release's open loans.

    Models missing from the output directory are first trained on the raw tables, excluding the
    release. Existing models are reused so that scores stay comparable across releases. Malformed
    lines are quarantined.
    """
    data = DataFolder(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "release-scoring")
    for name, training_job in MODEL_JOBS.items():
        if not LinearModel.is_saved(spark, model_dir := f"{base_dir}/models/{name}"):
            training_job(spark, data_dir, model_dir)
    release_store = ReleaseStore.new(spark, f"{base_dir}/releases", data.layouts)
    release_store.add(data.table("release_lines"))
    scores_table = Table(spark, f"{base_dir}/scores")
    scores_table.write(
        score_open_months(release_store.book(), f"{base_dir}/models"), "reset"
    )
    return scores_table.read()
