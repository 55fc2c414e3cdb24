"""Link refinance loans to their prior loans across quarters and datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import LOAN_KEY_COLUMNS, loan_key, trim_text
from loanfold.functions.months import month_number
from loanfold.operators.panel import loan_terms
from loanfold.operators.records import Records
from loanfold.operators.refinancing import resolve_root_loans, with_prior_loan
from loanfold.sources.data_folder import DataFolder

COMPARED_TERMS = ("rate", "ltv", "opb")


def compare_with_prior(static: Records) -> DataFrame:
    """Return each refinance loan's terms and its prior loan's terms, which are null if unknown."""
    links_df = with_prior_loan(
        loan_terms(static, "pre_harp_ln_id", "fp_dt", *COMPARED_TERMS)
    )
    comparison_cols = [
        column
        for name in COMPARED_TERMS
        for column in (F.col(name), F.col(f"prior.{name}").alias(f"prior_{name}"))
    ]
    return links_df.select(
        "batch",
        "ln_id",
        F.col("pre_harp_ln_id").alias("prior_ln_id"),
        F.col("prior.batch").alias("prior_batch"),
        *comparison_cols,
        (month_number("fp_dt") - month_number("prior.fp_dt")).alias("months_between"),
    )


def refinance_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each relief refinance loan with the loan it paid off.

    The result shows the borrower's rate reduction and change in LTV. The prior loan may be in
    any batch, and its columns are null if there is no match.
    """
    return compare_with_prior(DataFolder(spark, data_dir).static)


def trace_chains(static_df: DataFrame) -> DataFrame:
    """Resolve the root of each loan's refinance chain, traversing only loans with a prior loan."""
    loans_df = (
        static_df.select(*loan_key(), trim_text("pre_harp_ln_id"))
        .groupBy(*LOAN_KEY_COLUMNS)
        .agg(F.max("pre_harp_ln_id").alias("pre_harp_ln_id"))
    )
    links_df = (
        with_prior_loan(loans_df)
        .where("prior IS NOT NULL")
        .selectExpr(
            *LOAN_KEY_COLUMNS, "prior.batch AS root_batch", "prior.ln_id AS root_ln_id"
        )
    )
    return loans_df.join(
        resolve_root_loans(links_df), list(LOAN_KEY_COLUMNS), "left"
    ).selectExpr(
        "batch",
        "ln_id",
        "if(looped IS NULL, batch, root_batch) AS root_batch",
        "if(looped IS NULL, ln_id, root_ln_id) AS root_ln_id",
        "if(looped IS NULL, 0, depth) AS depth",
        "looped IS TRUE AS looped",
    )


def refinance_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loan's root loan and its depth in the refinance chain.

    This allows a property to be tracked across all its loans. Cycles are source data errors and
    are flagged as ``looped``.
    """
    return trace_chains(DataFolder(spark, data_dir).table("static_raw"))
