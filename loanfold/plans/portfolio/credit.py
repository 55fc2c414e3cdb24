"""Credit reports: default rates by credit score and LTV, and losses by disposition type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import is_liquidated, missing_to_null
from loanfold.functions.measures import ROLLUP_LABEL, share, total
from loanfold.functions.months import MISSING_DATE
from loanfold.operators.fold import ever_defaulted, last_entry
from loanfold.operators.loan_table import LoanSource
from loanfold.sources.data_folder import DataFolder

PROCEEDS = ("fcl_pro_net", "fcl_pro_mi", "fcl_pro_mw")


def build_default_grid(loans: LoanSource) -> DataFrame:
    """Compute default rates by credit score and LTV band, with subtotals for both dimensions."""

    def format_band(band: Column) -> Column:
        return F.coalesce(band.cast("string"), F.lit("unknown"))

    banded_loans = loans.select(
        "fico", "ltv", "opb", defaulted=ever_defaulted()
    ).withColumns(
        {
            "fico_band": format_band(F.floor(missing_to_null("fico") / 20) * 20),
            "ltv_band": format_band(F.ceil(missing_to_null("ltv") / 10) * 10),
        }
    )
    grid = banded_loans.cube("fico_band", "ltv_band").agg(
        F.count("*").alias("loans"),
        F.count_if("defaulted").alias("defaults"),
        share(F.col("defaulted")).alias("default_rate"),
        total(missing_to_null("opb")).alias("opb_total"),
    )
    return grid.fillna(ROLLUP_LABEL)


def fico_ltv_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default rate in each cell of the FICO/LTV grid, with totals.

    Lenders use this grid to set pricing and limits, so it shows whether those match the risk.
    """
    return build_default_grid(DataFolder(spark, data_dir).book)


def summarize_losses_by_disposition(loans: LoanSource) -> DataFrame:
    """Aggregate liquidated balance, proceeds, expenses and loss by year and zero-balance code.

    Stored signs are preserved, so expenses and losses are negative.
    """
    loans_df = loans.select(
        "fcl_month", "zb_upb", "fcl_loss", "fcl_exp", *PROCEEDS, latest=last_entry("zb")
    )
    liquidated_loans = loans_df.where(
        (F.col("fcl_month") > MISSING_DATE)
        & (F.col("zb_upb") > 0)
        & missing_to_null("fcl_loss").isNotNull()
        & is_liquidated(F.col("latest").getField)
    )
    return liquidated_loans.groupBy(
        F.year("fcl_month").alias("fcl_year"), "latest.zb"
    ).agg(
        F.count("*").alias("loans"),
        total("zb_upb").alias("balance"),
        sum(total(missing_to_null(name)) for name in PROCEEDS).alias("proceeds"),
        total(missing_to_null("fcl_exp")).alias("expenses"),
        total("fcl_loss").alias("loss"),
        (0 - total("fcl_loss") / total("zb_upb")).alias("severity"),
    )


def loss_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report liquidation proceeds, expenses and losses by year and disposition type.

    ``severity`` is the loss per unit of balance, which is used to price default risk.
    """
    return summarize_losses_by_disposition(DataFolder(spark, data_dir).book)
