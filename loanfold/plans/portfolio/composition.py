"""Portfolio composition by bucket and vintage, and credit score drift across vintages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import NUM_BUCKETS, is_serious, missing_to_null
from loanfold.functions.measures import report_total, share, total, weighted_mean
from loanfold.operators.fold import any_entry
from loanfold.operators.loan_table import LoanSource
from loanfold.sources.data_folder import DataFolder

# Boundaries between credit score bands. Missing scores get a separate band.
SCORE_BAND_EDGES = (620, 660, 700, 740, 780)


def compare_buckets(loans: LoanSource) -> DataFrame:
    """Summarize size, credit quality and serious delinquency per bucket, including empty buckets."""
    loans_df = loans.select(
        "bucket", "fico", "opb", serious=any_entry(is_serious, "dq", "reo")
    )
    bucket_stats = loans_df.groupBy("bucket").agg(
        F.count("*").alias("loans"),
        F.avg(missing_to_null("fico")).alias("mean_fico"),
        F.avg(missing_to_null("opb")).alias("mean_opb"),
        share(F.col("serious")).alias("serious_share"),
    )
    all_buckets = loans_df.sparkSession.range(0, NUM_BUCKETS, 1, 1).selectExpr(
        "int(id) AS bucket"
    )
    loan_share = F.try_divide("loans", report_total("loans")).alias("loan_share")
    return (
        all_buckets.join(bucket_stats, "bucket", "left")
        .fillna(0, ["loans"])
        .select("bucket", "loans", loan_share, "mean_fico", "mean_opb", "serious_share")
    )


def bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 20 buckets by size, credit quality and serious delinquency.

    Buckets are derived from the bits of the loan ID rather than a true hash, so check for skew
    before using one as a sample.
    """
    return compare_buckets(DataFolder(spark, data_dir).book)


def profile_vintages(loans: LoanSource) -> DataFrame:
    """Summarize volume, balance-weighted credit quality and loan mix per vintage and dataset."""
    weighted_columns = ("fico", "ltv", "dti", "rate")
    loans_df = loans.select(
        "vintage", "standard", "opb", "prop_val", "purpose", "occ", *weighted_columns
    )
    return loans_df.groupBy("vintage", "standard").agg(
        F.count("*").alias("loans"),
        total(missing_to_null("opb")).alias("opb_total"),
        *(
            weighted_mean(missing_to_null(name), missing_to_null("opb")).alias(
                f"wa_{name}"
            )
            for name in weighted_columns
        ),
        F.avg(missing_to_null("prop_val")).alias("mean_prop_val"),
        share(F.col("purpose") == "P").alias("purchase_share"),
        share(F.col("occ") == "I").alias("investor_share"),
    )


def vintage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report origination volume and loan terms for each vintage and dataset.

    FICO, LTV, DTI and rate are weighted by original balance, as is standard for loan pools.
    """
    return profile_vintages(DataFolder(spark, data_dir).book)


def compute_score_stability(loans: LoanSource) -> DataFrame:
    """Compute each vintage's credit score population stability index against the whole portfolio.

    Additive smoothing of 0.5 per band prevents an empty band from making the index infinite.
    """
    bands = range(len(SCORE_BAND_EDGES) + 2)
    edges_reached = sum(
        (missing_to_null("fico") >= edge).cast("int") for edge in SCORE_BAND_EDGES
    )
    band = F.coalesce(edges_reached + 1, F.lit(0))
    vintages = (
        loans.select("vintage", "fico")
        .groupBy("vintage")
        .agg(
            F.count("*").alias("loans"),
            *(F.count_if(band == i).alias(f"n{i}") for i in bands),
        )
    )

    def compute_psi_term(count_column: str) -> Column:
        vintage_share = (F.col(count_column) + 0.5) / (F.col("loans") + len(bands) / 2)
        portfolio_share = (report_total(count_column) + 0.5) / (
            report_total("loans") + len(bands) / 2
        )
        return (vintage_share - portfolio_share) * F.log(
            vintage_share / portfolio_share
        )

    return vintages.select(
        "vintage", "loans", sum(compute_psi_term(f"n{i}") for i in bands).alias("psi")
    )


def vintage_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the population stability index (PSI) of credit scores by vintage.

    A high PSI indicates that a model fitted on the whole portfolio may not suit that vintage.
    """
    return compute_score_stability(DataFolder(spark, data_dir).book)
