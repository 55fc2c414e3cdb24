"""Lender reports: name standardization, servicer performance and seller defects."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.functions.loans import ZB_REPURCHASED, missing_to_null
from loanfold.functions.measures import share, total
from loanfold.functions.months import MISSING_DATE
from loanfold.operators.fold import any_entry, ever_defaulted
from loanfold.operators.joins import skew_aware_join
from loanfold.operators.loan_table import LoanSource
from loanfold.sources.data_folder import DataFolder


def build_canonical_name_lookup(static_df: DataFrame) -> DataFrame:
    """Map each name to its most frequent variant, ignoring case, spacing, commas and periods."""
    name_counts = (
        static_df.selectExpr("explode(array(trim(seller), trim(servicer))) AS name")
        .where("name != ''")
        .groupBy("name")
        .agg(F.count("*").alias("uses"))
    )
    normalized = F.translate("name", ascii_uppercase + ",.", ascii_lowercase)
    keyed_df = name_counts.withColumn(
        "name_key", F.trim(F.regexp_replace(normalized, " +", " "))
    )
    most_frequent = F.min_by("name", F.struct(-F.col("uses"), "name"))
    canonical_df = keyed_df.groupBy("name_key").agg(most_frequent.alias("canonical"))
    lookup_df = skew_aware_join(keyed_df, canonical_df, ["name_key"])
    return lookup_df.select("name", "name_key", "canonical", "uses")


def lender_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from each lender name variant to its most frequent spelling.

    Names are free text, so without this lookup, reports by seller or servicer split one lender
    across several groups.
    """
    return build_canonical_name_lookup(DataFolder(spark, data_dir).table("static_raw"))


def score_servicers(loans: LoanSource) -> DataFrame:
    """Compare each servicer's defaults with peer loans of the same year, FICO band and LTV band."""
    peer_group = {
        "fp_year": F.year("fp_dt"),
        "fico_band": F.floor(F.col("fico") / 20),
        "ltv_band": F.floor(F.col("ltv") / 10),
    }
    servicer_counts = (
        loans.select("servicer", "fp_dt", "fico", "ltv", defaulted=ever_defaulted())
        .withColumns(peer_group)
        .groupBy("servicer", *peer_group)
        .agg(F.count("*").alias("loans"), F.count_if("defaulted").alias("defaults"))
    )
    peer_rates = servicer_counts.groupBy(*peer_group).agg(
        F.expr("sum(defaults) / sum(loans) AS peer_rate")
    )
    expected_defaults = F.sum(F.col("loans") * F.col("peer_rate"))
    return (
        skew_aware_join(servicer_counts, peer_rates, list(peer_group))
        .groupBy("servicer")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("defaults").alias("defaults"),
            expected_defaults.alias("expected"),
            F.try_divide(F.sum("defaults"), expected_defaults).alias("ratio"),
        )
    )


def servicer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each servicer's ratio of actual to expected defaults.

    An unadjusted default rate penalizes servicers of older or riskier loans. A ``ratio`` above 1
    means worse performance than peer loans of the same first payment year, FICO band and LTV band.
    """
    return score_servicers(DataFolder(spark, data_dir).book)


def rank_sellers_by_defects(loans: LoanSource, top_n: int = 10) -> DataFrame:
    """Return each year's top sellers by number of loans with a defect settlement or repurchase."""
    is_repurchased = any_entry(lambda field: field("zb") == ZB_REPURCHASED, "zb")
    is_defective = (F.col("defect_dt") > MISSING_DATE) | F.col("bought_back")
    seller_stats = (
        loans.select("fp_dt", "seller", "opb", "defect_dt", bought_back=is_repurchased)
        .groupBy(F.year("fp_dt").alias("fp_year"), "seller")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_defective).alias("defects"),
            share(is_defective).alias("defect_rate"),
            total(missing_to_null("opb"), is_defective).alias("defect_opb"),
        )
        .where("defects > 0")
    )
    rank_window = Window.partitionBy("fp_year").orderBy(F.desc("defects"), "seller")
    rank = F.row_number().over(rank_window).alias("place")
    return seller_stats.select("fp_year", rank, *seller_stats.columns[1:]).where(
        F.col("place") <= top_n
    )


def seller_defect_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten sellers with the most defective loans in each first payment year.

    A loan is defective if it has a defect settlement or the seller had to repurchase it.
    """
    return rank_sellers_by_defects(DataFolder(spark, data_dir).book)
