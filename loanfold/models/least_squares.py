"""Grouped least-squares regressions for market rates and a repeat-valuation house price index.

Spark aggregates each group to its sufficient statistics, whose size is independent of the number
of loans, and passes only those to the solver. The solvers are closures, which Spark serializes by
value, so this package does not need to be installed on executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.months import vintage
from loanfold.operators.panel import loan_terms
from loanfold.operators.records import Records
from loanfold.operators.refinancing import with_prior_loan
from loanfold.sources.data_folder import DataFolder

# Integer features, so that their sums of products are exact.
PRICING_INPUTS = ("fico - 740L", "ltv - 75L", "int(occ = 'I')", "int(term <= 180)")

INDEX_PENALTY = 0.01


def with_fitted_values(
    df: DataFrame, group_col: str, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Add ``fitted``, the per-group least-squares fit of ``label_col`` on integer features.

    Features are centred in exact arithmetic, so constant and collinear features are detected and
    the pseudo-inverse yields the unique fitted values. The coefficients are broadcast, so
    ``group_col`` must have low cardinality.
    """
    terms = ["1L", *(f"bigint({sql})" for sql in features)]
    gram_sql = ", ".join(f"sum(({a} * {b})::decimal(28))" for a in terms for b in terms)
    moments_sql = ", ".join(f"sum({term} * double({label_col}))" for term in terms)

    def solve(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
        exact_gram = np.array([int(value) for value in gram], dtype=object).reshape(
            len(terms), -1
        )
        n, sums = exact_gram[0, 0], exact_gram[0, 1:]
        scatter = (n * exact_gram[1:, 1:] - np.outer(sums, sums)).astype(float) / n
        means = sums.astype(float) / n
        scale = np.sqrt(np.where(np.diag(scatter) > 0, np.diag(scatter), np.inf))
        inverse = np.linalg.pinv(
            scatter / np.outer(scale, scale), rcond=1e-13, hermitian=True
        )
        slopes = inverse @ ((moments[1:] - means * moments[0]) / scale) / scale
        return np.append(moments[0] / n - means @ slopes, slopes)

    @F.pandas_udf("array<double>")
    def solve_udf(grams: pd.Series, moments: pd.Series) -> pd.Series:
        return pd.Series(map(solve, grams, moments), dtype=object)

    coefficients = solve_udf(
        F.expr(f"array({gram_sql})"), F.expr(f"array({moments_sql})")
    )
    coefficients_df = df.groupBy(group_col).agg(coefficients.alias("coefficients"))
    fitted_sql = " + ".join(
        f"coefficients[{i}] * {term}" for i, term in enumerate(terms)
    )
    return df.join(F.broadcast(coefficients_df), group_col).selectExpr(
        *df.columns, f"{fitted_sql} AS fitted"
    )


def estimate_market_rates(static: Records) -> DataFrame:
    """Return actual and fitted loan rates, regressed per vintage on FICO, LTV, occupancy and term."""
    loans_df = loan_terms(
        static, "fp_dt", "rate", "fico", "ltv", "term", "occ"
    ).dropna()
    with_vintage_df = loans_df.withColumn("vintage", vintage("fp_dt"))
    return with_fitted_values(
        with_vintage_df, "vintage", "rate", PRICING_INPUTS
    ).selectExpr("batch", "ln_id", "vintage", "rate", "fitted AS fitted_rate")


def rate_spread_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's rate and the estimated market rate for its risk profile and vintage.

    The difference is the borrower's spread to the market, which indicates unobserved risk or
    mispricing.
    """
    return estimate_market_rates(DataFolder(spark, data_dir).static)


def fit_house_price_index(static: Records) -> DataFrame:
    """Fit a yearly index per state to home value changes between origination and refinancing.

    A small ridge penalty on the log index keeps the solution unique when the loan pairs do not
    connect all years.
    """
    loans_df = loan_terms(
        static, "pre_harp_ln_id", "state", "fp_dt", "opb", "ltv"
    ).withColumns(
        {"year": F.year("fp_dt"), "log_value": F.expr("ln(try_divide(opb, ltv / 100))")}
    )
    pair_stats_df = (
        with_prior_loan(loans_df.drop("fp_dt", "opb", "ltv"))
        .withColumn("growth", F.expr("log_value - prior.log_value"))
        .where("state = prior.state AND year > prior.year AND growth IS NOT NULL")
        .groupBy("state", "year", F.col("prior.year").alias("prior_year"))
        .agg(F.count("*").alias("pairs"), F.sum("growth").alias("growth"))
    )

    def fit_state_index(state_pdf: pd.DataFrame) -> pd.DataFrame:
        years = np.union1d(state_pdf["year"], state_pdf["prior_year"])
        end_mask, start_mask = (
            state_pdf[[name]].to_numpy() == years for name in ("year", "prior_year")
        )
        design = end_mask.astype(int) - start_mask
        pair_counts = state_pdf["pairs"].to_numpy()
        normal_matrix = design.T * pair_counts @ design + INDEX_PENALTY * np.eye(
            len(years)
        )
        log_index = np.linalg.solve(
            normal_matrix, design.T @ state_pdf["growth"].to_numpy()
        )
        return pd.DataFrame(
            {
                "state": state_pdf["state"].iloc[0],
                "fp_year": years,
                "pairs": pair_counts @ np.abs(design),
                "price_index": 100 * np.exp(log_index - log_index[0]),
            }
        )

    schema = "state string, fp_year int, pairs bigint, price_index double"
    return pair_stats_df.groupBy("state").applyInPandas(fit_state_index, schema)


def repeat_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a repeat-valuation house price index by state and year.

    A refinancing revalues the same property, which controls for differences between homes. Each
    state's index is 100 in its first year.
    """
    return fit_house_price_index(DataFolder(spark, data_dir).static)
