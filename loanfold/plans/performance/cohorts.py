"""Cohort curves by loan age: cumulative defaults and survival with competing risks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.functions.loans import (
    LOAN_KEY_COLUMNS,
    ZB_PREPAID,
    is_terminated,
    is_liquidated,
)
from loanfold.functions.measures import report_total, total
from loanfold.functions.months import payment_age, vintage
from loanfold.operators.panel import get_event_months, get_first_defaults, loan_terms
from loanfold.operators.records import Records
from loanfold.sources.data_folder import DataFolder


def compute_default_curves(static: Records, monthly: Records) -> DataFrame:
    """Compute cumulative defaults for each vintage at every loan age it has reached."""
    # Group loans by age at default. Loans that never default are grouped under age 1 with the
    # earliest defaults, since they only contribute to the vintage totals.
    has_defaulted = F.col("default_month").isNotNull()
    default_age = F.greatest(payment_age("fp_dt", "default_month"), F.lit(1))
    defaults_by_age = (
        loan_terms(static, "fp_dt", "opb")
        .where("fp_dt IS NOT NULL")
        .join(get_first_defaults(monthly), list(LOAN_KEY_COLUMNS))
        .groupBy(vintage("fp_dt").alias("vintage"), default_age.alias("age"))
        .agg(
            F.count("*").alias("loans"),
            total("opb").alias("opb"),
            F.count_if(has_defaulted).alias("defaults"),
            total("opb", has_defaulted).alias("default_opb"),
            F.max(payment_age("fp_dt", "last_month")).alias("last_age"),
        )
    )
    age_entry = F.struct("age", F.struct("defaults", "default_opb"))
    vintages = defaults_by_age.groupBy("vintage").agg(
        F.sum("loans").alias("loans"),
        F.sum("opb").alias("opb"),
        F.max("last_age").alias("last_age"),
        F.map_from_entries(F.collect_list(age_entry)).alias("steps"),
    )
    vintage_ages = (
        vintages.where("last_age >= 1")
        .selectExpr("*", "explode(sequence(1, last_age)) AS loan_age")
        .selectExpr("vintage", "loan_age", "loans", "opb", "steps[loan_age] AS step")
    )

    def cumulative_sum(column: str) -> Column:
        age_window = Window.partitionBy("vintage").orderBy("loan_age")
        return F.coalesce(F.sum(column).over(age_window), F.lit(0))

    return vintage_ages.select(
        "vintage",
        "loan_age",
        "loans",
        cumulative_sum("step.defaults").alias("cum_defaults"),
        (cumulative_sum("step.defaults") / F.col("loans")).alias("cum_default_rate"),
        F.try_divide(cumulative_sum("step.default_opb"), "opb").alias("cum_opb_rate"),
    )


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vintage's cumulative default rate at every age, by count and original balance.

    Aligning on loan age makes recent and seasoned vintages comparable.
    """
    data = DataFolder(spark, data_dir)
    return compute_default_curves(data.static, data.monthly)


def compute_survival_curves(static: Records, monthly: Records) -> DataFrame:
    """Compute Kaplan-Meier survival and cumulative prepayment and liquidation incidence by age.

    Loans that are still open or terminated for another reason are right-censored at their last age.
    """
    loan_endpoints = (
        get_event_months(monthly, is_terminated(), "zb")
        .groupBy(*LOAN_KEY_COLUMNS)
        .agg(
            F.min(F.when(is_terminated(), F.struct("month", "zb"))).alias("exit"),
            F.max("month").alias("last_month"),
        )
    )
    loan_age = payment_age("fp_dt", F.coalesce("exit.month", "last_month"))
    exits_by_age = (
        loan_terms(static, "fp_dt")
        .join(loan_endpoints, list(LOAN_KEY_COLUMNS))
        .select(F.year("fp_dt").alias("fp_year"), loan_age.alias("loan_age"), "exit.zb")
        .where("loan_age >= 1")
        .groupBy("fp_year", "loan_age")
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(F.col("zb") == ZB_PREPAID).alias("prepaid"),
            F.count_if(is_liquidated()).alias("liquidated"),
        )
    )
    age_window = Window.partitionBy("fp_year").orderBy("loan_age")
    preceding_window = age_window.rowsBetween(Window.unboundedPreceding, -1)
    at_risk = (
        report_total("leaving", "fp_year")
        - F.sum("leaving").over(age_window)
        + F.col("leaving")
    )
    conditional_survival = F.expr("1 - (prepaid + liquidated) / at_risk")

    def cumulative_incidence(event_column: str) -> Column:
        return F.sum(F.col("reached") * F.col(event_column) / F.col("at_risk")).over(
            age_window
        )

    return (
        exits_by_age.withColumn("at_risk", at_risk)
        .withColumn(
            "reached",
            F.coalesce(
                F.product(conditional_survival).over(preceding_window), F.lit(1.0)
            ),
        )
        .select(
            "fp_year",
            "loan_age",
            "at_risk",
            "prepaid",
            "liquidated",
            (F.col("reached") * conditional_survival).alias("survival"),
            cumulative_incidence("prepaid").alias("cum_prepaid"),
            cumulative_incidence("liquidated").alias("cum_liquidated"),
        )
    )


def termination_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build life tables of survival, prepayment and liquidation by first-payment year.

    Raw proportions would understate both termination rates, because many loans are right-censored.
    """
    data = DataFolder(spark, data_dir)
    return compute_survival_curves(data.static, data.monthly)
