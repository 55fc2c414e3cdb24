"""Roll rates: month-to-month transitions between delinquency stages and terminal statuses."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import (
    TERMINAL_STATUSES,
    LOAN_KEY_COLUMNS,
    DELINQUENCY_STAGES,
    STATUS_FIELDS,
    STATUSES,
    status,
    status_index,
)
from loanfold.functions.measures import report_total, total
from loanfold.operators.panel import get_month_transitions, next_value
from loanfold.operators.records import Records
from loanfold.sources.data_folder import DataFolder


def compute_roll_rates(monthly: Records) -> DataFrame:
    """Aggregate month-to-month transitions from non-terminal statuses by reporting year."""
    transitions = get_month_transitions(monthly, ["upb", *STATUS_FIELDS], STATUS_FIELDS)
    transition_totals = (
        transitions.where(
            F.col("next_month").isNotNull() & ~status().isin(*TERMINAL_STATUSES)
        )
        .groupBy(
            F.year("month").alias("report_year"),
            status().alias("from_status"),
            status(next_value).alias("to_status"),
        )
        .agg(F.count("*").alias("moves"), total("upb").alias("upb_total"))
    )
    from_status_total = report_total("moves", "report_year", "from_status")
    return transition_totals.withColumn("share", F.col("moves") / from_status_total)


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one-month roll rates from each delinquency stage, by year.

    Rising rates from one stage of delinquency to the next are the earliest sign of future losses.
    """
    return compute_roll_rates(DataFolder(spark, data_dir).monthly)


def project_statuses(monthly: Records, months_ahead: int = 60) -> DataFrame:
    """Project the expected number of currently open loans in each status by month.

    Uses the observed transition probabilities. Terminal statuses and stages with no observed
    transitions are absorbing states. Spark aggregates all histories to a few dozen counts, and only
    those are collected to the driver for matrix multiplication.
    """
    loan_counts = np.zeros(len(STATUSES))
    transition_counts = np.zeros((len(STATUSES), len(STATUSES)))
    for origin, target, count in _count_transitions(monthly).collect():
        if target is None:
            loan_counts[origin] = count
        else:
            transition_counts[origin, target] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        {"step": step, "status": name, "expected_loans": expected}
        for step in range(months_ahead + 1)
        for name, expected in zip(
            STATUSES, loan_counts @ np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    schema = "step int, status string, expected_loans double"
    return monthly.rows.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)


def _count_transitions(monthly: Records) -> DataFrame:
    """Count stage-to-status transitions; null-target rows hold each stage's current loan count."""
    transitions = get_month_transitions(monthly, STATUS_FIELDS, STATUS_FIELDS).select(
        *LOAN_KEY_COLUMNS,
        "month",
        status_index().alias("origin"),
        status_index(next_value).alias("target"),
    )
    # Transitions are aggregated directly across loans. Only rows with no target are grouped by
    # loan key, since they may be the loan's latest month.
    has_no_target = F.col("target").isNull()
    conditional_loan_keys = [
        F.when(has_no_target, F.col(key)) for key in LOAN_KEY_COLUMNS
    ]
    return (
        transitions.where("origin IS NOT NULL")
        .groupBy(
            *conditional_loan_keys, F.when(~has_no_target, F.col("origin")), "target"
        )
        .agg(F.max_by("origin", "month").alias("origin"), F.count("*").alias("moves"))
        .groupBy("origin", "target")
        .agg(F.sum(F.when(has_no_target, 1).otherwise(F.col("moves"))).alias("count"))
        .where(F.col("origin") < len(DELINQUENCY_STAGES))
    )


def roll_rate_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the status distribution of currently open loans over the next 60 months.

    The observed roll rates are applied as a Markov chain. This is a quick baseline for the
    loan-level forecast and assumes that historical roll rates continue to hold.
    """
    return project_statuses(DataFolder(spark, data_dir).monthly)
