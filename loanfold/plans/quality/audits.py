"""Cross-field and cross-row audits: missing months, inconsistent values and spurious events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions import cells
from loanfold.functions.loans import LOAN_KEY_COLUMNS, is_terminated
from loanfold.functions.months import month_number, month_start, payment_age
from loanfold.operators.fold import is_foreclosure, is_modification
from loanfold.operators.panel import (
    loan_history_window,
    loan_months,
    loan_terms,
    previous_value,
)
from loanfold.operators.records import Records
from loanfold.sources.data_folder import DataFolder

# Amounts within this tolerance are treated as equal.
ROUNDING_TOLERANCE = 1

EVENT_PREDICATES = {"foreclosure": is_foreclosure, "modification": is_modification}
EVENT_AMOUNTS = (
    "fcl_loss fcl_exp fcl_pro_net fcl_pro_mi fcl_pro_mw mod_t_loss mod_c_loss".split()
)


def find_missing_months(monthly: Records) -> DataFrame:
    """Return one row per gap in a loan's history. The calendar bounds the collected set's size."""
    loans_with_gaps = (
        monthly.checked(*LOAN_KEY_COLUMNS, "month")
        .select(*LOAN_KEY_COLUMNS, month_number("month").alias("month_no"))
        .groupBy(*LOAN_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("month_no")).alias("months"))
        .where("array_max(months) - array_min(months) >= size(months)")
    )
    month_pairs = (
        "inline(arrays_zip(months, slice(months, 2, size(months)))) AS (before, after)"
    )
    return (
        loans_with_gaps.selectExpr(*LOAN_KEY_COLUMNS, month_pairs)
        .where("after > before + 1")
        .select(
            "batch",
            "ln_id",
            month_start(F.col("before") + 1).alias("gap_start"),
            month_start(F.col("after") - 1).alias("gap_end"),
            F.expr("after - before - 1").alias("months_missing"),
        )
    )


def history_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of missing months between each loan's consecutive records.

    Month-over-month metrics such as roll rates cannot be computed across a gap.
    """
    return find_missing_months(DataFolder(spark, data_dir).monthly)


def find_inconsistencies(static: Records, monthly: Records) -> DataFrame:
    """Find loans whose individually valid values conflict. Checks with a null input are skipped."""
    terms_df = loan_terms(static, "cltv", "ltv", "fp_dt", "mat_dt", "term").select(
        *LOAN_KEY_COLUMNS,
        "fp_dt",
        (F.col("cltv") < F.col("ltv")).eqNullSafe(True).alias("cltv_below_ltv"),
        (payment_age("fp_dt", "mat_dt") != F.col("term"))
        .eqNullSafe(True)
        .alias("bad_maturity"),
    )
    history_df = loan_months(
        monthly, "upb", "age", "defrl", "int_upb", "mod", "zb"
    ).withColumns(
        {
            "previous_upb": previous_value("upb"),
            "end_month": F.min(F.when(is_terminated(), F.col("month"))).over(
                loan_history_window()
            ),
        }
    )
    upb = F.col("upb").cast("double")
    component_sum = F.col("defrl").cast("double") + F.col("int_upb")
    checks = {
        "bad_age": F.col("age") != payment_age("fp_dt", "month"),
        "bad_split": F.abs(upb - component_sum) > ROUNDING_TOLERANCE,
        "balance_rises": (upb - F.col("previous_upb") > ROUNDING_TOLERANCE)
        & (F.col("mod") == "N"),
        "after_end": F.col("month") > F.col("end_month"),
    }
    return (
        history_df.join(terms_df, list(LOAN_KEY_COLUMNS))
        .groupBy("batch", "ln_id", "cltv_below_ltv", "bad_maturity")
        .agg(
            *(
                F.count_if(is_violated).alias(name)
                for name, is_violated in checks.items()
            )
        )
        .where(
            F.col("cltv_below_ltv") | F.col("bad_maturity") | (F.greatest(*checks) > 0)
        )
    )


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check each loan's fields against each other and against its history.

    Validation checks cells in isolation. This audit finds CLTV below LTV, term and maturity
    mismatches, incorrect loan ages, balances that increase or differ from the sum of their
    components, and records after termination.
    """
    data = DataFolder(spark, data_dir)
    return find_inconsistencies(data.static, data.monthly)


def find_spurious_events(monthly: Records) -> DataFrame:
    """Count events caused only by storing invalid amounts as -1 instead of 0, per loan and kind."""

    def stored_value_sql(name: str) -> str:
        return cells.coalesce_missing(monthly.layout.by_name[name], name)

    def zero_filled_sql(name: str) -> str:
        return (
            f"coalesce({name}, 0f)" if name in EVENT_AMOUNTS else stored_value_sql(name)
        )

    stack_args = ", ".join(
        f"'{kind}', {predicate(stored_value_sql)}, {predicate(zero_filled_sql)}"
        for kind, predicate in EVENT_PREDICATES.items()
    )
    flags_df = monthly.accepted(
        *LOAN_KEY_COLUMNS, "month", "step_mod", *EVENT_AMOUNTS
    ).selectExpr(
        *LOAN_KEY_COLUMNS,
        f"{stored_value_sql('month')} AS month",
        f"stack({len(EVENT_PREDICATES)}, {stack_args}) AS (event_kind, is_event, is_real)",
    )
    is_real = F.col("is_real")
    return (
        flags_df.where("is_event")
        .groupBy("batch", "ln_id", "event_kind")
        .agg(
            F.count_if(~is_real).alias("phantom_rows"),
            F.count_if(is_real).alias("real_rows"),
            F.max("month").alias("last_month"),
            F.max(F.when(is_real, F.col("month"))).alias("last_real_month"),
        )
        .where("phantom_rows > 0")
    )


def phantom_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loans with spurious events introduced by data cleaning.

    An unparseable amount is stored as -1, and any nonzero amount signals a foreclosure or a
    modification. The report identifies the unreliable events and the latest real one.
    """
    return find_spurious_events(DataFolder(spark, data_dir).monthly)
