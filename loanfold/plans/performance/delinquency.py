"""Delinquency reports: monthly summary, delinquency spells and payment history strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import (
    ZB_LIQUIDATED,
    LOAN_KEY_COLUMNS,
    ZB_PREPAID,
    ZB_REMOVED,
    is_delinquent,
    is_open,
    is_serious,
    status,
)
from loanfold.functions.measures import total
from loanfold.functions.months import month_number, month_start
from loanfold.operators.panel import (
    loan_history_window,
    loan_months,
    get_month_transitions,
)
from loanfold.operators.records import Records
from loanfold.sources.data_folder import DataFolder

STAGE_COUNTS = {
    "n_current": "current",
    "n_30": "d30",
    "n_60": "d60",
    "n_90_plus": "d90",
    "n_reo": "reo",
    "n_unknown": "unknown",
}

# Payment string codes in ascending precedence, used to resolve conflicting rows for a loan-month.
PAYMENT_STATUS_CODES = "X0123456789R"


def summarize_delinquency_by_month(monthly: Records) -> DataFrame:
    """Aggregate open loans by month into a total balance and counts per delinquency stage."""
    open_loans = loan_months(monthly, "upb", "dq", "reo", "zb").where(is_open())
    stage = F.col("stage")
    return (
        open_loans.withColumn("stage", status())
        .groupBy("month")
        .agg(
            F.count("*").alias("loans"),
            total("upb").alias("upb_total"),
            *(
                F.count_if(stage == value).alias(name)
                for name, value in STAGE_COUNTS.items()
            ),
            (total("upb", is_serious()) / total("upb")).alias("serious_upb_share"),
        )
    )


def monthly_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's outstanding balance and open loan counts by delinquency stage.

    ``serious_upb_share`` is the share of the balance that is three or more payments past due or
    real estate owned (REO).
    """
    return summarize_delinquency_by_month(DataFolder(spark, data_dir).monthly)


def find_delinquency_spells(monthly: Records) -> DataFrame:
    """Return each run of consecutive delinquent months with its peak delinquency and outcome."""

    def has_zb_code(*codes: str) -> Column:
        return F.bool_or(F.col("zb").isin(*codes) | F.col("next_zb").isin(*codes))

    outcome = (
        F.when(has_zb_code(*ZB_LIQUIDATED), "liquidated")
        .when(has_zb_code(ZB_PREPAID), "prepaid")
        .when(has_zb_code(*ZB_REMOVED), "removed")
        .when(F.max_by("next_dq", "month") == 0, "cured")
        .otherwise("unresolved")
    )
    delinquent_months = get_month_transitions(
        monthly, ["dq", "reo", "zb"], ["dq", "zb"]
    ).where(is_delinquent())
    return (
        delinquent_months.withColumn(
            "spell", F.col("month_no") - F.row_number().over(loan_history_window())
        )
        .groupBy("batch", "ln_id", "spell")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").cast("int").alias("months"),
            F.max("dq").alias("max_dq"),
            outcome.alias("outcome"),
        )
        .drop("spell")
    )


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loan's delinquency spells and their outcomes.

    Counting spells instead of months shows cure rates and time to cure.
    """
    return find_delinquency_spells(DataFolder(spark, data_dir).monthly)


def build_payment_strings(monthly: Records, length: int = 24) -> DataFrame:
    """Encode each loan's last ``length`` months as one character each, with ``-`` if unreported.

    Month and status code are packed into one integer, so only a bounded set of integers per loan
    is shuffled. If a month has several codes, the largest value takes precedence.
    """
    num_codes = len(PAYMENT_STATUS_CODES)
    code_index = F.expr(
        f"CASE WHEN reo = 'Y' THEN {num_codes - 1} ELSE least(coalesce(dq, -1), 9) + 1 END"
    )
    loans = (
        monthly.checked(*LOAN_KEY_COLUMNS, "month", "dq", "reo")
        .select(
            *LOAN_KEY_COLUMNS,
            (month_number("month") * num_codes + code_index).alias("marked"),
        )
        .groupBy(*LOAN_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("marked"), asc=False).alias("marked"))
        .where("size(marked) > 0")
        .withColumn("months", F.expr(f"transform(marked, m -> int(m div {num_codes}))"))
    )
    months_sql = f"sequence(months[0] - {length - 1}, months[0])"
    positions_sql = (
        f"transform({months_sql}, month -> int(array_position(months, month)))"
    )
    char_sql = f"if(place = 0, '-', substr('{PAYMENT_STATUS_CODES}', marked[place - 1] % {num_codes} + 1, 1))"
    payment_strings = loans.select(
        "batch",
        "ln_id",
        month_start(F.col("months")[0]).alias("last_month"),
        F.expr(
            f"array_join(transform({positions_sql}, place -> {char_sql}), '')"
        ).alias("pay_string"),
    )
    return payment_strings.selectExpr(
        "*",
        "length(translate(pay_string, '-X0', '')) AS times_late",
        f"{length} - length(trim(TRAILING '0' FROM pay_string)) AS clean_streak",
    )


def payment_history_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 24-character payment history for each loan, with the latest month last.

    A digit is the number of payments past due, ``R`` is REO, ``X`` is an unknown status and ``-``
    is a missing month. Loan buyers screen on this string, its late months and its trailing zeros.
    """
    return build_payment_strings(DataFolder(spark, data_dir).monthly)
