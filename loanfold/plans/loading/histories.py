"""Per-loan history aggregates, each computed independently from only the fields it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanfold.operators.fold import (
    FORECLOSURE_COLUMNS,
    HISTORY_MEMBERS,
    MAX_AGG_COLUMNS,
    MODIFICATION_COLUMNS,
)
from loanfold.operators.loan_table import QUALITY_COLUMNS
from loanfold.sources.data_folder import DataFolder


def history_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each loan's monthly records into parallel arrays, oldest month first.

    A loan's full history can then be read from one row. Duplicates are kept, and rows for the same
    month are sorted by value, so the result does not depend on input order.
    """
    loans_df = DataFolder(spark, data_dir).book.per_loan("monthly")
    array_exprs = (f"monthly.`{field}` AS monthly_{field}" for field in HISTORY_MEMBERS)
    return loans_df.selectExpr("batch", "ln_id", *array_exprs)


def loan_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest dates and the closing balance reported for each loan.

    These fields are populated in only a few months, so the loan table keeps the maximum of each.
    """
    return DataFolder(spark, data_dir).book.per_loan(*MAX_AGG_COLUMNS)


def last_foreclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's final foreclosure figures, or zeros if it has none.

    Servicers restate proceeds and costs after a sale, so all values are taken from the latest
    foreclosure record.
    """
    return DataFolder(spark, data_dir).book.per_loan(*FORECLOSURE_COLUMNS)


def modification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a loan modification incurred a cost or stepped the rate.

    ``mod_t_loss`` is a running total in the source, so it is taken from the last of those months.
    """
    return DataFolder(spark, data_dir).book.per_loan(*MODIFICATION_COLUMNS)


def loan_qa_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation results for each loan in both the static and monthly files.

    ``qa`` counts the failed rows per field. ``all_fail`` lists the fields that are unusable for the
    loan: static fields that failed, and monthly fields that failed in every row.
    """
    return DataFolder(spark, data_dir).book.per_loan(*QUALITY_COLUMNS)
