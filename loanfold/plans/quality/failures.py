"""Validation failure reports by file, cell, code, vintage and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.functions import cells, paths
from loanfold.functions.literals import string_array
from loanfold.functions.loans import loan_key
from loanfold.functions.measures import report_total, total
from loanfold.functions.months import MISSING_DATE, month_number
from loanfold.operators.loan_table import LoanSource
from loanfold.operators.records import Records
from loanfold.operators.statuses import count_statuses
from loanfold.session import resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.table import Table

BASELINE_MONTHS = 12
SPIKE_FACTOR = 5
MIN_SPIKE_FAILURES = 5


def statuses_by_file(records: Records) -> DataFrame:
    """Count passed cells, defaulted cells, type failures and value failures per file and field."""
    counts = count_statuses(records.statuses("src_path"), records.layout, "src_path")
    return counts.drop("n_rows", "n_fail")


def field_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation statuses of every field in every source file.

    Comparing counts across files exposes shifted or reformatted columns.
    """
    return DataFolder(spark, data_dir).book.for_both_layouts(statuses_by_file)


def failed_cells(records: Records) -> DataFrame:
    """Return one row per cell that failed validation, with its raw text, loan and month."""
    layout = records.layout
    key_cols = [
        name for name in ("src_path", "ln_id", "month") if name in records.rows.columns
    ]
    type_fail, value_fail = (
        f"'{cells.STATUS_CODES[status]}'" for status in cells.FAILURE_STATUSES
    )
    any_failed = f"contains(statuses, {type_fail}) OR contains(statuses, {value_fail})"
    values_sql = f"array({', '.join(f'`{name}`' for name in layout.field_names)})"
    status_code = "substr(statuses, place + 1, 1)"
    failures_df = (
        records.statuses("src_path", *layout.field_names)
        .selectExpr(
            "*",
            f"posexplode(if({any_failed}, {values_sql}, NULL)) AS (place, raw_text)",
        )
        .where(f"{status_code} IN ({type_fail}, {value_fail})")
        .selectExpr(
            *key_cols,
            f"{string_array(layout.field_names)}[place] AS field",
            "raw_text",
            f"if({status_code} = {type_fail}, 'type_fail', 'value_fail') AS status",
        )
    )
    month = (
        F.col("month") if "month" in key_cols else F.lit(MISSING_DATE).alias("month")
    )
    typed_df = Records(failures_df, layout).cleaned(*failures_df.columns)
    return typed_df.select("src_path", "ln_id", month, "field", "raw_text", "status")


def failed_value_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table with the raw value of every cell that failed validation.

    Typed tables store only a sentinel, so this table provides the evidence needed to report
    errors to the publisher.
    """
    table = Table(spark, resolve_output_dir(spark, output_dir, "failed-values"))
    table.write(
        DataFolder(spark, data_dir).book.for_both_layouts(failed_cells), "reset"
    )
    return table.read()


def unlisted_codes(records: Records) -> DataFrame:
    """Return codes outside a field's allowed values, with usage counts and first/last quarters."""
    code_fields = records.layout.of_kind("code")
    field_names = [field.name for field in code_fields]
    counts_per_loan = (
        records.each_cell(cells.unlisted_code, code_fields, "src_path", "ln_id")
        .unpivot(["src_path", "ln_id"], field_names, "field", "code")
        .where("code IS NOT NULL")
        .groupBy("field", "code", *loan_key(), F.expr(paths.quarter()).alias("quarter"))
        .count()
    )
    return counts_per_loan.groupBy("field", "code").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_loans"),
        F.min("quarter").alias("first_quarter"),
        F.max("quarter").alias("last_quarter"),
    )


def unknown_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes that appear in the data but are missing from the specs.

    A code used by many loans from a given quarter onward is probably new and should be added to
    the allowed values. A code used by a single loan is probably a typo.
    """
    return DataFolder(spark, data_dir).book.for_both_layouts(unlisted_codes)


def count_failures_by_vintage(loans: LoanSource) -> DataFrame:
    """Count loans where a field ever failed and where it always failed, per vintage and field."""
    qa_entries = loans.select("vintage", "qa", "all_fail").select(
        "vintage", "all_fail", F.posexplode_outer("qa").alias("place", "entry")
    )
    # Every loan has one first entry, even with no failures, so these sum to the vintage's size.
    is_first_entry = F.coalesce("place", F.lit(0)) == 0
    field_counts = qa_entries.groupBy("vintage", "entry.field").agg(
        F.count("*").alias("loans_failing"),
        total("entry.cnt_fail").alias("failures"),
        F.count_if(F.array_contains("all_fail", F.col("entry.field"))).alias(
            "loans_all_fail"
        ),
        F.count_if(is_first_entry).alias("first_entries"),
    )
    failing_share = F.col("loans_failing") / report_total("first_entries", "vintage")
    summary_df = field_counts.withColumn("failing_share", failing_share)
    return summary_df.where("field IS NOT NULL").drop("first_entries")


def qa_summary_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of loans with validation failures per vintage and field.

    Check this report before relying on a field: some are reliable in recent vintages but unusable
    in older ones.
    """
    return count_failures_by_vintage(DataFolder(spark, data_dir).book)


def compute_monthly_failure_rates(monthly: Records) -> DataFrame:
    """Compute each field's monthly failure rate and flag spikes against the trailing 12 months."""
    counts = count_statuses(monthly.statuses("month"), monthly.layout, "month")
    window = (
        Window.partitionBy("field")
        .orderBy(month_number("month"))
        .rangeBetween(-BASELINE_MONTHS, -1)
    )
    with_baseline = counts.withColumns(
        {
            "past_rows": F.sum("n_rows").over(window),
            "past_fail": F.sum("n_fail").over(window),
        }
    )
    # Cross-multiply to compare the rates exactly, so rounding errors cannot break a tie.
    is_spike = f"n_fail::decimal(18) * past_rows > past_fail::decimal(18) * n_rows * {SPIKE_FACTOR}"
    return with_baseline.where("month IS NOT NULL").selectExpr(
        "field",
        "month",
        "n_rows",
        "n_fail",
        "n_fail / n_rows AS fail_rate",
        "past_fail / past_rows AS baseline_rate",
        f"(n_fail >= {MIN_SPIKE_FAILURES} AND {is_spike}) IS TRUE AS spike",
    )


def qa_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the reporting months in which a monthly field's failure rate spiked.

    A month is a ``spike`` if it has at least five failures and over five times the failure rate of
    the preceding twelve months, which usually indicates a faulty export.
    """
    return compute_monthly_failure_rates(DataFolder(spark, data_dir).monthly)
