"""Reconcile loan table counts with the source: unmatched loans and duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.functions import paths
from loanfold.functions.loans import LOAN_KEY_COLUMNS, trim_text
from loanfold.functions.measures import total
from loanfold.functions.months import MISSING_DATE
from loanfold.operators.records import Records
from loanfold.session import materialize
from loanfold.sources.data_folder import DataFolder


def count_rows_per_loan(static_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Count each loan's ``static_rows`` and ``monthly_rows``, partitioned by loan ID."""
    id_dfs = [
        df.select("src_path", trim_text("ln_id"), F.lit(is_static).alias("is_static"))
        for df, is_static in ((static_df, True), (monthly_df, False))
    ]
    counts_per_file = (
        id_dfs[0].union(id_dfs[1]).groupBy("ln_id", "src_path", "is_static").count()
    )
    return (
        counts_per_file.repartition("ln_id")
        .groupBy(F.expr(paths.batch()).alias("batch"), "ln_id")
        .agg(
            total("count", F.col("is_static")).alias("static_rows"),
            total("count", ~F.col("is_static")).alias("monthly_rows"),
        )
    )


def find_unmatched_loans(row_counts: DataFrame) -> DataFrame:
    """Find loans present in only one file of a pair, flagging any with a match in another batch."""
    loan_id_window = Window.partitionBy("ln_id")
    max_counts = (
        F.max(name).over(loan_id_window) for name in ("static_rows", "monthly_rows")
    )
    return (
        row_counts.withColumn("in_other_batch", F.least(*max_counts) > 0)
        .where("static_rows = 0 OR monthly_rows = 0")
        .selectExpr(
            "batch",
            "ln_id",
            "if(monthly_rows = 0, 'static_only', 'monthly_only') AS side",
            "static_rows + monthly_rows AS n_rows",
            "in_other_batch",
        )
    )


def reconcile_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loans excluded from the loan table because they have no static or no monthly rows.

    ``in_other_batch`` flags loans whose missing rows appear to have been filed under another
    quarter.
    """
    data = DataFolder(spark, data_dir)
    return find_unmatched_loans(
        count_rows_per_loan(data.table("static_raw"), data.table("monthly_raw"))
    )


def reconcile_batches(row_counts: DataFrame) -> DataFrame:
    """Compute source, dropped and loaded counts for each batch."""
    n_static = F.col("static_rows")
    n_monthly = F.col("monthly_rows")
    is_matched = (n_static > 0) & (n_monthly > 0)
    return row_counts.groupBy("batch").agg(
        total(n_static).alias("static_rows"),
        total(n_monthly).alias("monthly_rows"),
        F.count_if(is_matched).alias("matched_loans"),
        F.count_if(n_monthly == 0).alias("static_only_loans"),
        F.count_if(n_static == 0).alias("monthly_only_loans"),
        total(n_monthly, n_static == 0).alias("dropped_monthly_rows"),
        total(n_static, is_matched).alias("table_rows"),
        total(n_static * n_monthly).alias("table_entries"),
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's source rows as either loaded or dropped as unmatched.

    The publisher's control totals count all static rows, so they exceed the loan table's counts.
    This report shows the size and cause of the difference.
    """
    data = DataFolder(spark, data_dir)
    return reconcile_batches(
        count_rows_per_loan(data.table("static_raw"), data.table("monthly_raw"))
    )


def repeated_keys(records: Records) -> DataFrame:
    """Return duplicate loan or loan-month keys with their version counts and conflicting fields.

    Duplicates are rare, so they are detected from the key columns alone, and only the matching
    rows are validated and shuffled in full.
    """
    fields = records.layout.field_names
    key_cols = (
        [*LOAN_KEY_COLUMNS, "month"] if "month" in fields else list(LOAN_KEY_COLUMNS)
    )
    duplicate_keys = (
        records.cleaned(*key_cols).groupBy(*key_cols).count().where("count > 1")
    )
    candidates = records.matching(
        materialize(duplicate_keys.select(*key_cols), "repeated-keys")
    )

    value_cols = [name for name in fields if name not in key_cols]
    versions_df = (
        candidates.cleaned(*key_cols, *value_cols)
        .groupBy(*key_cols, *value_cols)
        .count()
    )
    diff_sql = ", ".join(
        f"if(min(`{name}`) != max(`{name}`), '{name}', NULL)" for name in value_cols
    )
    month = (
        F.col("month") if "month" in key_cols else F.lit(MISSING_DATE).alias("month")
    )
    return (
        versions_df.groupBy(*key_cols)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.expr(f"array_compact(array({diff_sql}))").alias("differing"),
        )
        .select("batch", "ln_id", month, "n_rows", "n_versions", "differing")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate loans in the static data and duplicate loan-months in the monthly data.

    The load does not deduplicate. Exact duplicates only inflate counts, while rows that conflict
    on the fields listed in ``differing`` need to be resolved.
    """
    return DataFolder(spark, data_dir).book.for_both_layouts(repeated_keys)
