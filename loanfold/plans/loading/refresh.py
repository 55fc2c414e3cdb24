"""Incrementally refresh the loan table from the static and monthly feeds between releases."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions import paths
from loanfold.functions.loans import LOAN_KEY_COLUMNS
from loanfold.operators.loading import load, open_loan_table
from loanfold.operators.loan_table import LoanBook
from loanfold.operators.records import Records
from loanfold.plans.loading.updates import apply_monthly_updates, apply_static_updates
from loanfold.session import materialize, resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.table import Table

SECOND_RUN_FROM = datetime(2024, 6, 1, tzinfo=UTC)


def refresh_loans(table: Table, source: LoanBook, updates: LoanBook) -> list[str]:
    """Rebuild the loans affected by ``updates`` and return the rewritten batches.

    A replaced month's contribution to the maxima and quality arrays cannot be recovered from the
    aggregated row. Affected loans are therefore rebuilt from the table's original ``source`` rows
    and all updates to date, which are logged with the table. Other rows in the same batches are
    copied unchanged. Updates may arrive out of order, incrementally or more than once.
    """
    keys_df = updates.static.accepted(*LOAN_KEY_COLUMNS).union(
        updates.monthly.accepted(*LOAN_KEY_COLUMNS)
    )
    updated_keys_df = materialize(keys_df.distinct(), "updated-loans")
    batches = sorted(updates.static.batches | updates.monthly.batches)
    if not batches:
        return batches

    def append_and_read_log(new_updates: Records) -> Records:
        path = f"{table.path}/{new_updates.layout.name}-updates"
        update_log = Table(table.spark, path, paths.batch(), ["ln_id"])
        update_log.write(new_updates.rows, "append", new_updates.batches)
        return Records(update_log.read(batches), new_updates.layout).matching(
            updated_keys_df
        )

    affected_source = source.of_batches(batches)
    rebuilt_book = LoanBook(
        apply_static_updates(
            affected_source.static.matching(updated_keys_df),
            append_and_read_log(updates.static),
        ),
        apply_monthly_updates(
            affected_source.monthly,
            append_and_read_log(updates.monthly),
            updated_keys_df,
        ),
    )
    join_condition = F.expr(f"ln_id = named_id AND {table.part_of} = named_batch")
    unchanged_df = table.read(batches).join(
        updated_keys_df.toDF("named_id", "named_batch"), join_condition, "left_anti"
    )
    return table.write(
        unchanged_df.unionByName(rebuilt_book.table()), "replace", batches
    )


def loan_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_run_from: datetime = SECOND_RUN_FROM,
) -> DataFrame:
    """Apply both update feeds to the stored loan table in two incremental runs.

    If the table does not exist, it is first built from the raw tables. The refreshed table matches
    a full rebuild from the restated and corrected rows. Returns the columns most affected by
    updates.
    """
    data = DataFolder(spark, data_dir)
    table = open_loan_table(spark, resolve_output_dir(spark, output_dir, "loans"))
    if not table.exists():
        load(data.book, table)
    feeds = data.records("static_updates"), data.records("monthly_updates")
    in_first_run = F.col("sent_at") < second_run_from
    for run_filter in (in_first_run, ~in_first_run):
        refresh_loans(
            table, data.book, LoanBook(*(feed.where(run_filter) for feed in feeds))
        )
    monthly_fields = ("month", "upb", "dq", "age_fp_dt")
    return table.read().selectExpr(
        *("file_static", "ln_id", "fico", "servicer", "vintage"),
        *(f"monthly.{field} AS monthly_{field}" for field in monthly_fields),
        *("lp_dt", "zb_dt", "zb_upb", "fcl_month", "fcl_loss"),
        *("mod_t_loss", "mod", "qa", "all_fail"),
    )
