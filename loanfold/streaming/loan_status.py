"""Track each loan's latest reported month, applying corrections and deletes."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import IS_NOT_DELETE, LOAN_KEY_COLUMNS, VERSION_COLUMNS
from loanfold.operators.joins import skew_aware_join, get_last_row_per_key
from loanfold.operators.records import Records, failed_flag
from loanfold.session import resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.table import Table
from loanfold.streaming.consumer import FeedConsumer

LOAN_MONTH_KEY = (*LOAN_KEY_COLUMNS, "month")
REPORTED_COLUMNS = ("update_id", "upb", "dq", "reo", "zb")

# Appends are cheap but accumulate superseded rows, so compact periodically.
RUNS_PER_MERGE = 20


class LoanStatus(FeedConsumer):
    """Maintains one status row per loan with at least one non-deleted month.

    The table is merge-on-read, so write volume scales with the micro-batch: each one appends a new
    status, tagged with its run, for every affected loan. A loan with no remaining months gets a
    tombstone status. Reads return the latest status per loan.

    Deleting a month restores the previous one, and a late update must not override a newer delete.
    The latest versions from every micro-batch, including deletes, are thus kept in ``versions``.
    """

    @cached_property
    def versions(self) -> Table:
        return Table(self.spark, f"{self.path}/versions", self.part_of, self.order_by)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        updates = Records(feed_df, self.layouts.monthly)
        return updates.cleaned(
            *LOAN_MONTH_KEY,
            *VERSION_COLUMNS,
            "op",
            *REPORTED_COLUMNS,
            flagged=["month"],
        )

    def apply(self, df: DataFrame, run: int) -> None:
        updates_df = df.where(f"NOT {failed_flag('month')}").drop(failed_flag("month"))
        batches = self.result.parts_in(updates_df)
        if not self.versions.has_run(run):
            _append_or_compact(
                self.versions,
                _get_latest_versions(updates_df),
                batches,
                run,
                merge=_get_latest_versions,
            )
        affected_keys_df = updates_df.select(*LOAN_KEY_COLUMNS).distinct()
        versions_df = skew_aware_join(
            self.versions.read(batches), affected_keys_df, LOAN_KEY_COLUMNS, "left_semi"
        )
        statuses_df = _compute_statuses(versions_df).withColumn("run", F.lit(run))
        _append_or_compact(
            self.result, statuses_df, batches, run, merge=_get_latest_statuses
        )

    def read(self) -> DataFrame:
        return _get_latest_statuses(self.result.read()).drop("run")


def _append_or_compact(
    table: Table,
    df: DataFrame,
    batches: list[str],
    run: int,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    if run % RUNS_PER_MERGE == 0 and table.exists():
        table.write(merge(df.unionByName(table.read(batches))), "replace", batches, run)
    else:
        table.write(df, "append", batches, run)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return get_last_row_per_key(versions, LOAN_MONTH_KEY, VERSION_COLUMNS)


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    return get_last_row_per_key(statuses, LOAN_KEY_COLUMNS, ["run"]).where(
        "months_held > 0"
    )


def _compute_statuses(versions: DataFrame) -> DataFrame:
    active_month = F.when(F.expr(IS_NOT_DELETE), F.col("month"))
    grouped_by_loan = _get_latest_versions(versions).groupBy(*LOAN_KEY_COLUMNS)
    return grouped_by_loan.agg(
        F.max(active_month).alias("month"),
        F.count(active_month).cast("int").alias("months_held"),
        F.max_by(F.struct(*REPORTED_COLUMNS), active_month).alias("latest"),
    ).select("batch", "ln_id", "month", "months_held", "latest.*")


def stream_loan_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the table of each loan's latest reported month from the feed.

    This provides a loan's current status without rebuilding the loan table.
    """
    data = DataFolder(spark, data_dir)
    consumer = LoanStatus(
        spark, resolve_output_dir(spark, output_dir, "loan-status"), data.layouts
    )
    return consumer.catch_up(data.stream("monthly_updates", data.layouts))
