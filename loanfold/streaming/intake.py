"""Ingest each monthly update exactly once into a typed staging table and daily failure counts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanfold.functions.loans import IS_NOT_DELETE, SENT_DAY
from loanfold.operators.records import Records
from loanfold.operators.statuses import count_statuses
from loanfold.session import resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.table import Table
from loanfold.streaming.consumer import FeedConsumer


def append_new_updates(table: Table, updates_df: DataFrame, run: int) -> list[str]:
    """Append new updates to a table partitioned by day, and return all days in the input.

    A redelivered update is an exact duplicate with the same day, so deduplication only needs to
    check the IDs stored in those days' partitions.
    """
    days = table.parts_in(updates_df)
    if not table.has_run(run):
        new_updates_df = updates_df.distinct()
        if table.exists():
            new_updates_df = new_updates_df.join(
                table.read(days), "update_id", "left_anti"
            )
        table.write(new_updates_df, "append", days, run)
    return days


class MonthlyStage(FeedConsumer):
    """Stages each non-delete update as a typed row, retaining all versions of a loan-month."""

    part_of = f"string({SENT_DAY})"

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        updates = Records(feed_df.where(IS_NOT_DELETE), self.layouts.monthly)
        return updates.staged("update_id", "sent_at")

    def apply(self, df: DataFrame, run: int) -> None:
        append_new_updates(self.result, df, run)


def stream_monthly_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new monthly updates from the feed into the typed staging table.

    Each update is validated like a row of the monthly files and stored exactly once, even if it is
    redelivered or arrives late.
    """
    data = DataFolder(spark, data_dir)
    consumer = MonthlyStage(
        spark, resolve_output_dir(spark, output_dir, "monthly-feed"), data.layouts
    )
    return consumer.catch_up(data.stream("monthly_updates", data.layouts))


class DailyQuality(FeedConsumer):
    """Counts validation failures by sent day and field, recomputing days that get late updates."""

    part_of = "string(sent_day)"
    order_by = ("field",)

    @cached_property
    def seen(self) -> Table:
        return Table(
            self.spark, f"{self.path}/seen", MonthlyStage.part_of, ["update_id"]
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        updates = Records(feed_df.where(IS_NOT_DELETE), self.layouts.monthly)
        return updates.statuses("update_id", "sent_at")

    def apply(self, df: DataFrame, run: int) -> None:
        days = append_new_updates(self.seen, df, run)
        updates_df = self.seen.read(days).selectExpr(
            f"{SENT_DAY} AS sent_day", "statuses"
        )
        counts_df = count_statuses(
            updates_df, self.layouts.monthly, "sent_day"
        ).selectExpr(
            "sent_day",
            "field",
            "n_rows AS n_updates",
            "n_fail",
            "n_fail / n_rows AS fail_rate",
        )
        self.result.write(counts_df, "replace", days, run)


def stream_qa_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the feed's daily validation failure rates.

    This surfaces a broken upstream export on the same day, long before the next release.
    """
    data = DataFolder(spark, data_dir)
    consumer = DailyQuality(
        spark, resolve_output_dir(spark, output_dir, "feed-quality"), data.layouts
    )
    return consumer.catch_up(data.stream("monthly_updates", data.layouts))
