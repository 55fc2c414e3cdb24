"""Emit one alert per loan, for the first update that reports it as seriously delinquent."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import (
    IS_NOT_DELETE,
    LOAN_KEY_COLUMNS,
    VERSION_COLUMNS,
    is_serious,
)
from loanfold.layout import Layouts
from loanfold.operators.joins import get_first_per_key
from loanfold.operators.loan_table import LoanBook
from loanfold.operators.panel import loan_terms
from loanfold.operators.records import Records
from loanfold.session import materialize, resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.streaming.consumer import FeedConsumer

UPDATE_COLUMNS = ("batch", "ln_id", "update_id", "sent_at", "month", "upb", "dq")
BOOK_COLUMNS = ("state", "servicer")


class DelinquencyAlerts(FeedConsumer):
    """Maintains alerts for loans with no serious delinquency in ``book``.

    A late-arriving update with an earlier version replaces the loan's existing alert.
    """

    def __init__(self, spark: SparkSession, path: str, book: LoanBook) -> None:
        super().__init__(spark, path, Layouts(book.static.layout, book.monthly.layout))
        self.book = book

    @cached_property
    def loans(self) -> DataFrame:
        """Per-loan lookup table, materialized once so micro-batches do not rescan the book."""
        delinquent_df = self.book.monthly.checked(*LOAN_KEY_COLUMNS, "dq", "reo").where(
            is_serious()
        )
        flags_df = delinquent_df.select(
            *LOAN_KEY_COLUMNS, F.lit(True).alias("was_serious")
        ).distinct()
        terms_df = loan_terms(self.book.static, *BOOK_COLUMNS)
        return materialize(
            terms_df.join(flags_df, list(LOAN_KEY_COLUMNS), "full"), "alert-lookup"
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        updates = Records(feed_df.where(IS_NOT_DELETE), self.layouts.monthly)
        return updates.checked(*UPDATE_COLUMNS, "reo")

    def apply(self, df: DataFrame, run: int) -> None:
        delinquent_df = df.where(is_serious())
        batches = self.result.parts_in(delinquent_df)
        earliest_df = get_first_per_key(
            delinquent_df, LOAN_KEY_COLUMNS, VERSION_COLUMNS
        )
        # Semi-join first, because the outer join cannot broadcast the small micro-batch side.
        affected_loans_df = self.loans.join(
            earliest_df, list(LOAN_KEY_COLUMNS), "left_semi"
        )
        alerts_df = (
            earliest_df.join(affected_loans_df, list(LOAN_KEY_COLUMNS), "left")
            .where("was_serious IS NULL")
            .select(*UPDATE_COLUMNS, *BOOK_COLUMNS)
        )
        if self.result.exists():
            alerts_df = get_first_per_key(
                alerts_df.unionByName(self.result.read(batches)),
                LOAN_KEY_COLUMNS,
                VERSION_COLUMNS,
            )
        self.result.write(alerts_df, "replace", batches, run)


def stream_delinquency_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the alerts for new serious delinquencies from the feed.

    Each alert includes the state and servicer for routing. Alerts are never retracted, and loans
    that were already seriously delinquent in the monthly files are excluded.
    """
    data = DataFolder(spark, data_dir)
    consumer = DelinquencyAlerts(
        spark, resolve_output_dir(spark, output_dir, "alerts"), data.book
    )
    return consumer.catch_up(data.stream("monthly_updates", data.layouts))
