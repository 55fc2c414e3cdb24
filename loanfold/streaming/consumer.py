"""Base class for feed jobs: a checkpointed stream with exactly-once micro-batch semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanfold.layout import Layouts
from loanfold.sources.table import Table


class FeedConsumer(ABC):
    """Maintains the table ``<path>/result`` from a feed, checkpointing to ``<path>/checkpoint``.

    On restart, Spark replays the unfinished micro-batch with the same ID. Every table records its
    last committed run, and the result table is written last, so a replay performs only the missing
    writes.
    """

    part_of = "batch"
    order_by = ("ln_id",)

    def __init__(self, spark: SparkSession, path: str, layouts: Layouts) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layouts = layouts
        self.result = Table(spark, f"{self.path}/result", self.part_of, self.order_by)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the feed."""
        return feed_df

    @abstractmethod
    def apply(self, df: DataFrame, run: int) -> None:
        """Apply one micro-batch of prepared rows to the tables."""

    def read(self) -> DataFrame:
        return self.result.read()

    def start(self, feed_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, with a trigger such as ``processingTime="1 hour"``."""
        writer = self.prepare(feed_df).writeStream.foreachBatch(self._take_micro_batch)
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint, then stop and return the result."""
        self.start(feed_df, availableNow=True).awaitTermination()
        if not self.result.exists():
            self.apply(
                self.spark.read.schema(self.prepare(feed_df).schema).parquet(), 0
            )
        return self.read()

    def _take_micro_batch(self, df: DataFrame, micro_batch_id: int) -> None:
        run = micro_batch_id + 1
        if self.result.last_run() > run:
            raise RuntimeError(
                f"the checkpoint in {self.path} is older than the tables beside it"
            )
        if self.result.has_run(run):
            return
        df.persist()
        try:
            self.apply(df, run)
        finally:
            df.unpersist()
