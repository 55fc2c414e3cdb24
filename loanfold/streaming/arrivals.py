"""Load each quarter of a release as soon as its static and monthly files have both arrived."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions import paths
from loanfold.operators.lines import count_lines
from loanfold.operators.loading import control_totals, reload
from loanfold.session import resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.release_store import ReleaseStore
from loanfold.streaming.consumer import FeedConsumer


class PairLoader(FeedConsumer):
    """Loads a loan table from a stream of lines, delivered as complete files.

    Lines are staged in a release store until their batch has both static and monthly data. A new
    file for an already loaded batch triggers a rebuild, so arrival order does not matter.

    Lines with a ``line_id`` belong to a release and are all included. Lines without one come from a
    download folder, where a second copy of a file replaces the first, as in a batch load.
    """

    part_of = paths.batch("file_static")

    @cached_property
    def lines(self) -> ReleaseStore:
        return ReleaseStore(self.spark, f"{self.path}/lines", self.layouts)

    def apply(self, df: DataFrame, run: int) -> None:
        batches = self.lines.add(df, run)
        is_from_folder = any(
            line_id is None for (line_id,) in df.select("line_id").take(1)
        )
        book = (
            self.lines.book_of_chosen_files(batches)
            if is_from_folder
            else self.lines.book(batches)
        )
        reload(book, self.result, run)

    def read(self) -> DataFrame:
        """Return each batch's load status, line counts and loan table control totals."""
        line_counts_df = count_lines(self.lines.verdicts())
        totals_df = control_totals(
            self.result.read(), F.expr(self.part_of).alias("batch")
        )
        return line_counts_df.join(totals_df, "batch", "left").selectExpr(
            "batch",
            "if(static_lines > 0 AND monthly_lines > 0, 'loaded', 'waiting') AS status",
            "static_lines",
            "monthly_lines",
            "bad_lines",
            "coalesce(loans, 0) AS loans",
            "coalesce(months, 0) AS months",
        )


def stream_pair_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest newly arrived release files and load the complete pairs.

    A large release takes hours to download, so each quarter is loaded independently. The result
    reports whether each batch is loaded or still waiting.
    """
    data = DataFolder(spark, data_dir)
    loader = PairLoader(
        spark, resolve_output_dir(spark, output_dir, "arrivals"), data.layouts
    )
    return loader.catch_up(data.stream("release_lines"))
