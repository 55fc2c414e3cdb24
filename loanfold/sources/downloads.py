"""Discover, pair and read downloaded text files.

A large file may also be a directory of the same name containing Spark-style ``part-*`` files.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.files import STREAM_OPTIONS, FileSystem, collect_names, literally
from loanfold.functions import paths
from loanfold.functions.literals import in_list, quote
from loanfold.layout import Layout, Layouts
from loanfold.operators.joins import skew_aware_join
from loanfold.operators.lines import (
    count_lines,
    classify_lines,
    get_malformed_lines,
    split_lines,
)
from loanfold.operators.loading import batch_totals, load, reload, resume
from loanfold.operators.loan_table import LoanBook
from loanfold.operators.records import Records, SourceFile
from loanfold.sources.table import WriteMode, Table

_PART_FILE_PATTERN = quote(r"(\.txt[^/]*)/part-[^/]*$")

# Spark reports a row's source file as a percent-encoded URI, but few paths need decoding.
_FILE_URI = "_metadata.file_path"
_DECODED_PATH = f"if(contains({_FILE_URI}, '%'), url_decode(replace({_FILE_URI}, '+', '%2B')), {_FILE_URI})"


class IncompleteDownload(ValueError):
    """Raised when there are no data files or a quarter is missing its static or monthly file."""


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the ``src_path`` of files directly in the folders, skipping empty and hidden files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(list(map(literally, folders))).selectExpr(
        f"{_logical_file_path('path')} AS src_path"
    )
    folder_uris = (
        f"{FileSystem(spark, folder).qualified(folder).rstrip('/')}/"
        for folder in folders
    )
    return files.distinct().where(in_list(paths.folder(), folder_uris))


def classify_files(files: DataFrame) -> DataFrame:
    """Parse each file's folder, quarter, kind and dataset, and decide whether to load it.

    Non-text files are ``ignored``, and names too short to contain a quarter get ``bad_name``.
    Within each folder, quarter and kind, the last file by name is ``chosen`` and the others are
    ``shadowed``.
    """
    metadata_df = files.selectExpr(
        "src_path",
        f"{paths.folder()} AS folder",
        f"{paths.file_name()} AS file_name",
        f"nullif({paths.quarter()}, '') AS quarter",
        f"if({paths.quarter()} = '', NULL, {paths.kind()}) AS kind",
        f"{paths.standard_flag()} AS standard",
    )
    group_keys = ["folder", "quarter", "kind"]
    selected_df = metadata_df.groupBy(*group_keys).agg(
        F.max("file_name").alias("winner")
    )
    status = (
        F.when(F.expr(paths.suffix_position()) <= 1, "ignored")
        .when(F.col("quarter").isNull(), "bad_name")
        .when(F.col("file_name") == F.col("winner"), "chosen")
        .otherwise("shadowed")
    )
    return skew_aware_join(metadata_df, selected_df, group_keys).select(
        *metadata_df.columns, status.alias("verdict")
    )


def pair_files(files: DataFrame) -> DataFrame:
    """Return the file pair, missing-file status and load order for each folder and quarter."""

    def max_path(kind: str) -> Column:
        return F.expr(
            f"max(if({paths.kind()} = '{kind}', src_path, NULL)) AS {kind}_path"
        )

    problem = (
        F.when(F.col("static_path").isNull(), "no_static")
        .when(F.col("monthly_path").isNull(), "no_monthly")
        .otherwise("none")
    )
    folder_window = Window.partitionBy("folder")
    return (
        files.selectExpr(
            "src_path", f"{paths.folder()} AS folder", f"{paths.quarter()} AS quarter"
        )
        .where("quarter != ''")
        .groupBy("folder", "quarter")
        .agg(max_path("static"), max_path("monthly"))
        .select(
            "*",
            problem.alias("problem"),
            F.row_number().over(folder_window.orderBy("quarter")).alias("load_order"),
            F.bool_and(problem == "none").over(folder_window).alias("folder_loadable"),
        )
    )


def select_source_files(pairs: Sequence[Row], layout: Layout) -> list[SourceFile]:
    """Return the source files for one layout from the output of :func:`pair_files`."""
    candidates = (
        (pair[f"{layout.name}_path"], pair.folder + pair.quarter) for pair in pairs
    )
    return [SourceFile(path, batch) for path, batch in candidates if path is not None]


class Download:
    """The static and monthly file pairs in a set of download folders.

    The constructor raises if a quarter is missing a file, unless ``may_wait`` is set, in which case
    incomplete batches are listed in ``waiting``. ``shadowed`` lists files superseded by another copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        layouts: Layouts,
        may_wait: bool = False,
    ) -> None:
        self.spark = spark
        self.layouts = layouts
        files = list_files(spark, folders)
        pairs = collect_names(pair_files(files))
        if not pairs and not may_wait:
            raise IncompleteDownload(f"no data files in {', '.join(folders)}")
        problems = {pair.folder + pair.quarter: pair.problem for pair in pairs}
        self.waiting = sorted(
            batch for batch, problem in problems.items() if problem != "none"
        )
        if self.waiting and not may_wait:
            raise IncompleteDownload(
                "; ".join(f"{b}: {problems[b]}" for b in self.waiting)
            )
        self.batches = sorted(problems)
        self.files = {
            layout.name: select_source_files(pairs, layout) for layout in layouts
        }
        self.shadowed = (
            classify_files(files).where("verdict = 'shadowed'").select("src_path")
        )

    def book(self, strict: bool = True) -> LoanBook:
        """Read all pairs' loans. Malformed lines are skipped, or fail the job if ``strict``."""
        book = LoanBook(*(self._records(layout, strict) for layout in self.layouts))
        return book.of_batches(book.batches)

    def lines(self, batches: Collection[str]) -> DataFrame:
        """Read the lines of the static and monthly files for the given batches."""
        files = (file for layout_files in self.files.values() for file in layout_files)
        return self._lines([file for file in files if file.batch in batches])

    def load_into(
        self,
        table: Table,
        mode: WriteMode | Literal["resume"],
        quarantine: Table | None = None,
    ) -> list[str]:
        """Write the loans and return their batches. ``resume`` mode adds only missing batches.

        Without a quarantine table, the files are read once and a malformed line fails the load.
        With one, a first pass quarantines malformed lines. The quarantine is reset, appended to or
        replaced by batch, matching the target table.
        """
        if quarantine is not None:
            batches = set(self.batches) - set(
                table.finished_parts() if mode == "resume" else ()
            )
            malformed_df = get_malformed_lines(self.lines(batches), self.layouts)
            quarantine.write(
                malformed_df, "replace" if mode == "resume" else mode, batches
            )
        book = self.book(strict=quarantine is None)
        if mode == "resume":
            return resume(book, table)
        if mode == "replace":
            return reload(book, table)
        return load(book, table, create="Y" if mode == "reset" else "N")

    def account(self, table: Table) -> DataFrame:
        """Report each batch's status (loaded or waiting), line counts and loan table row counts."""
        line_counts = count_lines(
            classify_lines(self.lines(set(self.batches)), self.layouts)
        )
        status = f"if({in_list('batch', self.waiting)}, 'waiting', 'loaded') AS status"
        joined_df = line_counts.join(
            batch_totals(table).drop("run"), "batch", "left"
        ).fillna(0)
        return joined_df.selectExpr("batch", status, "* EXCEPT (batch)")

    def _records(self, layout: Layout, strict: bool) -> Records:
        files = self.files[layout.name]
        return Records(split_lines(self._lines(files), layout, strict), layout, files)

    def _lines(self, files: Sequence[SourceFile]) -> DataFrame:
        return _as_lines(
            self.spark.read.text([literally(f.path) for f in files], lineSep="\n")
        )


def open_quarantine(spark: SparkSession, path: str) -> Table:
    """Open the batch-partitioned table of malformed lines at ``path``, which need not exist yet."""
    return Table(spark, path, paths.batch(), order_by=["src_path"])


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from a folder's data files. Each must arrive as a single, complete file.

    The output has the ``release_lines`` schema, but ``line_id`` is null.
    """
    reader = spark.readStream.options(**STREAM_OPTIONS)
    lines = _as_lines(
        reader.text(literally(folder), lineSep="\n", pathGlobFilter="*.txt*")
    )
    return lines.where(f"{paths.quarter()} != ''").selectExpr(
        "bigint(NULL) AS line_id", "*"
    )


def _as_lines(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"{_logical_file_path(_DECODED_PATH)} AS src_path", "value AS line_text"
    )


def _logical_file_path(path_sql: str) -> str:
    """Build SQL that maps a part file to its logical file and leaves other paths unchanged."""
    parent_path_sql = f"regexp_replace({path_sql}, {_PART_FILE_PATTERN}, '$1')"
    return f"if(contains({path_sql}, '/part-'), {parent_path_sql}, {path_sql})"
