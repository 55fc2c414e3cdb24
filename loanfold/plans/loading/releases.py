"""Ingest a release: discover its files, parse its lines and detect changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions import paths
from loanfold.functions.loans import LOAN_KEY_COLUMNS, loan_key
from loanfold.layout import Layouts
from loanfold.mortgage_layouts import lenient_layouts
from loanfold.operators.lines import count_lines
from loanfold.operators.loading import batch_totals, load, open_loan_table, reload
from loanfold.operators.records import Records
from loanfold.session import materialize, resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.downloads import classify_files, pair_files
from loanfold.sources.release_store import ReleaseStore
from loanfold.sources.table import Table


def source_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every file in a listing of the download folders.

    Downloads contain guides, checksums and duplicate files alongside the data. The verdict
    indicates whether a load would read the file or why it would be skipped.
    """
    return classify_files(DataFolder(spark, data_dir).table("source_files"))


def pair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the static and monthly files for each quarter in a listing.

    A load rejects a folder with an incomplete pair. This check reports in advance which files are
    missing and the order in which the quarters would be loaded.
    """
    return pair_files(DataFolder(spark, data_dir).table("source_files"))


def release_parse_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a release's lines to one table per layout, quarantining malformed lines.

    A malformed line should neither fail the release nor be silently dropped. The result is read
    back from all three tables: every line with its verdict, and its fields if it is well formed.
    """
    store = ReleaseStore(
        spark, resolve_output_dir(spark, output_dir, "release"), lenient_layouts()
    )
    store.add(DataFolder(spark, data_dir).table("release_lines"))
    return store.verdicts()


def find_changed_loans(old: Records, new: Records) -> DataFrame:
    """Return loans whose sets of cleaned rows differ, within the batches common to both inputs.

    Only the files in those batches are validated, so a small reissue is cheap to compare.
    """
    common_batches = old.batches & new.batches
    raw_cols = ["src_path", *old.layout.field_names]
    tagged_dfs = [
        records.of_batches(common_batches).rows.select(
            *raw_cols, F.lit(is_new).alias("is_new")
        )
        for records, is_new in ((old, False), (new, True))
    ]
    compare_cols = ["batch", *old.layout.field_names]
    versions_df = (
        Records(tagged_dfs[0].union(tagged_dfs[1]), old.layout)
        .cleaned(*compare_cols, "is_new")
        .groupBy(*compare_cols)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
    )
    change_type = F.when(~F.bool_or("in_old"), "added").when(
        ~F.bool_or("in_new"), "removed"
    )
    loans_df = versions_df.groupBy("batch", "ln_id").agg(
        change_type.otherwise("changed").alias("change"),
        F.count_if(~F.col("in_new")).alias("only_old"),
        F.count_if(~F.col("in_old")).alias("only_new"),
    )
    return loans_df.where("only_old + only_new > 0")


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the loans that a reissue would add, remove or change.

    Rows are compared as sets after cleaning, so differences in padding, number formats, row order
    or duplicates are not reported as changes.
    """
    data = DataFolder(spark, data_dir)
    release = data.release
    return data.book.for_both_layouts(
        lambda old: find_changed_loans(old, getattr(release, old.layout.name))
    )


def apply_release(lines_df: DataFrame, layouts: Layouts, table: Table) -> DataFrame:
    """Load a release's complete batches, replacing existing ones, and reconcile every line.

    Lines are stored under the table's ``releases`` folder, with malformed lines quarantined. A
    ``lost`` table there keeps the previous rows of loans dropped only because of a malformed line.
    """
    release = ReleaseStore.new(table.spark, f"{table.path}/releases", layouts)
    release.add(lines_df)
    book = release.book()
    existing_df = table.read(book.batches).withColumn("batch", F.expr(table.part_of))
    missing_df = _find_missing_loans(existing_df, release)
    lost_df = existing_df.join(
        missing_df.where("lost"), list(LOAN_KEY_COLUMNS), "left_semi"
    ).select(existing_df.columns)
    Table(table.spark, f"{release.path}/lost").write(lost_df)
    reload(book, table)

    missing_counts_df = missing_df.groupBy("batch").agg(
        F.expr("count_if(NOT lost) AS withdrawn_loans"),
        F.expr("count_if(lost) AS lost_loans"),
    )
    status_expr = """CASE
        WHEN bad_lines IS NULL THEN 'kept'
        WHEN static_lines > 0 AND monthly_lines > 0 THEN 'loaded'
        ELSE 'waiting'
    END AS status"""
    summary_df = (
        count_lines(release.verdicts())
        .join(batch_totals(table), "batch", "full")
        .join(missing_counts_df, "batch", "left")
        .selectExpr("batch", status_expr, "run", "* EXCEPT (batch, run)")
    )
    return summary_df.fillna(0, [name for name in summary_df.columns if name != "run"])


def _find_missing_loans(existing_df: DataFrame, release: ReleaseStore) -> DataFrame:
    """Return the existing loans that a release would not reload, each with a ``lost`` flag.

    A loan is lost rather than withdrawn if its batch has a malformed line and its id still appears
    in any line of that batch. Malformed lines have no parsed fields, so any token may be an id.
    """
    static_df, monthly_df, quarantine_df = (
        table.read() for table in release.tables.values()
    )
    static_df, monthly_df = (
        df.select(*loan_key()).distinct() for df in (static_df, monthly_df)
    )
    tokens = F.explode_outer(F.regexp_extract_all("line_text", F.lit(r'[^|,"\r]+'), 0))
    candidates_df = quarantine_df.select(
        F.expr(paths.batch()).alias("batch"), tokens.alias("piece")
    )
    candidates_df = candidates_df.select("batch", F.trim("piece").alias("ln_id"))
    referenced_df = (
        static_df.union(monthly_df)
        .union(candidates_df)
        .distinct()
        .withColumn("lost", F.lit(True))
    )
    possibly_lost_df = referenced_df.join(
        candidates_df.select("batch").distinct(), "batch", "left_semi"
    )
    missing_df = existing_df.select("batch", "ln_id").subtract(
        static_df.intersect(monthly_df)
    )
    return materialize(
        missing_df.join(possibly_lost_df, list(LOAN_KEY_COLUMNS), "left").fillna(False),
        "vanished-loans",
    )


def release_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a release to the loan table, replacing reissued batches and adding new ones.

    If the table does not exist, it is first built from the raw tables. Each batch is reported as
    ``loaded``, ``waiting`` (one file of the pair is missing) or ``kept`` (not in the release), with
    its line counts, control totals and the run that wrote it. Loans withdrawn by the publisher are
    counted separately from loans lost to a malformed line.
    """
    data = DataFolder(spark, data_dir)
    table = open_loan_table(spark, resolve_output_dir(spark, output_dir, "loans"))
    if not table.exists():
        load(data.book, table)
    return apply_release(data.table("release_lines"), data.layouts, table)
