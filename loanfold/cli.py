"""Command-line interface for loading downloads, inspecting the loan table and running jobs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanfold.files import collect_names
from loanfold.jobs import discover_jobs
from loanfold.layout import Layouts, SpecError
from loanfold.mortgage_layouts import lenient_layouts
from loanfold.operators.dictionary import describe
from loanfold.operators.loading import open_loan_table
from loanfold.operators.lookup import LoanFinder
from loanfold.session import build_session
from loanfold.sources.data_folder import AS_OF_SETTING, DataFolder
from loanfold.sources.downloads import Download, IncompleteDownload, open_quarantine
from loanfold.sources.specs import layouts_with_areas
from loanfold.sources.table import parse_write_mode

ROWS_SHOWN = 100


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanfold").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        AnalysisException,
        FileNotFoundError,
        IncompleteDownload,
        SpecError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _load(options: Namespace) -> None:
    """Load file pairs from download directories into a loan table."""
    spark = build_session()
    download = Download(
        spark, options.dir, _get_layouts(spark, options), options.may_wait
    )
    table = open_loan_table(spark, options.table)
    if options.name:
        table.publish(options.name)
    quarantine = (
        open_quarantine(spark, options.quarantine) if options.quarantine else None
    )
    batches = download.load_into(
        table, options.mode or parse_write_mode(options.create), quarantine
    )
    LoanFinder(table).update_index()
    for (path,) in sorted(collect_names(download.shadowed)):
        print(f"skipped {path}: there is a later copy")
    for batch in download.waiting:
        print(f"{batch} waits for its other file")
    print(f"loaded {len(batches)} batches into {table.path}")


def _get_layouts(spark: SparkSession, options: Namespace) -> Layouts:
    if options.specs:
        return DataFolder(spark, options.specs, options.as_of).layouts
    if options.areas:
        return layouts_with_areas(spark, options.areas, options.as_of)
    return lenient_layouts(options.as_of)


def _describe(options: Namespace) -> None:
    """List each loan table column with its type, comment, valid values and missing-value sentinel."""
    loans_df = open_loan_table(build_session(), options.table).read()
    _write_or_show(describe(loans_df, with_rules=True), options)


def _find(options: Namespace) -> None:
    """Look up loans by id in a loan table."""
    _write_or_show(
        LoanFinder(open_loan_table(build_session(), options.table)).find(options.ids),
        options,
    )


def _query(options: Namespace) -> None:
    """Run a Spark SQL query against a stored table, registered as the temp view 'loans'."""
    spark = build_session()
    open_loan_table(spark, options.table).read().createOrReplaceTempView("loans")
    _write_or_show(spark.sql(options.sql), options)


def _jobs(_: Namespace) -> None:
    """List the available jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run a named job on a directory of raw tables."""
    job = discover_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    spark = build_session({AS_OF_SETTING: str(options.as_of)})
    _write_or_show(
        job(
            spark,
            options.data,
            **({"output_dir": options.store} if accepts_output_dir else {}),
        ),
        options,
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.out:
        df.write.parquet(options.out)
    else:
        df.show(ROWS_SHOWN, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loanfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    load_parser = add_command("load", _load)
    describe_parser = add_command("describe", _describe)
    find_parser = add_command("find", _find)
    query_parser = add_command("query", _query)
    run_parser = add_command("run", _run)
    add_command("jobs", _jobs)

    load_parser.add_argument(
        "--dir", nargs="+", required=True, help="folders with the text files"
    )
    load_parser.add_argument(
        "--quarantine", help="keep malformed lines here instead of failing"
    )
    load_parser.add_argument(
        "--may-wait", action="store_true", help="skip quarters that lack a file"
    )
    load_parser.add_argument(
        "--name", help="also show the table under this name in the catalog"
    )
    rules_group = load_parser.add_mutually_exclusive_group(required=True)
    rules_group.add_argument(
        "--specs", help="folder with the tables field_specs and field_levels"
    )
    rules_group.add_argument(
        "--areas", help="JSON file with the legal codes of msa_d and zip"
    )
    rules_group.add_argument(
        "--any-area", action="store_true", help="check those codes by shape only"
    )
    mode_group = load_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--create", default="Y", help="Y resets the table, anything else appends"
    )
    for mode, help_text in (
        ("resume", "load what the table lacks"),
        ("replace", "load reissues"),
    ):
        mode_group.add_argument(
            f"--{mode}", dest="mode", action="store_const", const=mode, help=help_text
        )
    find_parser.add_argument("ids", nargs="+", metavar="id")
    query_parser.add_argument("sql")
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder with the raw tables")
    run_parser.add_argument(
        "--store", help="where the job keeps its table, model or stream"
    )

    for subparser in (load_parser, describe_parser, find_parser, query_parser):
        subparser.add_argument(
            "--table", required=True, help="folder of the loan table"
        )
    for subparser in (describe_parser, find_parser, query_parser, run_parser):
        subparser.add_argument(
            "--out", help="write the result to this new Parquet folder"
        )
    for subparser in (load_parser, run_parser):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="the day that dates may not lie beyond; today unless given",
        )
    return parser
