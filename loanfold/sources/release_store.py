"""Landing tables for release lines: one per layout, plus a quarantine for malformed lines."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loanfold.files import collect_names
from loanfold.functions import paths
from loanfold.functions.literals import in_list
from loanfold.layout import Layout, Layouts
from loanfold.operators.lines import get_malformed_lines, split_lines
from loanfold.operators.loan_table import LoanBook
from loanfold.operators.records import Records
from loanfold.sources.downloads import select_source_files, open_quarantine, pair_files
from loanfold.sources.table import Table


class ReleaseStore:
    """The batch-partitioned ``static``, ``monthly`` and ``quarantine`` tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str, layouts: Layouts) -> None:
        self.path = path
        self.layouts = layouts
        self.tables = {
            layout.name: Table(spark, f"{path}/{layout.name}", paths.batch())
            for layout in layouts
        }
        self.tables["quarantine"] = open_quarantine(spark, f"{path}/quarantine")

    @classmethod
    def new(cls, spark: SparkSession, base_dir: str, layouts: Layouts) -> ReleaseStore:
        """Create an empty store in a timestamped subdirectory, alongside those of earlier runs."""
        subdir = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return cls(spark, f"{base_dir}/{subdir}", layouts)

    def add(self, lines: DataFrame, run_id: int | None = None) -> list[str]:
        """Append each line to exactly one table and return the affected batches.

        Retrying with the same ``run_id`` is idempotent: tables that have the run are skipped.
        """
        batches = self.tables["quarantine"].parts_in(
            lines.select("src_path").distinct()
        )
        outputs = {layout.name: split_lines(lines, layout) for layout in self.layouts}
        outputs["quarantine"] = get_malformed_lines(lines, self.layouts)
        for name, df in outputs.items():
            if not self.tables[name].has_run(run_id):
                self.tables[name].write(df, "append", batches, run_id)
        return batches

    def book(self, batches: Sequence[str] | None = None) -> LoanBook:
        """Return the loans from well-formed lines, optionally filtered to the given batches."""
        static, monthly = (
            Records(self.tables[layout.name].read(batches), layout)
            for layout in self.layouts
        )
        return LoanBook(static, monthly)

    def book_of_chosen_files(self, batches: Sequence[str]) -> LoanBook:
        """Like :meth:`book`, but use only the last file by name for each batch and kind."""
        path_dfs = (
            table.read(batches).select("src_path") for table in self.tables.values()
        )
        pairs = collect_names(pair_files(reduce(DataFrame.union, path_dfs).distinct()))

        def read_records(layout: Layout) -> Records:
            files = select_source_files(pairs, layout)
            path_filter = in_list("src_path", (file.path for file in files))
            return Records(
                self.tables[layout.name].read(batches).where(path_filter), layout, files
            )

        return LoanBook(*map(read_records, self.layouts))

    def verdicts(self) -> DataFrame:
        """Return each stored line's parse status, field count and, if well-formed, field values."""
        valid_dfs = [
            self.tables[layout.name]
            .read()
            .selectExpr(
                "line_id",
                "src_path",
                f"'{layout.name}' AS layout",
                "'ok' AS verdict",
                f"{len(layout.fields)} AS n_fields",
                f"array({', '.join(layout.field_names)}) AS fields",
            )
            for layout in self.layouts
        ]
        quarantine_df = self.tables["quarantine"].read()
        quarantine_cols = (
            "line_id",
            "src_path",
            "layout",
            "reason",
            "n_fields",
            "NULL",
        )
        return reduce(
            DataFrame.union, [*valid_dfs, quarantine_df.selectExpr(*quarantine_cols)]
        )
