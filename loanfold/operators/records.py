"""Validate raw text rows and parse them into typed columns using a layout, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfold.files import collect_names
from loanfold.functions import cells, paths
from loanfold.functions.literals import in_list
from loanfold.functions.loans import LOAN_KEY_COLUMNS
from loanfold.layout import CELL_PATTERNS, FieldSpec, Layout
from loanfold.operators.joins import skew_aware_join

# Whole-stage codegen puts an entire projection into one method, and the JVM does not JIT-compile
# methods larger than 8,000 bytes. With more fields than this it would run several times slower.
MAX_FUSED_FIELDS = 12

CellReader = Callable[[FieldSpec, date], str]


def failed_flag(name: str) -> str:
    return f"{name}_failed"


class SourceFile(NamedTuple):
    path: str
    batch: str


@dataclass(frozen=True)
class Records:
    """Raw rows (``src_path`` and one string column per field) and the layout used to parse them.

    The validation methods take the columns to select: raw fields, derived fields, ``batch`` or any
    other input column. Only the fields required for those columns are read and validated.

    Spark pushes a filter on a validated column below the validation and re-parses the cell for
    every predicate. For numbers and dates, conditional aggregation is much cheaper.
    """

    rows: DataFrame
    layout: Layout
    known_files: Sequence[SourceFile] | None = None

    @cached_property
    def files(self) -> Sequence[SourceFile]:
        """The source files of the rows. Scans ``src_path`` unless ``known_files`` is set."""
        if self.known_files is not None:
            return self.known_files
        files_df = (
            self.rows.select("src_path")
            .distinct()
            .selectExpr("src_path", paths.batch())
        )
        return [SourceFile(*row) for row in collect_names(files_df)]

    @property
    def batches(self) -> set[str]:
        return {file.batch for file in self.files}

    def where(self, condition: Column | str) -> Records:
        """Filter the rows by a condition on their raw columns."""
        return Records(self.rows.where(condition), self.layout)

    def of_batches(self, batches: Collection[str]) -> Records:
        """Filter to the given batches, using predicate pushdown to skip the other files."""
        files = [file for file in self.files if file.batch in batches]
        if len(files) == len(self.files):
            return self
        path_filter = in_list("src_path", (file.path for file in files))
        return Records(self.rows.where(path_filter), self.layout, files)

    def matching(self, keys_df: DataFrame) -> Records:
        """Semi-join on the cleaned key to a table of distinct keys, such as loans or loan-months.

        Unmatched rows are dropped before their remaining fields are validated.
        """
        return self._joined(keys_df, "left_semi")

    def not_matching(self, keys_df: DataFrame) -> Records:
        return self._joined(keys_df, "left_anti")

    def of_loans_with(self, field: str, *codes: str) -> Records:
        """Return all rows of loans that have one of ``codes`` in ``field`` in at least one row."""
        matched_df = self.accepted(*LOAN_KEY_COLUMNS, field).where(
            F.col(field).isin(*codes)
        )
        return self.matching(matched_df.select(*LOAN_KEY_COLUMNS).distinct())

    def cleaned_sql(self, name: str) -> str:
        """Return the SQL expression for a raw row's ``batch`` or a raw field's cleaned value."""
        if name == "batch":
            return paths.batch()
        field = self.layout.by_name[name]
        return cells.coalesce_missing(
            field, cells.accepted_value(field, self.layout.as_of)
        )

    def keyed(self, *names: str) -> DataFrame:
        """Add the cleaned ``batch``, ``ln_id`` or ``month`` to the raw rows as ``key_<name>``."""
        return self.rows.selectExpr(
            "*", *(f"{self.cleaned_sql(n)} AS key_{n}" for n in names)
        )

    def accepted(self, *names: str) -> DataFrame:
        """Select typed values with defaults applied, null exactly where validation failed."""
        return self._validated(names).selectExpr(
            *(f"`{name}`" for name in dict.fromkeys(names))
        )

    def cleaned(self, *names: str, flagged: Sequence[str] = ()) -> DataFrame:
        """Select non-null values, replacing invalid ones with the field's missing-value sentinel.

        Each field in ``flagged`` adds a boolean ``<field>_failed`` column.
        """
        return self._validated([*names, *flagged]).selectExpr(
            *map(self._cleaned, dict.fromkeys(names)),
            *(f"`{name}` IS NULL AS {failed_flag(name)}" for name in flagged),
        )

    def checked(self, *names: str) -> DataFrame:
        """Select values safe for arithmetic: invalid values and the date 1970-01-01 become null."""
        return self._validated(names).selectExpr(
            *map(self._checked, dict.fromkeys(names))
        )

    def staged(self, *leading_cols: str) -> DataFrame:
        """Select all cleaned fields plus ``qa_<layout>``: failures like ``:upb:dq:``, or empty."""
        names = [*leading_cols, *self.layout.by_name]
        failed_expr = self._failed_names()
        return self._validated(names).selectExpr(
            *map(self._cleaned, names),
            f"if({failed_expr} = '', '', concat(':', {failed_expr}, ':')) AS qa_{self.layout.name}",
        )

    def staged_with_nulls(self, *leading_cols: str) -> DataFrame:
        """Select all fields as in ``checked``, plus ``failed``: an array of failed field names."""
        names = [*leading_cols, *self.layout.by_name]
        failed_expr = self._failed_names()
        return self._validated(names).selectExpr(
            *map(self._checked, names),
            f"if({failed_expr} = '', array(), split({failed_expr}, ':')) AS failed",
        )

    def each_cell(
        self, reader: CellReader, fields: Sequence[FieldSpec], *raw_cols: str
    ) -> DataFrame:
        """Select the given raw columns and apply ``reader`` to each field's cell."""
        exprs = {field.name: reader(field, self.layout.as_of) for field in fields}
        if len(fields) > MAX_FUSED_FIELDS:
            cheapest_field = min(
                fields, key=lambda f: (f.kind in CELL_PATTERNS, f.default is None)
            )
            exprs[cheapest_field.name] = _force_split_codegen(
                exprs[cheapest_field.name]
            )
        aliased_exprs = (f"{expr} AS `{name}`" for name, expr in exprs.items())
        return self._with_code_tables(fields).selectExpr(*raw_cols, *aliased_exprs)

    def statuses(self, first_col: str, *other_cols: str) -> DataFrame:
        """Select the given raw columns plus ``statuses``: one status letter per field, in order."""
        layout = self.layout
        status_exprs = (
            cells.cell_status_code(field, layout.as_of) for field in layout.fields
        )
        return self._with_code_tables(layout.fields).selectExpr(
            f"{_force_split_codegen(f'`{first_col}`')} AS `{first_col}`",
            *(f"`{name}`" for name in other_cols),
            f"concat({', '.join(status_exprs)}) AS statuses",
        )

    def _with_code_tables(self, fields: Sequence[FieldSpec]) -> DataFrame:
        """Left-join the raw rows to the code lookup table of each field that has one."""
        df = self.rows
        for field in fields:
            if field.code_table is not None:
                match_col = cells.code_match_column(field)
                codes_df = field.code_table.selectExpr(
                    f"code AS {match_col}"
                ).distinct()
                df = df.join(
                    codes_df,
                    F.expr(f"{cells.trim_cell(field.name)} <=> {match_col}"),
                    "left",
                )
        return df

    def _joined(self, keys_df: DataFrame, how: str) -> Records:
        join_keys = [f"key_{name}" for name in keys_df.columns]
        joined_df = skew_aware_join(
            self.keyed(*keys_df.columns), keys_df.toDF(*join_keys), join_keys, how
        )
        return Records(joined_df.drop(*join_keys), self.layout)

    def _validated(self, names: Sequence[str]) -> DataFrame:
        """Return the validated values of the named columns and the inputs they are derived from."""
        required, derived = dict.fromkeys(names), []
        for field in reversed(self.layout.derived):
            if field.name in required:
                del required[field.name]
                required.update(dict.fromkeys(field.inputs))
                derived.insert(0, field)
        fields = [field for field in self.layout.fields if field.name in required]
        passthrough_exprs = (
            _passthrough_expr(name)
            for name in required
            if name not in self.layout.by_name
        )
        df = self.each_cell(cells.accepted_value, fields, *passthrough_exprs)
        if not derived:
            return df
        return df.selectExpr(
            "*", *(f"{field.sql} AS `{field.name}`" for field in derived)
        )

    def _cleaned(self, name: str) -> str:
        field = self.layout.by_name.get(name)
        if field is None or not field.can_fail:
            return f"`{name}`"
        return f"{cells.coalesce_missing(field, f'`{name}`')} AS `{name}`"

    def _checked(self, name: str) -> str:
        field = self.layout.by_name.get(name)
        if field is None or field.kind != "date":
            return f"`{name}`"
        return f"if(`{name}` = DATE '1970-01-01', NULL, `{name}`) AS `{name}`"

    def _failed_names(self) -> str:
        exprs = [
            f"if(`{name}` IS NULL, '{name}', NULL)"
            for name in self.layout.fallible_names
        ]
        return f"concat_ws(':', {', '.join(exprs or ['NULL'])})"


def _passthrough_expr(name: str) -> str:
    return f"{paths.batch()} AS batch" if name == "batch" else f"`{name}`"


def _force_split_codegen(expr: str) -> str:
    """Wrap an expression in a no-op so its projection compiles to one small method per field.

    Spark does this for any projection containing a lambda, regardless of session config. It also
    disables subexpression elimination within this column, so the expression should be cheap.
    """
    return f"coalesce({expr}, transform(array(NULL), nothing -> nothing)[0])"
