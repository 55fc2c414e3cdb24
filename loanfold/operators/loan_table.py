"""The loan table: one row per static row, joined with the loan's aggregated monthly rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfold.functions import paths
from loanfold.functions.loans import LOAN_KEY_COLUMNS, bucket
from loanfold.functions.months import payment_age
from loanfold.operators.dictionary import field_metadata
from loanfold.operators.fold import (
    AGGREGATED_COLUMNS,
    FORECLOSURE_COLUMNS,
    HISTORY_MEMBERS,
    MAX_AGG_COLUMNS,
    MODIFICATION_COLUMNS,
    HistoryAggregate,
    failure_counts,
    aggregate_by_loan,
)
from loanfold.operators.joins import skew_aware_join
from loanfold.operators.records import Records

QUALITY_COLUMNS = ("qa", "all_fail")

# Columns derived from a cleaned static row, as (input field, SQL expression).
DERIVED_STATIC_COLUMNS = {
    "zip3": ("zip", "substr(zip, 1, 3)"),
    "bucket": ("ln_id", bucket()),
    "standard": ("file_static", paths.standard_flag("file_static")),
}

# The struct fields of each array column. A stored history entry also has the loan's age, which
# depends on the static row.
NESTED_FIELDS = {
    "monthly": (*HISTORY_MEMBERS[:-2], "age_fp_dt", *HISTORY_MEMBERS[-2:]),
    "mod": ("mod_month", "mod_c_loss", "step_mod"),
    "qa": ("field", "cnt_fail"),
}
ARRAY_COMMENTS = {
    "monthly": "The loan's monthly rows in month order",
    "mod": "The loan's modification events in month order",
    "qa": "The fields that failed validation",
}

# Comments for the columns and nested fields that are not defined in a layout.
COLUMN_COMMENTS = {
    "zip3": "First three digits of the postal code",
    "bucket": "Stable group from 0 to 19, from the loan id, for samples and holdouts",
    "standard": "Y for the standard data set, N for the non-standard one",
    "age_fp_dt": "Age in months, 1 at the first payment; -1000 if that month is missing",
    "fcl_month": "Month of the last foreclosure event; 1970-01-01 if there is none",
    "mod_month": "Month of the modification event",
    "field": "Name of a field that failed validation",
    "cnt_fail": "Number of the loan's rows in which the field failed",
    "all_fail": "Failed static fields, and monthly fields that failed in every month",
}


class LoanSource(Protocol):
    """A source of loan table rows for reports, backed by the raw files or the stored table."""

    def select(self, *columns: str, **history_aggs: HistoryAggregate) -> DataFrame:
        """Return the given columns and history aggregates for each row of the loan table."""


@dataclass(frozen=True)
class StoredLoans:
    """Loans read from a materialized loan table. Aggregates use each row's stored history."""

    table: DataFrame

    def select(self, *columns: str, **history_aggs: HistoryAggregate) -> DataFrame:
        history_exprs = (
            agg.from_history.alias(name) for name, agg in history_aggs.items()
        )
        return self.table.select(*columns, *history_exprs)


@dataclass(frozen=True)
class LoanBook:
    """Loans built from raw static and monthly rows. Only the requested columns are computed.

    A loan is included if it appears in both files of its batch, with one row per static row.
    """

    static: Records
    monthly: Records

    @property
    def batches(self) -> list[str]:
        """The batches that have both static and monthly files, sorted by quarter, then folder."""
        complete = self.static.batches & self.monthly.batches
        return sorted(complete, key=paths.quarter_and_folder)

    def of_batches(self, batches: Iterable[str]) -> LoanBook:
        selected = set(batches)
        return LoanBook(
            self.static.of_batches(selected), self.monthly.of_batches(selected)
        )

    def for_both_layouts(self, report: Callable[[Records], DataFrame]) -> DataFrame:
        """Run a report on the static and monthly rows and union the results, adding ``layout``."""
        static_df, monthly_df = (
            report(records).selectExpr(f"'{records.layout.name}' AS layout", "*")
            for records in (self.static, self.monthly)
        )
        return static_df.unionByName(monthly_df)

    @property
    def columns(self) -> list[str]:
        """The columns of the loan table, in order."""
        replacements = {"zip": ["zip3"], "ln_id": ["ln_id", "bucket"]}
        static = [
            c
            for name in self.static.layout.by_name
            for c in replacements.get(name, [name])
        ]
        return [
            *static,
            "standard",
            "monthly",
            *MAX_AGG_COLUMNS,
            *FORECLOSURE_COLUMNS,
            *MODIFICATION_COLUMNS,
            *QUALITY_COLUMNS,
        ]

    def table(self) -> DataFrame:
        """Build the full loan table with comment and rule metadata on columns and nested fields."""
        fields = self.static.layout.by_name | self.monthly.layout.by_name
        metadata = {
            name: {"comment": comment} for name, comment in COLUMN_COMMENTS.items()
        }
        metadata |= {name: field_metadata(field) for name, field in fields.items()}
        arrays = {
            name: _with_nested_field_comments(name, metadata) for name in NESTED_FIELDS
        }
        metadata |= {
            name: {"comment": comment} for name, comment in ARRAY_COMMENTS.items()
        }
        columns = (
            arrays.get(n, F.col(n)).alias(n, metadata=metadata[n]) for n in self.columns
        )
        return self.select(*self.columns).select(*columns)

    def per_loan(self, *columns: str, **history_aggs: HistoryAggregate) -> DataFrame:
        """Return one row per loan with the requested aggregated and data quality columns."""
        loans = self._folded(columns, history_aggs)
        if _needs_quality(columns):
            loans = _with_quality(
                loans.join(
                    aggregate_by_loan(self.static, count_failures=True),
                    list(LOAN_KEY_COLUMNS),
                )
            )
        return loans.selectExpr(
            "batch", "ln_id", *(f"`{name}`" for name in (*columns, *history_aggs))
        )

    def select(self, *columns: str, **history_aggs: HistoryAggregate) -> DataFrame:
        agg_columns = [
            column
            for column in columns
            if column in AGGREGATED_COLUMNS or column in QUALITY_COLUMNS
        ]
        static_columns = [column for column in columns if column not in agg_columns]
        if "monthly" not in columns:
            # Spark estimates the static side from compressed file sizes scaled by column pruning.
            # Without the hint it would broadcast millions of rows for every task to hold.
            static_df = self._static_rows(static_columns).hint("merge")
            joined_df = skew_aware_join(
                static_df, self.per_loan(*agg_columns, **history_aggs), LOAN_KEY_COLUMNS
            )
        else:
            # Collecting a history already moves the whole loan to one task. Count the static
            # failures there with a window, so both file types are read and shuffled only once.
            layout = self.static.layout
            qa_column = failure_counts(
                layout, over=f"OVER (PARTITION BY {', '.join(LOAN_KEY_COLUMNS)})"
            )
            static_df = self._static_rows(static_columns, layout.fallible_names).select(
                "*", qa_column
            )
            joined_df = _with_quality(
                static_df.join(
                    self._folded([*agg_columns, *QUALITY_COLUMNS], history_aggs),
                    list(LOAN_KEY_COLUMNS),
                )
            )
        return joined_df.selectExpr(
            *(f"`{name}`" for name in (*columns, *history_aggs))
        )

    def _folded(
        self, columns: Sequence[str], history_aggs: Mapping[str, HistoryAggregate]
    ) -> DataFrame:
        agg_columns = [column for column in columns if column in AGGREGATED_COLUMNS]
        return aggregate_by_loan(
            self.monthly,
            agg_columns,
            history_aggs,
            count_failures=_needs_quality(columns),
        )

    def _static_rows(
        self, columns: list[str], flagged: Sequence[str] = ()
    ) -> DataFrame:
        derived = {
            name: DERIVED_STATIC_COLUMNS[name][1]
            for name in columns
            if name in DERIVED_STATIC_COLUMNS
        }
        inputs = [
            DERIVED_STATIC_COLUMNS[name][0] if name in derived else name
            for name in columns
        ]
        df = self.static.cleaned(*LOAN_KEY_COLUMNS, *inputs, flagged=flagged)
        return df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in derived.items())
        )


def age_in_table(month: Column | str) -> Column:
    """Return a loan table row's age in ``month``, or -1000 if it has no first payment month."""
    age = F.when(F.year("fp_dt") > 1990, payment_age("fp_dt", month))
    return age.otherwise(-1000).cast("bigint")


def _needs_quality(columns: Sequence[str]) -> bool:
    return any(column in QUALITY_COLUMNS for column in columns)


def _with_quality(loans: DataFrame) -> DataFrame:
    all_failed = "filter(monthly_qa, qa -> qa.cnt_fail = monthly_rows)"
    return loans.selectExpr(
        "*",
        "concat(static_qa, monthly_qa) AS qa",
        f"concat(static_qa, {all_failed}).field AS all_fail",
    )


def _with_nested_field_comments(
    column: str, metadata: dict[str, dict[str, str]]
) -> Column:
    """Attach field metadata to an array of structs, and add the loan age to history entries."""

    def build_struct(entry: Column) -> Column:
        def build_field(name: str) -> Column:
            value = age_in_table(entry["month"]) if name == "age_fp_dt" else entry[name]
            return value.alias(name, metadata=metadata[name])

        return F.struct(*map(build_field, NESTED_FIELDS[column]))

    return F.transform(column, build_struct)
