"""Aggregate each loan's monthly rows into a single row with one shuffle.

All aggregates support map-side partial aggregation. Only ``monthly`` and ``mod`` grow with the
loan's row count, because they collect those rows; all other columns take constant space, however
many rows share an id. A loan is never split across rows, so a history that exceeds Spark's 2 GB
row size limit (about ten million entries) fails the job.

Finding a loan's last entry takes an extra shuffle to keep the sorts small.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfold.functions.literals import string_array
from loanfold.functions.loans import (
    LOAN_KEY_COLUMNS,
    STATUS_FIELDS,
    FieldGetter,
    is_default,
)
from loanfold.layout import Layout
from loanfold.operators.records import Records, failed_flag
from loanfold.operators.spread import repartition_by_input_size

# The struct fields of a history entry. Entries sort by these fields in this order, so tie-breaking
# is independent of input order.
HISTORY_MEMBERS = tuple(
    "month upb dq reo age r_term_lgl mod zb cur_rate defrl pay_pl dq_dis int_upb accr_int "
    "e_ltv bap".split()
)
MAX_AGG_COLUMNS = ("lp_dt", "defect_dt", "zb_dt", "zb_upb", "file_monthly")
FORECLOSURE_AMOUNTS = tuple(
    "fcl_pro_net fcl_pro_mi fcl_pro_mw fcl_exp fcl_l_exp fcl_p_exp fcl_taxes fcl_m_exp "
    "fcl_loss".split()
)
FORECLOSURE_COLUMNS = ("fcl_month", *FORECLOSURE_AMOUNTS)
MODIFICATION_COLUMNS = ("mod_t_loss", "mod")


def is_foreclosure(value: Callable[[str], str] = str) -> str:
    """Return a SQL predicate for rows whose loss, expenses or total proceeds are nonzero."""
    proceeds = f"double({value('fcl_pro_net')}) + {value('fcl_pro_mi')} + {value('fcl_pro_mw')}"
    return f"({value('fcl_loss')} != 0 OR {value('fcl_exp')} != 0 OR {proceeds} != 0)"


def is_modification(value: Callable[[str], str] = str) -> str:
    """Return a SQL predicate for rows with a modification cost or a step-rate modification."""
    has_cost = f"{value('mod_t_loss')} != 0 OR {value('mod_c_loss')} != 0"
    return f"({has_cost} OR {value('step_mod')} = 'Y')"


_FORECLOSURE_INPUTS = ("month", *FORECLOSURE_AMOUNTS)
_MODIFICATION_INPUTS = ("month", "mod_c_loss", "step_mod", "mod_t_loss")

# The structs a row can contribute to its loan, as (fields, condition). They are built before the
# sort-based aggregation so that rows without events take little space in the sort.
_ROW_STRUCTS = {
    "_entry": (HISTORY_MEMBERS, "true"),
    "_foreclosure": (_FORECLOSURE_INPUTS, is_foreclosure()),
    "_modification": (_MODIFICATION_INPUTS, is_modification()),
}
_MODIFICATIONS_SQL = "sort_array(collect_list(_modification))"
_MOD_ENTRY_SQL = (
    "struct(e.month AS mod_month, e.mod_c_loss AS mod_c_loss, e.step_mod AS step_mod)"
)

# Maps each available output column to its cleaned input fields and aggregate expression.
AGGREGATED_COLUMNS: dict[str, tuple[tuple[str, ...], str]] = {
    "monthly": (HISTORY_MEMBERS, "sort_array(collect_list(_entry))"),
    **{name: ((name,), f"max({name})") for name in MAX_AGG_COLUMNS},
    "fcl_month": (
        _FORECLOSURE_INPUTS,
        "coalesce(max(_foreclosure).month, DATE '1970-01-01')",
    ),
    **{
        name: (_FORECLOSURE_INPUTS, f"coalesce(max(_foreclosure).{name}, 0f)")
        for name in FORECLOSURE_AMOUNTS
    },
    "mod_t_loss": (_MODIFICATION_INPUTS, "coalesce(max(_modification).mod_t_loss, 0f)"),
    "mod": (
        _MODIFICATION_INPUTS,
        f"transform({_MODIFICATIONS_SQL}, e -> {_MOD_ENTRY_SQL})",
    ),
}

EntryPredicate = Callable[[FieldGetter], Column]


@dataclass(frozen=True)
class HistoryAggregate:
    """An aggregate over a loan's history, defined by two equivalent expressions.

    ``from_rows`` aggregates the cleaned monthly rows without materializing the history;
    ``from_history`` reads the ``monthly`` array of a stored loan. ``sorts`` is true if
    ``from_rows`` requires a sort-based aggregation.
    """

    members: tuple[str, ...]
    from_rows: Column
    from_history: Column
    sorts: bool = False


def any_entry(predicate: EntryPredicate, *fields: str) -> HistoryAggregate:
    """Build an aggregate that checks whether any entry matches a predicate on ``fields``."""
    return HistoryAggregate(
        fields,
        F.bool_or(predicate(F.col)),
        F.exists("monthly", lambda entry: predicate(entry.getField)),
    )


def ever_defaulted() -> HistoryAggregate:
    """Flag loans that were ever three payments delinquent, repossessed or liquidated."""
    return any_entry(is_default, *STATUS_FIELDS)


def last_entry(
    *fields: str, where: EntryPredicate = lambda _: F.lit(True)
) -> HistoryAggregate:
    """Build an aggregate that returns the last entry matching ``where``, or null if none does.

    The entry contains at least ``fields``. Fields that follow all of these in the sort order
    cannot affect the result and are not read.
    """
    sort_fields = HISTORY_MEMBERS[: max(map(HISTORY_MEMBERS.index, fields)) + 1]
    return HistoryAggregate(
        sort_fields,
        F.max(F.when(where(F.col), F.struct(*sort_fields))),
        F.try_element_at(
            F.filter("monthly", lambda entry: where(entry.getField)), F.lit(-1)
        ),
        sorts=True,
    )


def partition_for_sort(df: DataFrame) -> DataFrame:
    """Split monthly rows into small partitions ahead of a sort-based aggregation by loan.

    Each task would otherwise sort its entire input, which is millions of rows for compressed files.
    The partition key includes the input partition id, so a hot key is still spread across tasks.
    """
    return repartition_by_input_size(df, *LOAN_KEY_COLUMNS, F.spark_partition_id())


def aggregate_by_loan(
    records: Records,
    columns: Sequence[str] = (),
    history_aggs: Mapping[str, HistoryAggregate] | None = None,
    count_failures: bool = False,
) -> DataFrame:
    """Return one row per loan with the requested ``AGGREGATED_COLUMNS`` and history aggregates.

    ``count_failures`` adds ``<layout>_rows`` and ``<layout>_qa``, an array of the fields that
    failed validation with the number of failing rows for each.
    """
    history_aggs = history_aggs or {}
    inputs = [name for column in columns for name in AGGREGATED_COLUMNS[column][0]]
    inputs += [name for agg in history_aggs.values() for name in agg.members]
    aggregates = [
        F.expr(f"{AGGREGATED_COLUMNS[column][1]} AS `{column}`") for column in columns
    ]
    aggregates += [agg.from_rows.alias(name) for name, agg in history_aggs.items()]
    flagged = records.layout.fallible_names if count_failures else []
    df = records.cleaned(*LOAN_KEY_COLUMNS, *inputs, flagged=flagged)
    if count_failures:
        qa_column = failure_counts(records.layout)
        if "monthly" in columns:
            df, qa_column = _with_sparse_failure_flags(df, records.layout)
        aggregates += [F.expr(f"count(*) AS {records.layout.name}_rows"), qa_column]
    if not aggregates:
        return df.distinct()
    if (
        not history_aggs
        and not count_failures
        and set(columns) <= {*MAX_AGG_COLUMNS, *FORECLOSURE_COLUMNS}
    ):
        df = _preaggregate_non_foreclosure_rows(df)
    df = _with_row_structs(df)
    if any(agg.sorts for agg in history_aggs.values()):
        df = partition_for_sort(df)
    return df.groupBy(*LOAN_KEY_COLUMNS).agg(*aggregates)


def failure_counts(layout: Layout, over: str = "") -> Column:
    """Build ``<layout>_qa`` by counting failure flags, as an aggregate or ``over`` a window."""
    counts = ", ".join(
        f"struct('{name}' AS field, int(count_if({failed_flag(name)}) {over}) AS cnt_fail)"
        for name in layout.fallible_names
    )
    return F.expr(f"filter(array({counts}), qa -> qa.cnt_fail > 0) AS {layout.name}_qa")


def _with_row_structs(df: DataFrame) -> DataFrame:
    """Add each struct in ``_ROW_STRUCTS`` whose input columns are all present."""
    struct_exprs = (
        f"if({condition}, struct({', '.join(fields)}), NULL) AS {name}"
        for name, (fields, condition) in _ROW_STRUCTS.items()
        if set(fields) <= set(df.columns)
    )
    return df.selectExpr("*", *struct_exprs)


def _with_sparse_failure_flags(
    df: DataFrame, layout: Layout
) -> tuple[DataFrame, Column]:
    """Return ``df`` with a flag array on failing rows only, and a matching :func:`failure_counts`.

    The failing rows are collected, so use this only when the history is being collected anyway.
    """
    flags = [failed_flag(name) for name in layout.fallible_names]
    sparse_flags = (
        f"if({' OR '.join(flags)}, array({', '.join(flags)}), NULL) AS _failed"
    )
    count = "size(filter(collect_list(_failed), flags -> flags[place]))"
    names = string_array(layout.fallible_names)
    counts = f"transform({names}, (name, place) -> struct(name AS field, {count} AS cnt_fail))"
    qa_column = F.expr(f"filter({counts}, qa -> qa.cnt_fail > 0) AS {layout.name}_qa")
    return df.selectExpr("*", sparse_flags), qa_column


def _preaggregate_non_foreclosure_rows(df: DataFrame) -> DataFrame:
    """Pre-aggregate non-foreclosure rows by loan and file, taking each column's maximum.

    Spark uses a sort-based aggregation for the maximum of a string or struct. This step needs no
    sort, and reduces the input of that aggregation to little more than one row per loan.
    """
    event_columns = (name for name in _FORECLOSURE_INPUTS if name in df.columns)
    df = df.withColumns(
        {n: F.expr(f"if({is_foreclosure()}, {n}, NULL)") for n in event_columns}
    )
    keys = [
        name
        for name in df.columns
        if name in (*LOAN_KEY_COLUMNS, "file_monthly", *FORECLOSURE_AMOUNTS)
    ]
    max_exprs = (F.max(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(F.count("*"), *max_exprs)
