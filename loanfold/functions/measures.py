"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Label shown in the rolled-up columns of a subtotal row.
ROLLUP_LABEL = "ALL"


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def share(condition: Column) -> Column:
    """Return the fraction of rows matching the condition, or null if there are no rows."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean, ignoring rows with a null value or weight."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def report_total(amount: Column | str, *partition_columns: str) -> Column:
    """Return a window sum over the report's rows, optionally partitioned by the given columns.

    Each window partition is processed by a single task. Use this only after aggregating by
    low-cardinality keys, such as calendar periods or codes from a fixed list.
    """
    return F.sum(amount).over(Window.partitionBy(*partition_columns))


def distinct_sketch(*columns: str, where: Column | None = None) -> Column:
    """Build a mergeable HyperLogLog sketch of distinct values (2^14 registers, under 1% error)."""
    row_hash = F.xxhash64(*columns)
    return F.hll_sketch_agg(row_hash if where is None else F.when(where, row_hash), 14)
