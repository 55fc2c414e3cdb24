"""Flat panel data for analysis, at loan and loan-month grain.

Values that fail validation are null, and duplicate rows are merged by taking each field's maximum.
The merge uses map-side partial aggregation, except in :func:`get_month_transitions`. Afterwards a
loan has at most one row per calendar month, so a per-loan window or array is bounded however many
raw rows share its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanfold.functions.literals import string_array
from loanfold.functions.loans import (
    LOAN_KEY_COLUMNS,
    ZB_PREPAID,
    STATUS_FIELDS,
    is_terminated,
    is_default,
    is_open,
    is_serious,
)
from loanfold.functions.months import MISSING_DATE, month_number
from loanfold.operators.records import Records
from loanfold.operators.spread import repartition_by_input_size

MAX_RANKED_CODES = 64


def loan_terms(static: Records, *fields: str) -> DataFrame:
    """Return one row per loan in the static files, with the given fields."""
    max_exprs = (_field_max(static, name) for name in dict.fromkeys(fields))
    return (
        static.checked(*LOAN_KEY_COLUMNS, *fields)
        .groupBy(*LOAN_KEY_COLUMNS)
        .agg(*max_exprs)
    )


def loan_months(monthly: Records, *fields: str) -> DataFrame:
    """Return one row per reported loan-month: ``month``, its index ``month_no`` and ``fields``."""
    return get_event_months(monthly, F.lit(True), *fields)


def get_event_months(monthly: Records, is_event: Column, *fields: str) -> DataFrame:
    """Like :func:`loan_months`, but merge a loan's non-event rows into one at their latest month.

    Events are rare, so this shuffles little more than one row per loan. Use it for events marked by
    a high value, which non-event rows in the same month cannot exceed.
    """
    df = monthly.checked(*LOAN_KEY_COLUMNS, "month", *fields)
    month = F.col("month")
    month_key = (
        F.when(is_event | month.isNull(), month).otherwise(MISSING_DATE).alias("slot")
    )
    max_exprs = (_field_max(monthly, name) for name in ("month", *fields))
    return _filter_reported_months(
        df.groupBy(*LOAN_KEY_COLUMNS, month_key).agg(*max_exprs)
    )


def get_first_defaults(monthly: Records) -> DataFrame:
    """Return each loan's ``last_month`` and its first ``default_month``, if any."""
    months = get_event_months(monthly, is_serious() | is_terminated(), *STATUS_FIELDS)
    return months.groupBy(*LOAN_KEY_COLUMNS).agg(
        F.min(F.when(is_default(), F.col("month"))).alias("default_month"),
        F.max("month").alias("last_month"),
    )


def get_month_transitions(
    monthly: Records, fields: Sequence[str], next_fields: Sequence[str]
) -> DataFrame:
    """Like :func:`loan_months`, plus the next calendar month's ``next_fields`` as ``next_<field>``.

    ``next_month`` is null if the loan does not report that month. Each row is grouped under both
    its own month and the previous one, so deduplication and pairing take one shuffle and no sort.

    The aggregation holds a group for nearly every row, so rows are first repartitioned by loan and
    year. January rows are also copied to the previous year to pair with its December.
    """
    df = monthly.checked(*LOAN_KEY_COLUMNS, "month", *fields, *next_fields)
    year = F.year("month")
    years = F.when(F.month("month") == 1, F.array(year, year - 1)).otherwise(
        F.array(year)
    )
    partitioned_df = repartition_by_input_size(
        df.withColumn("slot_year", F.explode(years)), *LOAN_KEY_COLUMNS, "slot_year"
    )
    exploded_df = partitioned_df.select(
        "*", F.expr("explode(array(0, 1))").alias("ahead")
    )
    month_key = F.add_months("month", -F.col("ahead"))
    same_year_df = exploded_df.where(F.year(month_key).eqNullSafe(F.col("slot_year")))
    merged_df = same_year_df.groupBy(
        *LOAN_KEY_COLUMNS, "slot_year", month_key.alias("slot")
    ).agg(
        *(_field_max(monthly, name, "ahead = 0") for name in ("month", *fields)),
        *(
            _field_max(monthly, name, "ahead = 1", "next_")
            for name in ("month", *next_fields)
        ),
    )
    return _filter_reported_months(merged_df.drop("slot_year"))


def get_months_at_risk(monthly: Records, *fields: str) -> DataFrame:
    """Return open loan-months whose next month is reported, and whether it ``prepays`` the loan."""
    transitions = get_month_transitions(monthly, ["upb", "zb", *fields], ["zb"])
    at_risk_df = transitions.where(is_open() & F.col("next_month").isNotNull())
    return at_risk_df.withColumn("prepays", F.col("next_zb").eqNullSafe(ZB_PREPAID))


def next_value(name: str) -> Column:
    """Return a field's next-month column in the output of :func:`get_month_transitions`."""
    return F.col(f"next_{name}")


def loan_history_window() -> WindowSpec:
    """Return an ordered window over a loan's deduplicated months. Ranges count calendar months."""
    return Window.partitionBy(*LOAN_KEY_COLUMNS).orderBy("month_no")


def previous_value(name: str) -> Column:
    """Return a field's value in the loan's previous calendar month, or null if not reported."""
    is_consecutive = (
        F.lag("month_no").over(loan_history_window()) == F.col("month_no") - 1
    )
    return F.when(is_consecutive, F.lag(name).over(loan_history_window()))


def _filter_reported_months(merged_df: DataFrame) -> DataFrame:
    reported_df = merged_df.where(F.col("month").isNotNull())
    return reported_df.withColumn("month_no", month_number("month")).drop("slot")


def _field_max(
    records: Records, name: str, where: str = "true", prefix: str = ""
) -> Column:
    """Return a field's maximum. Codes are compared by rank, as a string maximum forces a sort."""
    value = f"if({where}, `{name}`, NULL)"
    codes = records.layout.by_name[name].possible_codes
    if not 0 < len(codes) <= MAX_RANKED_CODES:
        return F.expr(f"max({value}) AS `{prefix}{name}`")
    rank = f"int(max(array_position({string_array(codes)}, {value})))"
    return F.expr(f"try_element_at({string_array(codes)}, {rank}) AS `{prefix}{name}`")
