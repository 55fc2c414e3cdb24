"""Calendar-month arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_DATE = date(1970, 1, 1)


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, so that subtracting two gives a calendar-month difference."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given ``month_number`` index."""
    return F.add_months(F.lit(MISSING_DATE), month_index - MISSING_DATE.year * 12)


def payment_age(first_payment: Column | str, date_col: Column | str) -> Column:
    """Return the loan age in months at ``date_col``, counting the first payment month as 1."""
    return month_number(date_col) - month_number(first_payment) + 1


def vintage(date_col: Column | str) -> Column:
    """Format a date as its year and calendar quarter, e.g. 2016Q3."""
    return F.concat(
        F.year(date_col).cast("string"), F.lit("Q"), F.quarter(date_col).cast("string")
    )


def scheduled_balance_factor(
    rate: Column, term: Column, payments_made: Column
) -> Column:
    """Return the outstanding fraction of a level-payment loan's principal; ``rate`` is in percent."""
    log_growth = F.log1p(rate.cast("double") / 1200)
    amortized_factor = F.try_divide(
        F.expm1((payments_made - term) * log_growth), F.expm1(-term * log_growth)
    )
    return F.abs(F.coalesce(amortized_factor, 1 - F.try_divide(payments_made, term)))
