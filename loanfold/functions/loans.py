"""Loan definitions shared by all jobs: key columns, bucketing and statuses.

The predicates take ``field``, a function that maps a name to a Column, so they work on both flat
rows (the default) and entries of a nested history (``entry.getField``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanfold.functions import cells, paths

FieldGetter = Callable[[str], Column]

# The id comes first because sorting compares key prefixes first, and batch names share a prefix.
LOAN_KEY_COLUMNS = ("ln_id", "batch")
NUM_BUCKETS = 20

# Sort key for change feed updates (oldest first), and the predicate that selects upserts.
VERSION_COLUMNS = ("sent_at", "update_id")
IS_NOT_DELETE = "op != 'D'"

# UTC date of sent_at, independent of the session time zone.
SENT_DAY = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"

# Zero-balance codes: the reason a loan terminated.
ZB_OPEN = "00"
ZB_PREPAID = "01"
ZB_LIQUIDATED = ("02", "03", "09")
ZB_REPURCHASED = "96"
ZB_REMOVED = ("15", ZB_REPURCHASED)

DELINQUENCY_STAGES = ("current", "d30", "d60", "d90", "reo")
TERMINAL_STATUSES = ("prepaid", "liquidated", "removed")
STATUSES = (*DELINQUENCY_STAGES, *TERMINAL_STATUSES)
STATUS_FIELDS = ("dq", "reo", "zb")


def bucket(loan_id: str = "ln_id") -> str:
    """Return SQL that hashes the loan id to a stable bucket (0 to 19), for sampling and holdouts.

    Bytes 5 to 12 of the id are read as one little-endian word, and the positions of its set bits
    are summed. A position fits in six bits, so six masked bit counts give that sum.
    """
    word = f"bigint(conv(rpad(hex(substr(binary({loan_id}), 5, 8)), 16, '0'), 16, -10))"
    terms = []
    for weight in (1, 2, 4, 8, 16, 32):
        position_mask = sum(
            1 << position for position in range(64) if position & weight
        )
        mask = int.from_bytes(position_mask.to_bytes(8, "little"), "big", signed=True)
        terms.append(f"{weight} * bit_count({word} & {mask}L)")
    return f"({' + '.join(terms)}) % {NUM_BUCKETS}"


def trim_text(column: str) -> Column:
    """Trim a free-text column, treating null as an empty string."""
    return F.expr(f"{cells.trim_cell(column)} AS `{column}`")


def loan_key() -> list[Column]:
    """Return ``batch`` and ``ln_id`` from a raw row, for jobs that do not need field specs."""
    return [F.expr(f"{paths.batch()} AS batch"), trim_text("ln_id")]


def missing_to_null(column: str) -> Column:
    """Cast a cleaned numeric column to double, replacing the missing-value sentinel -1 with null."""
    return F.when(F.col(column) != -1, F.col(column).cast("double"))


def is_open(field: FieldGetter = F.col) -> Column:
    return (field("zb") == ZB_OPEN) & (field("upb") > 0)


def is_terminated(field: FieldGetter = F.col) -> Column:
    return field("zb") != ZB_OPEN


def is_delinquent(field: FieldGetter = F.col) -> Column:
    return (field("dq") >= 1) | (field("reo") == "Y")


def is_serious(field: FieldGetter = F.col) -> Column:
    """Check for serious delinquency: three or more payments past due, or real estate owned (REO)."""
    return (field("dq") >= 3) | (field("reo") == "Y")


def is_liquidated(field: FieldGetter = F.col) -> Column:
    return field("zb").isin(*ZB_LIQUIDATED)


def is_default(field: FieldGetter = F.col) -> Column:
    return is_serious(field) | is_liquidated(field)


def status(field: FieldGetter = F.col) -> Column:
    """Return the month's terminal status, falling back to its delinquency stage, then ``unknown``."""
    return _case_by_status(field, str).otherwise("unknown")


def status_index(field: FieldGetter = F.col) -> Column:
    """Return the index of the month's status in ``STATUSES``, or null if it is unknown."""
    return _case_by_status(field, STATUSES.index)


def _case_by_status(
    field: FieldGetter, encode_status: Callable[[str], str | int]
) -> Column:
    zb, dq = field("zb"), field("dq")
    return (
        F.when(zb == ZB_PREPAID, encode_status("prepaid"))
        .when(zb.isin(*ZB_LIQUIDATED), encode_status("liquidated"))
        .when(zb.isin(*ZB_REMOVED), encode_status("removed"))
        .when(field("reo") == "Y", encode_status("reo"))
        .when(dq == 0, encode_status("current"))
        .when(dq == 1, encode_status("d30"))
        .when(dq == 2, encode_status("d60"))
        .when(dq > 2, encode_status("d90"))
    )
