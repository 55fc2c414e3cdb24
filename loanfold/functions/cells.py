"""Spark SQL expressions that parse and validate a raw cell against its field spec.

Expressions are built as SQL strings because a layout needs several hundred expression nodes, and
building each as a Column costs a JVM call.
"""

from __future__ import annotations

import math
from datetime import date

from loanfold.functions.literals import in_list, quote
from loanfold.layout import CELL_PATTERNS, DerivedField, FieldSpec

# One letter per status, so that all statuses of a row fit into one short string.
STATUS_CODES = {"pass": "p", "default": "d", "type_fail": "t", "value_fail": "v"}
FAILURE_STATUSES = ("type_fail", "value_fail")

FLOAT32_MAX = 3.4028234663852886e38


def typed_literal(field: FieldSpec | DerivedField, value: str) -> str:
    """Render a default or missing-value sentinel as a SQL literal of the field's type."""
    if field.kind == "date":
        return f"DATE {quote(value)}"
    if field.kind == "float":
        return f"{float(value)!r}f"
    return str(int(value)) if field.kind == "int" else quote(value)


def coalesce_missing(field: FieldSpec | DerivedField, value_expr: str) -> str:
    """Replace null with the field's missing-value sentinel."""
    return f"coalesce({value_expr}, {typed_literal(field, field.missing)})"


def trim_cell(column: str) -> str:
    """Trim leading and trailing spaces, treating null as an empty string."""
    return f"coalesce(trim(`{column}`), '')"


def code_match_column(field: FieldSpec) -> str:
    """Return the name of the column that the code table join populates for valid codes."""
    return f"{field.name}_listed"


def is_valid_cell(field: FieldSpec, as_of: date) -> str:
    """Build a predicate that is true for a valid cell, and false or null otherwise."""
    if field.kind == "text":
        return "true"
    if field.kind == "code":
        return _is_valid_code(field)
    lo, hi = _get_bounds(field, as_of)
    return f"({_parse_number(field)} >= {lo!r}d AND {_parse_number(field)} <= {hi!r}d)"


def passed_value(field: FieldSpec, as_of: date) -> str:
    """Return SQL for the typed value if the cell passes validation, otherwise null."""
    return f"if({is_valid_cell(field, as_of)}, {_cast_cell(field)}, NULL)"


def accepted_value(field: FieldSpec, as_of: date) -> str:
    """Return SQL for the typed value, or the field's default for a blank cell.

    The result is null if and only if validation fails. Defaults are not checked against the bounds.
    """
    values = {"pass": _cast_cell(field)}
    if field.default is not None:
        values["default"] = typed_literal(field, field.default)
    return _case_by_status(field, as_of, values, otherwise="NULL")


def unlisted_code(field: FieldSpec, as_of: date) -> str:
    """Return SQL for the trimmed code if it is non-blank and invalid, otherwise null."""
    trimmed = trim_cell(field.name)
    return f"if({trimmed} = '' OR {is_valid_cell(field, as_of)}, NULL, {trimmed})"


def cell_status_code(field: FieldSpec, as_of: date) -> str:
    """Return SQL for the cell's one-letter validation status code."""
    status_literals = {status: quote(code) for status, code in STATUS_CODES.items()}
    return _case_by_status(
        field, as_of, status_literals, otherwise=status_literals["value_fail"]
    )


def _case_by_status(
    field: FieldSpec, as_of: date, results: dict[str, str], otherwise: str
) -> str:
    default_condition = (
        {} if field.default is None else {"default": f"{trim_cell(field.name)} = ''"}
    )
    if field.kind in CELL_PATTERNS:
        # Parse first: Spark only eliminates a common subexpression if the first condition uses it.
        parse_failed = f"{_parse_number(field)} IS NULL"
        conditions = {
            "pass": is_valid_cell(field, as_of),
            **default_condition,
            "type_fail": parse_failed,
        }
    else:
        conditions = {**default_condition, "pass": is_valid_cell(field, as_of)}
    branches = (
        f"WHEN {conditions[status]} THEN {results[status]}"
        for status in conditions
        if status in results
    )
    return f"CASE {' '.join(branches)} ELSE {otherwise} END"


def _cast_cell(field: FieldSpec) -> str:
    if field.kind == "date":
        return f"make_date(int({_parse_number(field)} div 100), {_parse_number(field)} % 100, 1)"
    return (
        _parse_number(field) if field.kind in CELL_PATTERNS else trim_cell(field.name)
    )


def _matches(field: FieldSpec, pattern: str) -> str:
    anchored_pattern = rf"^ *+(?:{pattern}) *+\z"
    return f"`{field.name}` RLIKE {quote(anchored_pattern)}"


def _parse_number(field: FieldSpec) -> str:
    """Parse the cell as a number, or null if it is malformed. Dates parse as yyyyMM integers.

    ``least`` is a no-op that acts as an optimizer barrier. Without it, Spark pushes each comparison
    into the ``if`` and parses the cell again for every use.
    """
    cast_expr = (
        f"try_cast(`{field.name}` AS {'float' if field.kind == 'float' else 'int'})"
    )
    return f"least(if({_matches(field, CELL_PATTERNS[field.kind])}, {cast_expr}, NULL), NULL)"


def _is_valid_code(field: FieldSpec) -> str:
    conditions = [in_list(trim_cell(field.name), field.codes)]
    if field.code_pattern is not None:
        conditions.append(_matches(field, field.code_pattern))
    if field.code_table is not None:
        conditions.append(f"{code_match_column(field)} IS NOT NULL")
    return f"({' OR '.join(conditions)})"


def _get_bounds(field: FieldSpec, as_of: date) -> tuple[float, float]:
    """Return the inclusive bounds. They are always finite, so overflowed floats are out of range."""
    lo = -math.inf if field.lo is None else field.lo
    hi = math.inf if field.hi is None else field.hi
    if field.kind == "date" and field.months_ahead is not None:
        year, month = divmod(as_of.year * 12 + as_of.month - 1 + field.months_ahead, 12)
        hi = min(hi, year * 100 + month + 1)
    return float(max(lo, -FLOAT32_MAX)), float(min(hi, FLOAT32_MAX))
