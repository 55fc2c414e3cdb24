"""File layout definitions: field names, types and validation rules."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

# Validate dates against a fixed as-of date rather than the clock, so reruns are reproducible.
DEFAULT_AS_OF = date(2024, 6, 30)

KINDS = ("int", "float", "date", "code", "text")

# Required cell format for each kind. Spark's casts alone would also accept "12f", "NaN" or a tab.
CELL_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "float": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])",
}


class SpecError(ValueError):
    """Raised when a field spec or layout is invalid."""


@dataclass(frozen=True)
class FieldSpec:
    """Parsing and validation rules for one field of a delimited file.

    ``lo`` and ``hi`` are optional inclusive bounds. Date bounds are written as yyyyMM, and
    ``months_ahead`` caps a date at that many months after the as-of date. ``missing`` is the
    sentinel for invalid values, and ``default`` replaces blanks. A code is valid if it is in
    ``codes``, matches ``code_pattern`` or is in the ``code`` column of ``code_table``, a lookup
    table for lists too long to inline in an expression.
    """

    name: str
    kind: str
    missing: str
    note: str
    lo: float | None = None
    hi: float | None = None
    months_ahead: int | None = None
    default: str | None = None
    codes: tuple[str, ...] = ()
    code_pattern: str | None = None
    code_table: DataFrame | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name):
            raise SpecError(f"{self.name!r} is not a plain column name")
        if self.kind not in KINDS:
            raise SpecError(f"{self.name}: unknown kind {self.kind!r}")
        if self.lo is not None and self.hi is not None and self.lo > self.hi:
            raise SpecError(
                f"{self.name}: lower limit {self.lo} is above upper limit {self.hi}"
            )
        for fallback in (self.missing, self.default):
            if fallback is not None and not _is_of_kind(fallback, self.kind):
                raise SpecError(
                    f"{self.name}: stand-in {fallback!r} is not of kind {self.kind}"
                )

    @property
    def can_fail(self) -> bool:
        return self.kind != "text"

    @property
    def possible_codes(self) -> list[str]:
        """All accepted values, sorted; empty if the spec does not list them exhaustively."""
        if (
            self.kind != "code"
            or self.code_pattern is not None
            or self.code_table is not None
        ):
            return []
        return sorted({*self.codes, self.default} - {None})


@dataclass(frozen=True)
class DerivedField:
    """A field computed after validation.

    ``sql`` is a Spark SQL expression over ``inputs``: raw fields, earlier derived fields or other
    columns. Inputs that failed validation are passed as null. If ``missing`` is set, a null result
    counts as a validation failure. ``codes`` lists the possible values of a low-cardinality field.
    """

    name: str
    kind: str
    inputs: tuple[str, ...]
    sql: str
    note: str
    missing: str | None = None
    codes: tuple[str, ...] = ()

    @property
    def can_fail(self) -> bool:
        return self.missing is not None

    @property
    def possible_codes(self) -> list[str]:
        return sorted(self.codes)


@dataclass(frozen=True)
class Layout:
    """Schema of one file type: its raw fields in column order, plus derived fields.

    If ``qa_derived`` is false, QA lists include raw fields only.
    """

    name: str
    fields: tuple[FieldSpec, ...]
    derived: tuple[DerivedField, ...] = ()
    as_of: date = DEFAULT_AS_OF
    qa_derived: bool = True

    def __post_init__(self) -> None:
        if not self.fields:
            raise SpecError(f"layout {self.name} has no fields")
        name_counts = Counter(
            field.name.lower() for field in (*self.fields, *self.derived)
        )
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise SpecError(f"layout {self.name} repeats the names {duplicates}")

    @cached_property
    def by_name(self) -> dict[str, FieldSpec | DerivedField]:
        """All fields keyed by name, with raw fields before derived ones."""
        return {field.name: field for field in (*self.fields, *self.derived)}

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def fallible_names(self) -> list[str]:
        """Names of the fields that can fail validation, in the order used by QA lists."""
        qa_fields = self.by_name.values() if self.qa_derived else self.fields
        return [field.name for field in qa_fields if field.can_fail]

    def of_kind(self, *kinds: str) -> list[FieldSpec]:
        return [field for field in self.fields if field.kind in kinds]

    def extended(self, *derived: DerivedField) -> Layout:
        return replace(self, derived=(*self.derived, *derived))


@dataclass(frozen=True)
class Layouts:
    """The layouts of a quarter's static and monthly files."""

    static: Layout
    monthly: Layout

    def __iter__(self) -> Iterator[Layout]:
        return iter((self.static, self.monthly))


def _is_of_kind(text: str, kind: str) -> bool:
    if kind == "date":
        try:
            return date.fromisoformat(text).isoformat() == text
        except ValueError:
            return False
    if kind in CELL_PATTERNS and not re.fullmatch(CELL_PATTERNS[kind], text):
        return False
    return kind != "int" or -(2**31) <= int(text) < 2**31
