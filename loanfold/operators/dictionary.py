"""Column metadata, which is persisted in Parquet files, and the data dictionary built from it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from loanfold.functions.literals import quote
from loanfold.layout import DerivedField, FieldSpec

MAX_CODES_SHOWN = 12


def field_metadata(field: FieldSpec | DerivedField) -> dict[str, str]:
    """Return a field's ``comment``, its valid values (``legal``) and its ``missing`` sentinel."""
    missing = field.missing if field.can_fail else ""
    return {
        "comment": field.note,
        "legal": _describe_valid_values(field),
        "missing": missing,
    }


def describe(df: DataFrame, with_rules: bool = False) -> DataFrame:
    """Return each column's position, name, type and comment, expanding arrays of structs.

    ``with_rules`` adds the valid values (``legal``) and the ``missing`` sentinel.
    """
    metadata_keys = ("comment", "legal", "missing") if with_rules else ("comment",)
    entries = (
        (name, data_type, *(field.metadata.get(key, "") for key in metadata_keys))
        for column in df.schema
        for name, data_type, field in _iter_column_fields(column)
    )
    values_sql = ", ".join(
        f"({pos}, {', '.join(map(quote, entry))})"
        for pos, entry in enumerate(entries, start=1)
    )
    header = ", ".join(("pos", "column_name", "data_type", *metadata_keys))
    return df.sparkSession.sql(f"VALUES {values_sql} AS t({header})")


def _iter_column_fields(column: StructField) -> Iterator[tuple[str, str, StructField]]:
    data_type = column.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        for field in data_type.elementType:
            yield f"{column.name}.{field.name}", f"array<{field.dataType.simpleString()}>", field
    else:
        yield column.name, data_type.simpleString(), column


def _describe_valid_values(field: FieldSpec | DerivedField) -> str:
    if codes := sorted(field.codes):
        return (
            " ".join(codes)
            if len(codes) <= MAX_CODES_SHOWN
            else f"{len(codes)} listed codes"
        )
    if isinstance(field, DerivedField) or field.kind == "text":
        return ""
    if field.kind == "code":
        return field.code_pattern or "listed codes"
    lo, hi = (
        "any" if limit is None else f"{limit:.12g}" for limit in (field.lo, field.hi)
    )
    if field.months_ahead is not None:
        hi = f"{field.months_ahead} months after the as-of date"
    return f"{lo} to {hi}"
