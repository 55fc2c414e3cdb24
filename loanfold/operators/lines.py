"""Parse the raw lines of a release into fields and detect malformed lines.

Input rows have ``src_path`` and ``line_text``. Spark's CSV reader silently repairs stray quotes and
misses short lines once columns are pruned, so lines are read as text and validated here. Most have
no quotes, and are counted and split without a regular expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfold.functions import paths
from loanfold.functions.literals import quote
from loanfold.layout import Layout, Layouts

# A field is either fully quoted, with inner quotes doubled, or has no quotes. The quantifiers are
# possessive so that a line of any length is matched in one pass, without deep recursion.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
UNQUOTED_FIELD_PATTERN = r'[^"|]*+'
FIELD_PATTERN = rf'(?>"{QUOTED_CONTENT_PATTERN}"|{UNQUOTED_FIELD_PATTERN})'
FIELD_CONTENT_PATTERN = quote(
    rf'\|"?+((?<="){QUOTED_CONTENT_PATTERN}|{UNQUOTED_FIELD_PATTERN})'
)

_LINE = "if(endswith(line_text, chr(13)), substr(line_text, 1, length(line_text) - 1), line_text)"
_HAS_QUOTES = """contains(line_text, '"')"""
_DELIMITER_COUNT = "octet_length(line_text) - octet_length(replace(line_text, '|'))"
_FIELD_VALUES = (
    f"if({_HAS_QUOTES}, regexp_extract_all('|' || {_LINE}, {FIELD_CONTENT_PATTERN}), "
    f"split({_LINE}, {quote(r'\|')}))"
)


def split_lines(lines: DataFrame, layout: Layout, strict: bool = False) -> DataFrame:
    """Parse the well-formed lines of the layout's files into one string column per field.

    With ``strict``, a malformed line fails the job that reads it instead of being dropped.
    """
    error_sql = (
        "raise_error(concat('malformed line in ', src_path, ': ', line_text)) IS NULL"
    )
    predicate = f"""CASE
        WHEN {paths.kind()} != '{layout.name}' THEN false
        WHEN {_is_well_formed(layout)} THEN true
        ELSE {error_sql if strict else "false"}
    END"""
    other_columns = [name for name in lines.columns if name != "line_text"]
    field_exprs = (
        f"""replace(get(pieces, {index}), '""', '"') AS `{name}`"""
        for index, name in enumerate(layout.field_names)
    )
    split_df = lines.where(predicate).selectExpr(
        *other_columns, f"{_FIELD_VALUES} AS pieces"
    )
    return split_df.selectExpr(*other_columns, *field_exprs)


def get_malformed_lines(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the malformed lines unchanged, with their ``layout``, ``n_fields`` and ``reason``.

    The reason is ``empty`` or ``bad_quote``, for which ``n_fields`` is null, or else ``too_few``
    or ``too_many``. Field values are not validated.
    """
    is_empty = f"coalesce(trim({_LINE}), '') = ''"
    is_parseable = f"NOT {is_empty} AND {_has_fields('*+')}"
    reason = f"""CASE
        WHEN {is_empty} THEN 'empty'
        WHEN n_fields IS NULL THEN 'bad_quote'
        WHEN n_fields < {_by_layout(*(len(layout.fields) for layout in layouts))} THEN 'too_few'
        ELSE 'too_many'
    END"""
    return (
        lines.selectExpr("*", f"{paths.kind()} AS layout")
        .where(f"{_by_layout(*map(_is_well_formed, layouts))} IS NOT TRUE")
        .selectExpr("*", f"if({is_parseable}, size({_FIELD_VALUES}), NULL) AS n_fields")
        .selectExpr("*", f"{reason} AS reason")
    )


def classify_lines(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Return each line's source path, ``layout`` and ``verdict`` (``ok`` or ``malformed``)."""
    verdict = f"if({_by_layout(*map(_is_well_formed, layouts))}, 'ok', 'malformed') AS verdict"
    return lines.selectExpr("*", f"{paths.kind()} AS layout").selectExpr(
        "src_path", "layout", verdict
    )


def count_lines(classified_df: DataFrame) -> DataFrame:
    """Count each batch's valid ``static_lines`` and ``monthly_lines``, and its ``bad_lines``."""
    return classified_df.groupBy(F.expr(paths.batch()).alias("batch")).agg(
        F.expr("count_if(verdict = 'ok' AND layout = 'static') AS static_lines"),
        F.expr("count_if(verdict = 'ok' AND layout = 'monthly') AS monthly_lines"),
        F.expr("count_if(verdict != 'ok') AS bad_lines"),
    )


def _by_layout(static: str | int, monthly: str | int) -> str:
    return f"if(layout = 'static', {static}, {monthly})"


def _is_well_formed(layout: Layout) -> str:
    n_delimiters = len(layout.fields) - 1
    return f"if({_HAS_QUOTES}, {_has_fields(f'{{{n_delimiters}}}+')}, {_DELIMITER_COUNT} = {n_delimiters})"


def _has_fields(quantifier: str) -> str:
    """Return SQL that matches correctly quoted lines with ``quantifier`` fields after the first."""
    line_pattern = rf"^{FIELD_PATTERN}(?:\|{FIELD_PATTERN}){quantifier}\r?\z"
    return f"line_text RLIKE {quote(line_pattern)}"
