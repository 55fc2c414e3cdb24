"""Load layouts from two spec tables, so bounds and valid codes can change without a code change.

``field_specs`` has one row per field: its ``layout`` (static or monthly), its ``pos`` in a line,
and the attributes of a :class:`~loanfold.layout.FieldSpec`. ``field_levels`` has one row per valid
``code`` of the field with that ``spec_id``.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanfold.files import FileSystem
from loanfold.layout import DEFAULT_AS_OF, FieldSpec, Layouts, SpecError
from loanfold.mortgage_layouts import mortgage_layouts, with_derived_fields

SPEC_SCHEMA = (
    "spec_id string, layout string, pos bigint, field string, kind string, lo double, hi double, "
    "months_ahead bigint, missing_text string, default_text string, note string"
)
LEVEL_SCHEMA = "spec_id string, code string"

MAX_FIELDS = 500
MAX_INLINE_CODES = 20_000


def read_layouts(
    specs_df: DataFrame,
    levels_df: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    max_inline_codes: int = MAX_INLINE_CODES,
) -> Layouts:
    """Validate the spec tables and build layouts from them.

    Code lists are inlined as hash sets in the validation expression. A list with more than
    ``max_inline_codes`` entries is joined as a lookup table instead.
    """
    spec_rows = _head(specs_df, MAX_FIELDS + 1)
    if len(spec_rows) > MAX_FIELDS:
        raise SpecError(f"the specs describe more than {MAX_FIELDS} fields")
    codes, oversized_ids = _collect_code_lists(
        levels_df, [row.spec_id for row in spec_rows], max_inline_codes
    )

    def build_field_spec(row: Row) -> FieldSpec:
        needs_join = row.spec_id in oversized_ids
        return FieldSpec(
            name=row.field,
            kind=row.kind,
            missing=row.missing_text,
            note=row.note,
            lo=row.lo,
            hi=row.hi,
            months_ahead=row.months_ahead,
            default=row.default_text,
            codes=tuple(sorted(codes[row.spec_id])),
            code_table=(
                levels_df.where(F.col("spec_id") == row.spec_id) if needs_join else None
            ),
        )

    def build_layout_fields(layout: str) -> tuple[FieldSpec, ...]:
        rows = sorted(
            (row for row in spec_rows if row.layout == layout), key=lambda row: row.pos
        )
        if len({row.pos for row in rows}) < len(rows):
            raise SpecError(f"two fields of layout {layout} share a place")
        return tuple(map(build_field_spec, rows))

    return with_derived_fields(
        build_layout_fields("static"), build_layout_fields("monthly"), as_of
    )


def layouts_with_areas(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> Layouts:
    """Return the built-in layouts with area codes from JSON: ``{"msa_d": [...], "zip": [...]}``."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"no list of areas at {path}")
    match json.loads(fs.read_text(path)):
        case {"msa_d": [str(), *_] as metro_areas, "zip": [str(), *_] as postal_areas}:
            return mortgage_layouts(metro_areas, postal_areas, as_of)
    raise SpecError(f"{path} must list the codes of msa_d and of zip as texts")


def _collect_code_lists(
    levels_df: DataFrame, spec_ids: list[str], limit: int
) -> tuple[dict[str, set[str]], set[str]]:
    """Return the code lists with at most ``limit`` entries, and the spec IDs of larger lists."""
    levels_df = levels_df.select("spec_id", "code")
    rows = _head(levels_df, limit + 1)
    oversized_ids = set()
    if len(rows) > limit:
        counts_df = (
            levels_df.where(F.col("spec_id").isin(spec_ids)).groupBy("spec_id").count()
        )
        oversized_ids = {
            spec_id for spec_id, count in counts_df.collect() if count > limit
        }
        rows = levels_df.where(
            F.col("spec_id").isin(list(set(spec_ids) - oversized_ids))
        ).collect()
    codes = defaultdict(set)
    for spec_id, code in rows:
        codes[spec_id].add(code)
    return codes, oversized_ids


def _head(df: DataFrame, limit: int) -> list[Row]:
    """Collect up to ``limit`` rows in one Spark job, regardless of the number of input files."""
    return df.coalesce(1).take(limit)
