"""Tests for validation of field specs defined in code or loaded from tables."""

from dataclasses import replace

import pytest

from loanfold import DataFolder, FieldSpec, Layout, Records, SpecError, mortgage_layouts
from loanfold.plans.quality.failures import unlisted_codes
from loanfold.sources.specs import layouts_with_areas, read_layouts
from tests.comparing import assert_same_rows
from tests.made_up import make_dataframe, make_spec_tables

SCORE_SPEC = FieldSpec("score", "int", "-1", "Score", lo=1, hi=9)


@pytest.mark.parametrize(
    "change",
    [
        {"name": "two words"},
        {"kind": "decimal"},
        {"lo": 10},
        {"missing": "none"},
        {"default": "1.5"},
        {"missing": "2147483648"},
        {"kind": "date", "missing": "197001"},
    ],
)
def test_rejects_invalid_field_spec(change):
    with pytest.raises(SpecError):
        replace(SCORE_SPEC, **change)


@pytest.mark.parametrize(
    "fields", [(), (SCORE_SPEC, replace(SCORE_SPEC, name="Score"))]
)
def test_rejects_empty_layout_or_duplicate_field_names(fields):
    with pytest.raises(SpecError):
        Layout("scores", fields)


def test_rejects_duplicate_field_positions(spark):
    tables = make_spec_tables()
    tables["field_specs"][1]["pos"] = 0
    with pytest.raises(SpecError, match="share a place"):
        read_layouts(
            *(make_dataframe(spark, name, rows) for name, rows in tables.items())
        )


def test_built_in_layouts_match_sample_specs(spark, small):
    def normalize(field):
        return replace(field, note="", codes=tuple(sorted(field.codes)))

    sample_layouts = DataFolder(spark, small.folder).layouts
    areas = (sample_layouts.static.by_name[name].codes for name in ("msa_d", "zip"))
    for built_in, from_tables in zip(mortgage_layouts(*areas), sample_layouts):
        assert list(map(normalize, built_in.fields)) == list(
            map(normalize, from_tables.fields)
        )


def test_areas_file_requires_msa_and_zip_codes(spark, tmp_path):
    (tmp_path / "areas.json").write_text('{"msa_d": ["10180"], "zip": []}')
    with pytest.raises(SpecError, match="must list"):
        layouts_with_areas(spark, str(tmp_path / "areas.json"))


def test_lookup_join_for_long_code_lists_matches_inline_validation(spark, messy):
    data = DataFolder(spark, messy.folder)
    specs_df = data.table("field_specs")
    levels_df = data.table("field_levels")
    layouts = read_layouts(specs_df, levels_df, max_inline_codes=10)
    assert layouts.static.by_name["state"].code_table is not None
    assert layouts.static.by_name["occ"].code_table is None

    joined = Records(data.static.rows, layouts.static)
    assert_same_rows(joined.staged(), messy.of("static_stage_load"))
    assert_same_rows(unlisted_codes(joined), unlisted_codes(data.static))
