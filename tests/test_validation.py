"""Tests for cell-level type casting, validation and derived fields."""

from dataclasses import replace
from datetime import date
from random import Random

import pyarrow as pa
import pytest

from loanfold import DerivedField, FieldSpec, Layout, Records, lenient_layouts
from loanfold.functions.cells import STATUS_CODES
from tests.made_up import (
    LAYOUTS,
    make_dataframe,
    monthly_records,
    monthly_row,
    static_records,
    static_row,
)

NO_DATE = date(1970, 1, 1)

# Synthetic test cases, many deliberately invalid: (field, raw text, cleaned value, status).
STATIC_CELLS = [
    ("fico", "301", 301, "pass"),
    ("fico", "850", 850, "pass"),
    ("fico", " +0700 ", 700, "pass"),
    ("fico", "300", -1, "value_fail"),
    ("fico", "851", -1, "value_fail"),
    ("fico", "2147483647", -1, "value_fail"),
    ("fico", "2147483648", -1, "type_fail"),
    ("fico", "700.0", -1, "type_fail"),
    ("fico", "700\n", -1, "type_fail"),
    ("fico", "\t700", -1, "type_fail"),
    ("fico", " 700", -1, "type_fail"),
    ("fico", "７００", -1, "type_fail"),
    ("units", None, -1, "type_fail"),
    ("units", "  ", -1, "type_fail"),
    ("fp_dt", "199901", date(1999, 1, 1), "pass"),
    ("fp_dt", "199812", NO_DATE, "value_fail"),
    ("fp_dt", "202406", date(2024, 6, 1), "pass"),
    ("fp_dt", "202407", NO_DATE, "value_fail"),
    ("mat_dt", "206406", date(2064, 6, 1), "pass"),
    ("mat_dt", "206407", NO_DATE, "value_fail"),
    ("state", " NY", "NY", "pass"),
    ("state", "ny", "XX", "value_fail"),
    ("state", "", "XX", "value_fail"),
    ("zip", "12300", "12300", "pass"),
    ("zip", "12345", "00000", "value_fail"),
    ("zip", None, "00000", "value_fail"),
    ("msa_d", None, "00000", "default"),
    ("seller", None, "", "pass"),
    ("seller", " O'Neil | ${Sons} ", "O'Neil | ${Sons}", "pass"),
]
MONTHLY_CELLS = [
    ("upb", "1.25E1", 12.5, "pass"),
    ("upb", ".5", 0.5, "pass"),
    ("upb", "5.", 5.0, "pass"),
    ("upb", " 12.25 ", 12.25, "pass"),
    ("upb", "1e-400", 0.0, "pass"),
    ("upb", "2000000.01", 2_000_000.0, "pass"),
    ("upb", "2000000.2", -1.0, "value_fail"),
    ("upb", "1e400", -1.0, "value_fail"),
    *[
        ("upb", text, -1.0, "type_fail")
        for text in ("abc", "12f", "NaN", "0x1p3", ".", "1,250")
    ],
    ("fcl_loss", "-1", -1.0, "pass"),
    ("fcl_loss", "", 0.0, "default"),
    ("e_ltv", " ", 0, "default"),
    ("e_ltv", "0", -1, "value_fail"),
    ("month", "201013", NO_DATE, "type_fail"),
    ("month", "201000", NO_DATE, "type_fail"),
    ("month", "000001", NO_DATE, "type_fail"),
    ("month", "000101", NO_DATE, "value_fail"),
    ("month", "+20101", NO_DATE, "type_fail"),
    ("month", "0201001", NO_DATE, "type_fail"),
    ("zb_dt", None, NO_DATE, "default"),
    ("dq_stat", "999", "999", "pass"),
    ("dq_stat", "03", "!", "value_fail"),
    ("zb", None, "00", "default"),
]


@pytest.mark.parametrize(
    ("records_of", "row_with", "cases"),
    [
        (static_records, static_row, STATIC_CELLS),
        (monthly_records, monthly_row, MONTHLY_CELLS),
    ],
    ids=["static", "monthly"],
)
def test_cells_have_expected_value_and_status(spark, records_of, row_with, cases):
    records = records_of(
        spark, [row_with(**{field: text}) for field, text, _, _ in cases]
    )
    layout = records.layout
    results = records.staged().collect(), records.statuses("src_path").collect()
    for (field, text, value, status), staged_row, status_row in zip(
        cases, *results, strict=True
    ):
        status_code = status_row.statuses[layout.field_names.index(field)]
        assert (staged_row[field], status_code) == (value, STATUS_CODES[status]), (
            field,
            text,
        )
        assert (f":{field}:" in staged_row[f"qa_{layout.name}"]) == status.endswith(
            "fail"
        )


def test_numeric_parsing_matches_python_on_random_input(spark):
    def parse_in_python(text, parse, limit):
        try:
            value = parse(text.strip(" "))
        except ValueError:
            return None
        return value if "\t" not in text and -limit <= value < limit else None

    rng = Random(6)
    texts = [
        "".join(rng.choices("00112599+-..eE \t", k=rng.randrange(13)))
        for _ in range(9000)
    ]
    layout = Layout(
        "any", (FieldSpec("n", "int", "0", "n"), FieldSpec("x", "float", "0", "x"))
    )
    df = spark.createDataFrame(pa.table({"n": texts, "x": texts}))
    for text, (n, x) in zip(
        texts, Records(df, layout).accepted("n", "x").collect(), strict=True
    ):
        assert n == parse_in_python(text, int, 2**31), text
        expected = parse_in_python(text, float, 2**128)
        assert x == (expected and pytest.approx(expected, rel=1e-7, abs=1e-45)), text


def test_static_derived_fields(spark):
    rows = [
        static_row(fp_dt="201004"),
        static_row(fp_dt="x", fico="9999", ltv="999"),
        static_row(opb="1000", ltv="998"),
    ]
    staged_df = (
        static_records(spark, rows).staged().select("vintage", "prop_val", "qa_static")
    )
    assert staged_df.collect() == [
        ("2010Q2", 125_000, ""),
        ("1970Q1", -1, ":fico:fp_dt:ltv:prop_val:"),
        ("2010Q1", -1, ":prop_val:"),
    ]


def test_monthly_derived_fields(spark):
    records = monthly_records(
        spark, [monthly_row(dq_stat=code) for code in ("3", "03", "RA")]
    )
    assert records.staged().select("dq", "reo", "qa_monthly").collect() == [
        (3, "N", ""),
        (-1, "N", ":dq_stat:dq:"),
        (-1, "Y", ":dq:"),
    ]


def test_derived_fields_can_be_excluded_from_qa_column(spark):
    df = make_dataframe(spark, "monthly_raw", [monthly_row(dq_stat="RA")])
    staged_df = Records(df, replace(LAYOUTS.monthly, qa_derived=False)).staged()
    assert staged_df.select("dq", "qa_monthly").collect() == [(-1, "")]


def test_checked_values_preserve_defaults_and_valid_minus_one(spark):
    records = monthly_records(spark, [monthly_row(upb="abc", fcl_loss="-1")])
    checked_df = records.checked("upb", "fcl_loss", "fcl_exp", "zb", "zb_dt")
    assert checked_df.collect() == [(None, -1, 0, "00", None)]


def test_dates_are_validated_against_as_of_date(spark):
    df = make_dataframe(
        spark, "monthly_raw", [monthly_row(month="201002"), monthly_row(month="201003")]
    )
    records = Records(df, lenient_layouts(as_of=date(2010, 2, 1)).monthly)
    assert records.checked("month").collect() == [(date(2010, 2, 1),), (None,)]


def test_custom_derived_fields_use_earlier_fields_and_propagate_failures(spark):
    equity = DerivedField(
        "equity", "float", ("prop_val", "opb"), "prop_val - opb", "Equity", "-1"
    )
    records = static_records(spark, [static_row(), static_row(ltv="")])
    staged_df = replace(records, layout=LAYOUTS.static.extended(equity)).staged()
    assert staged_df.select("equity", "qa_static").collect() == [
        (25_000, ""),
        (-1, ":ltv:prop_val:equity:"),
    ]


def test_validates_custom_layout(spark):
    codes = ("it's", "a\\b", "${x}", "")
    unit = FieldSpec("unit", "code", "?", "Unit", codes=codes)
    layout = Layout("meters", (unit, FieldSpec("kwh", "float", "0", "Energy used")))
    rows = [(code, "-3") for code in codes] + [("other", "1e39")]
    staged_df = Records(
        spark.createDataFrame(rows, "unit string, kwh string"), layout
    ).staged()
    assert staged_df.collect() == [(code, -3, "") for code in codes] + [
        ("?", 0, ":unit:kwh:")
    ]
