"""Tests for the loan table, using a few loans with hand-computed expected values."""

from datetime import date

import pytest
from loanfold.functions.loans import bucket
from tests.made_up import make_loan_book, monthly_row, static_row

JAN, FEB, MAR = (date(2010, month, 1) for month in (1, 2, 3))
NO_DATE = date(1970, 1, 1)

# Field overrides per loan: its static row, then its January, February and March rows.
CASES = {
    "clean": ({}, {}, {}, {}),
    "no start": ({"fp_dt": ""}, {}, {}, {}),
    "some bad": (
        {"fico": "900"},
        {"upb": "x", "age": "x"},
        {"upb": "x", "age": "x"},
        {"age": "x"},
    ),
    "sold twice": ({}, {"fcl_loss": "-9", "fcl_exp": "-2"}, {"fcl_pro_net": "7"}, {}),
    "cancelling": (
        {},
        {"fcl_pro_net": "5", "fcl_pro_mi": "-5"},
        {"fcl_taxes": "-3"},
        {},
    ),
    "bad loss": ({}, {}, {"fcl_loss": "abc"}, {}),
    "modified": (
        {},
        {"mod_t_loss": "8"},
        {"step_mod": "Y", "mod_t_loss": "3"},
        {"mod": "Y"},
    ),
    "ended": (
        {},
        {"lp_dt": "201002"},
        {"zb_dt": "201002", "zb_upb": "50"},
        {"lp_dt": "201001"},
    ),
}


@pytest.fixture(scope="module")
def rows(spark):
    static = [
        static_row(ln_id=ln_id, **overrides[0]) for ln_id, overrides in CASES.items()
    ]
    monthly = [
        monthly_row(ln_id=ln_id, month=f"20100{month}", **overrides[month])
        for month in (3, 1, 2)
        for ln_id, overrides in CASES.items()
    ]
    static += [static_row(ln_id="doubled", units="9")] * 2 + [
        static_row(ln_id="misfiled")
    ]
    monthly += [monthly_row(ln_id="doubled"), monthly_row("2010Q2", ln_id="misfiled")]
    return make_loan_book(spark, static, monthly).table().collect()


@pytest.fixture(scope="module")
def loans(rows):
    return {row.ln_id: row for row in rows}


def test_loan_requires_static_and_monthly_rows_in_same_batch(rows):
    assert sorted(row.ln_id for row in rows) == sorted([*CASES, "doubled", "doubled"])


def test_history_is_sorted_by_month_and_includes_loan_age(loans):
    ages = [(entry.month, entry.age_fp_dt) for entry in loans["clean"].monthly]
    assert ages == [(JAN, 1), (FEB, 2), (MAR, 3)]
    assert {entry.age_fp_dt for entry in loans["no start"].monthly} == {-1000}


def test_loan_without_events_has_empty_lists_and_zeros(loans):
    loan = loans["clean"]
    assert (loan.qa, loan.all_fail, loan.mod) == ([], [], [])
    assert (loan.fcl_month, loan.fcl_loss, loan.mod_t_loss) == (NO_DATE, 0, 0)
    assert (loan.zip3, loan.standard) == ("900", "Y")


def test_validation_failures_are_counted_per_field(loans):
    assert loans["some bad"].qa == [("fico", 1), ("upb", 2), ("age", 3)]
    assert loans["some bad"].all_fail == ["fico", "age"]
    assert loans["doubled"].qa == [("units", 2)]


def test_all_foreclosure_amounts_come_from_latest_event(loans):
    loan = loans["sold twice"]
    assert (loan.fcl_month, loan.fcl_pro_net, loan.fcl_exp, loan.fcl_loss) == (
        FEB,
        7,
        0,
        0,
    )


def test_foreclosure_is_recorded_for_invalid_amount_but_not_offsetting_proceeds(loans):
    assert loans["cancelling"].fcl_month == NO_DATE
    assert (loans["bad loss"].fcl_month, loans["bad loss"].fcl_loss) == (FEB, -1)


def test_modifications_are_listed_with_latest_total_loss(loans):
    assert loans["modified"].mod == [(JAN, 0, "N"), (FEB, 0, "Y")]
    assert loans["modified"].mod_t_loss == 3


def test_maxima_are_computed_per_column(loans):
    loan = loans["ended"]
    assert (loan.lp_dt, loan.zb_dt, loan.zb_upb, loan.defect_dt) == (
        FEB,
        FEB,
        50,
        NO_DATE,
    )


def test_bucket_sums_set_bit_positions(spark):
    def compute_bucket(ln_id):
        word = int.from_bytes(ln_id.encode()[4:12], "little")
        return sum(position for position in range(64) if word >> position & 1) % 20

    ids = [
        "F99Q10000001",
        "F10Q21234567",
        "A05Q49999999",
        "F99",
        "",
        "F21Q3000012",
        "F10Q€€€€€",
    ]
    buckets_df = spark.createDataFrame(
        [(ln_id,) for ln_id in ids], "ln_id string"
    ).selectExpr(bucket())
    assert [row[0] for row in buckets_df.collect()] == list(map(compute_bucket, ids))
    assert list(map(compute_bucket, ids[:6])) == [16, 1, 11, 0, 0, 9]
