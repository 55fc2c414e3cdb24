"""Tests for the reports, using a few synthetic loans with hand-computed expected values."""

from datetime import date

import pytest

from loanfold.jobs import discover_jobs
from tests.made_up import (
    as_update,
    monthly_row,
    make_release_lines,
    static_row,
    write_folder,
)

JAN, FEB, MAR, APR, MAY = (date(2010, month, 1) for month in range(1, 6))
BATCH = "/in/2010Q1"
SALE_FIELDS = {
    "zb": "03",
    "zb_upb": "200",
    "fcl_pro_net": "160",
    "fcl_exp": "-10",
    "fcl_loss": "-50",
}


def make_loan_month(ln_id, number, upb=100, dq=0, **overrides):
    """Build a loan's monthly row for the given month number, where 1 is January 2010."""
    year, month = divmod(number - 1, 12)
    defaults = {
        "month": f"{2010 + year}{month + 1:02}",
        "age": str(number),
        "int_upb": str(upb),
    }
    return monthly_row(
        ln_id=ln_id, upb=str(upb), dq_stat=str(dq), **defaults | overrides
    )


STATIC_ROWS = [
    static_row(ln_id="gap", seller="b"),
    static_row(
        ln_id="repeat", opb="300000", fico="619", ltv="81", rate="5", state="NY"
    ),
    static_row(ln_id="after", seller="B", servicer="Oak", msa_d="10420", dti=""),
    static_row(ln_id="silent", rate="4", pre_harp_ln_id="repeat"),
]
MONTHLY_ROWS = [
    # March is missing, and one row has a null month.
    make_loan_month("gap", 1, 100),
    make_loan_month("gap", 2, 90, dq=1),
    make_loan_month("gap", 4, 95, dq=2),
    make_loan_month("gap", 5, 70, age="9", e_ltv="101", defect_dt="201005"),
    make_loan_month("gap", 6, 60, dq=5, month=None, zb="03"),
    # February is duplicated: one row has the higher balance, the other the higher delinquency.
    make_loan_month("repeat", 1, 200),
    make_loan_month("repeat", 2, 190, dq=3),
    make_loan_month("repeat", 2, 210, dq=1),
    make_loan_month("repeat", 3, 210, dq="RA"),
    make_loan_month("repeat", 4, 0, dq="RA", **SALE_FIELDS),
    # Has monthly rows after prepayment.
    make_loan_month("after", 1, 400),
    make_loan_month("after", 2, 0, zb="01"),
    make_loan_month("after", 3, 400, defect_dt="201003"),
    make_loan_month("after", 4, 300, e_ltv="100"),
    # Has no static row.
    make_loan_month("orphan", 1, 50, cur_rate="6.6"),
    make_loan_month("orphan", 2, 0, zb="01"),
]

EXPECTED = {
    "roll_rate_matrix": [
        (2010, "current", "current", 1, 400, 0.2),
        (2010, "current", "d30", 1, 100, 0.2),
        (2010, "current", "d90", 1, 200, 0.2),
        (2010, "current", "prepaid", 2, 450, 0.4),
        (2010, "d60", "current", 1, 95, 1),
        (2010, "d90", "reo", 1, 210, 1),
        (2010, "reo", "liquidated", 1, 210, 1),
    ],
    "vintage_default_curves": [
        ("2010Q1", 1, 3, 0, 0, 0),
        *(("2010Q1", age, 3, 1, 1 / 3, 0.6) for age in (2, 3, 4, 5)),
    ],
    "termination_survival": [
        (2010, 2, 3, 1, 0, 2 / 3, 1 / 3, 0),
        (2010, 4, 2, 0, 1, 1 / 3, 1 / 3, 1 / 3),
        (2010, 5, 1, 0, 0, 1 / 3, 1 / 3, 1 / 3),
    ],
    "prepayment_speeds": [
        (2010, FEB, 3, 1, 700, 400, 4 / 7, 1 - (3 / 7) ** 12),
        (2010, MAR, 1, 0, 210, 0, 0, 0),
        (2010, APR, 2, 0, 610, 0, 0, 0),
        (2010, MAY, 1, 0, 95, 0, 0, 0),
    ],
    # January's rates are 4, 5, 6 and 6, so the lower median is 5.
    "prepay_incentive_curve": [(100, 3, 1, 4 / 7), (150, 1, 1, 1)],
    "delinquency_spells": [
        (BATCH, "gap", FEB, FEB, 1, 1, "unresolved"),
        (BATCH, "gap", APR, APR, 1, 2, "cured"),
        (BATCH, "repeat", FEB, APR, 3, 3, "liquidated"),
    ],
    "consistency_audit": [
        (BATCH, "after", False, False, 0, 0, 1, 2),
        (BATCH, "gap", False, False, 1, 0, 0, 0),
        (BATCH, "repeat", True, False, 0, 0, 1, 0),
    ],
    # May is the last reporting month, so there is no row for June.
    "balance_rollforward": [
        (JAN, 0, 0, 0, 0, 0, 0, 750, 750),
        (FEB, 750, 0, 450, 0, 0, 0, 0, 300),
        (MAR, 300, 0, 0, 0, 0, 90, 400, 610),
        (APR, 610, 100, 0, 210, 0, 0, 95, 395),
        (MAY, 395, 25, 0, 0, 0, 300, 0, 70),
    ],
    "vintage_profile": [
        ("2010Q1", "Y", 3, 500_000, 667.4, 80.6, 30, 5.4, 206_790.12, 1, 0)
    ],
    "geographic_exposure": [
        ("ALL", "ALL", 2, 370, 70, 1),
        ("CA", "10180", 1, 70, 70, 7 / 37),
        ("CA", "10420", 1, 300, 0, 30 / 37),
        ("CA", "ALL", 2, 370, 70, 1),
    ],
    # The loan table retains the row with a null month, so loan "gap" counts as defaulted here.
    "fico_ltv_grid": [
        ("600", "90", 1, 1, 1, 300_000),
        ("600", "ALL", 1, 1, 1, 300_000),
        ("740", "80", 2, 1, 0.5, 200_000),
        ("740", "ALL", 2, 1, 0.5, 200_000),
        ("ALL", "80", 2, 1, 0.5, 200_000),
        ("ALL", "90", 1, 1, 1, 300_000),
        ("ALL", "ALL", 3, 2, 2 / 3, 500_000),
    ],
    "servicer_scorecard": [("Elm Servicing", 2, 2, 1.5, 4 / 3), ("Oak", 1, 0, 0.5, 0)],
    "loss_severity": [(2010, "03", 1, 200, 160, -10, -50, 0.25)],
    # Ties are broken by seller name, in ascending code point order.
    "seller_defect_ranking": [
        (2010, 1, "B", 1, 1, 1, 100_000),
        (2010, 2, "b", 1, 1, 1, 100_000),
    ],
    "refinance_links": [
        (BATCH, "silent", "repeat", BATCH, 4, 5, 80, 81, 100_000, 300_000, 0)
    ],
}


def assert_rows(df, expected):
    actual = sorted(map(tuple, df.collect()))
    assert len(actual) == len(expected), actual
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == pytest.approx(expected_row)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("book"),
        static_raw=STATIC_ROWS,
        monthly_raw=MONTHLY_ROWS,
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: discover_jobs()[job](
        spark, write_folder(tmp_path, **tables)
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, folder, job):
    assert_rows(discover_jobs()[job](spark, folder), EXPECTED[job])


def test_projection_treats_stages_without_observed_transitions_as_absorbing(
    spark, folder
):
    projection_df = discover_jobs()["roll_rate_projection"](spark, folder)
    assert_rows(
        projection_df.where("step IN (0, 2) AND expected_loans > 0"),
        [
            (0, "current", 2),
            (2, "current", 0.08),
            (2, "d30", 0.48),
            (2, "d90", 0.08),
            (2, "prepaid", 0.96),
            (2, "reo", 0.4),
        ],
    )


def test_snapshot_uses_latest_record_as_of_month(spark, folder):
    def get_snapshot(month):
        df = discover_jobs()["portfolio_snapshot"](spark, folder, month)
        return df.select("ln_id", "month", "upb", "dq", "months_stale")

    assert_rows(get_snapshot(FEB), [("gap", FEB, 90, 1, 0), ("repeat", FEB, 210, 1, 0)])
    assert_rows(
        get_snapshot(MAR), [("gap", FEB, 90, 1, 1), ("repeat", MAR, 210, -1, 0)]
    )


WORKOUT_ROWS = [
    # Defaults 12 months after its workout starts.
    make_loan_month("edge", 1, dq=2),
    make_loan_month("edge", 2, 110, mod="Y", cur_rate="4", bap="F", dq_dis="Y"),
    make_loan_month("edge", 3, bap="F"),
    make_loan_month("edge", 14, dq=3),
    # Defaults 13 months after its workout starts.
    make_loan_month("late", 2, mod="Y", bap="F"),
    make_loan_month("late", 15, dq=3),
    # A gap starts a second assistance episode; only that episode's window includes the payoff.
    make_loan_month("pause", 1, bap="F"),
    make_loan_month("pause", 3, bap="F"),
    make_loan_month("pause", 13),
    make_loan_month("pause", 15, zb="01"),
]


def test_redefault_window_includes_twelfth_month(run):
    assert_rows(
        run("modification_redefault", monthly_raw=WORKOUT_ROWS),
        [
            (BATCH, "edge", FEB, 6, 4, 100, 110, 2, 2, date(2011, 2, 1)),
            (BATCH, "late", FEB, None, 6, None, 100, None, 0, None),
        ],
    )


def test_assistance_outcome_is_evaluated_twelve_months_after_start(run):
    assert_rows(
        run("assistance_outcomes", monthly_raw=WORKOUT_ROWS),
        [
            ("F", False, "current", 1, 1 / 3),
            ("F", False, "prepaid", 1, 1 / 3),
            ("F", False, "unknown", 1, 1 / 3),
            ("F", True, "delinquent", 1, 1),
        ],
    )


def test_foreclosure_timelines_span_last_current_month_to_first_sale(run):
    monthly = [make_loan_month(ln_id, 1) for ln_id in "abcd"] + [
        make_loan_month("a", 2),
        make_loan_month("a", 4, zb="09"),
    ]
    monthly += [
        make_loan_month(ln_id, n, dq=1, zb="03")
        for ln_id, n in zip("abcde", (3, 3, 5, 10, 2))
    ]
    monthly += [make_loan_month("c", 4, dq="RA"), make_loan_month("d", 11, dq="RA")]
    static = [static_row(ln_id=ln_id, state="??") for ln_id in "abcde"]
    timelines_df = run("foreclosure_timelines", static_raw=static, monthly_raw=monthly)
    assert_rows(timelines_df, [("XX", 4, 4, 2, 9, 0.25)])


def test_release_diff_compares_cleaned_rows(run):
    new_rows = [static_row(ln_id=" a", opb="1e5"), static_row(ln_id="b", fico="1")]
    new_rows += [
        static_row(ln_id="d"),
        make_loan_month("a", 1),
        make_loan_month("a", 2),
        static_row("2022Q1"),
    ]
    diff_df = run(
        "release_diff",
        static_raw=[static_row(ln_id=ln_id) for ln_id in "abc"],
        monthly_raw=[make_loan_month("a", 1)] * 2,
        release_lines=make_release_lines(new_rows),
    )
    assert_rows(
        diff_df.drop("batch"),
        [
            ("monthly", "a", "changed", 0, 1),
            ("static", "b", "changed", 1, 1),
            ("static", "c", "removed", 1, 0),
            ("static", "d", "added", 0, 1),
        ],
    )


def test_figure_revisions_reflect_end_of_day_state(run):
    seconds_per_day = 86_400
    updates = [
        as_update(make_loan_month("a", 1, 70), 3, seconds=2 * seconds_per_day),
        as_update(make_loan_month("a", 1, 90), 1),
        *[as_update(make_loan_month("a", 1, 80, dq=3), 2)] * 2,
        as_update(make_loan_month("b", 1), 4, seconds=2 * seconds_per_day, op="D"),
        as_update(make_loan_month("c", 2), 5, op="D"),
    ]
    monthly = [
        make_loan_month("a", 1, 100),
        make_loan_month("b", 1, 10),
        make_loan_month("b", 1, 20),
    ]
    assert_rows(
        run("reported_figure_revisions", monthly_raw=monthly, monthly_updates=updates),
        [
            (JAN, date(2024, 3, 1), 2, 2, 100, 1, 0, 1),
            (JAN, date(2024, 3, 3), 2, 1, 70, 0, -1, -1),
            (FEB, date(2024, 3, 1), 1, 0, 0, 0, 0, 0),
        ],
    )
