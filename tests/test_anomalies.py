"""Tests that loan histories with injected anomalies rank highest, with the expected reasons."""

from datetime import date

from loanfold.models.anomalies import history_anomaly_scores, rank_anomalies
from tests.comparing import assert_same_rows
from tests.made_up import make_loan_book, monthly_row, static_row

# Field overrides applied to the last month of otherwise valid synthetic loans.
INJECTED_ANOMALIES = {
    "jump and leap": {"upb": "99000", "dq_stat": "5"},
    "repriced": {"cur_rate": "9"},
    "slipped 1": {"age": "40"},
    "slipped 2": {"age": "40"},
    "modified": {"upb": "99000", "cur_rate": "2", "mod": "Y"},
    "unreadable": {"upb": "x", "age": "x"},
}


def test_rare_anomalies_rank_first(spark):
    overrides_by_loan = {
        f"sound {number}": {} for number in range(20)
    } | INJECTED_ANOMALIES
    monthly = [
        monthly_row(
            ln_id=ln_id,
            month=f"20100{n}",
            upb=str(90_000 - n),
            age=str(n),
            r_term_lgl=str(360 - n),
        )
        | (overrides if n == 5 else {})
        for ln_id, overrides in overrides_by_loan.items()
        for n in (1, 2, 4, 5)
    ]
    book = make_loan_book(
        spark, [static_row(ln_id=ln_id) for ln_id in overrides_by_loan], monthly
    )
    ranked = (
        rank_anomalies(book.static, book.monthly).orderBy("place", "ln_id").collect()
    )
    assert [(row.place, row.ln_id, row.reasons) for row in ranked[:4]] == [
        (1, "jump and leap", ["balance_jumps", "arrears_outrun_time"]),
        (2, "repriced", ["fixed_rate_moves"]),
        (3, "slipped 1", ["age_slips"]),
        (3, "slipped 2", ["age_slips"]),
    ]
    assert ranked[0].first_odd_month == date(2010, 5, 1)
    assert {(row.place, row.score, row.first_odd_month) for row in ranked[4:]} == {
        (5, 0, None)
    }


def test_every_loan_is_ranked_by_score(spark, messy):
    ranked = history_anomaly_scores(spark, messy.folder)
    loans = messy.query(
        "SELECT batch, ln_id, count(*)::INT AS months FROM loan_months GROUP BY ALL"
    )
    assert_same_rows(ranked.select(loans.column_names), loans)
    ranked_pdf = ranked.toPandas()
    assert (
        ranked_pdf.place == ranked_pdf.score.rank(method="min", ascending=False)
    ).all()
