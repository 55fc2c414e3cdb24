"""Tests for the lifetime loss forecast: cash flows, transition model fitting and backtesting."""

from random import Random

import numpy as np
import pytest

from loanfold import DataFolder
from loanfold.functions.loans import DELINQUENCY_STAGES, STATUSES
from loanfold.models.forecast import (
    forecast_losses,
    lifetime_loss_forecast,
    project_cash_flows,
)
from loanfold.models.transitions import UNSEEN_TRANSITION_LOGIT, fit_transitions
from tests.made_up import make_loan_book, monthly_row, static_row


def test_constant_hazards_match_closed_form_cash_flows(spark):
    weights = np.zeros((len(DELINQUENCY_STAGES), 2, len(STATUSES)))
    weights[:, 0] = UNSEEN_TRANSITION_LOGIT
    for status, probability in {
        "current": 0.97,
        "prepaid": 0.02,
        "liquidated": 0.01,
    }.items():
        weights[:, 0, STATUSES.index(status)] = np.log(probability)
    positions_df = spark.sql(
        """SELECT 'b' batch, string(months_left) ln_id, DATE '2019-12-01' month, 1000f upb, 0 stage,
            months_left, 0.005d monthly_rate, 3 young_months, 0.4d severity, array(1d, 1d) traits
        FROM VALUES (18), (1) AS t(months_left)"""
    )
    forecast = (
        project_cash_flows(positions_df.coalesce(1), weights)
        .toPandas()
        .set_index(["ln_id", "year_no"])
    )
    assert sorted(forecast.index) == [("1", 1), ("18", 1), ("18", 2)]

    months = np.arange(18)
    at_risk = 1000 * (1.005**18 - 1.005**months) / (1.005**18 - 1) * 0.97**months
    first_year = forecast.loc["18", 1]
    second_year = forecast.loc["18", 2]
    assert first_year.prepaid == pytest.approx(0.02 * at_risk[:12].sum())
    assert first_year.defaulted == pytest.approx(0.01 * at_risk[:12].sum())
    assert (first_year.end_upb, first_year.survival) == pytest.approx(
        (at_risk[12], 0.97**12)
    )
    assert second_year.loss == pytest.approx(0.4 * 0.01 * at_risk[12:].sum())
    assert (second_year.end_upb, second_year.survival) == (0, 0)


def test_transition_model_learns_higher_delinquency_for_low_fico(spark):
    rng, static, monthly = Random(4), [], []
    for i in range(3000):
        fico, dq_probability = (("640", 0.3), ("790", 0.03))[i % 2]
        static.append(
            static_row(ln_id=str(i), fico=fico, ltv="75", dti="35", fp_dt="200501")
        )
        dq_status = str(int(rng.random() < dq_probability))
        monthly.append(monthly_row(ln_id=str(i)))
        monthly.append(monthly_row(ln_id=str(i), month="201002", dq_stat=dq_status))
    book = make_loan_book(spark, static, monthly)
    weights = fit_transitions(book.static, book.monthly)

    def predict_probabilities(stage, score_band):
        odds = np.exp(
            [1, score_band, 0, 0, 0, 0] @ weights[DELINQUENCY_STAGES.index(stage)]
        )
        return dict(zip(STATUSES, odds / odds.sum()))

    assert predict_probabilities("current", -2)["d30"] == pytest.approx(0.3, abs=0.03)
    assert predict_probabilities("current", 1)["d30"] == pytest.approx(0.03, abs=0.015)
    assert predict_probabilities("current", 1)["prepaid"] == pytest.approx(0)
    assert predict_probabilities("reo", 0)["reo"] == pytest.approx(1)


def test_loan_without_static_row_is_forecast_by_calendar_year(spark):
    monthly = [
        monthly_row(
            ln_id="orphan", month=month, upb="1500", cur_rate="0", r_term_lgl="15"
        )
        for month in ("201009", "201010")
    ]
    book = make_loan_book(spark, [static_row()], monthly)
    forecast = forecast_losses(book.static, book.monthly).orderBy("year").toPandas()
    assert forecast[["year", "year_no"]].values.tolist() == [
        [2010, 1],
        [2011, 2],
        [2012, 3],
    ]
    np.testing.assert_allclose(forecast.amortized, [200, 1200, 100])
    np.testing.assert_allclose(forecast.start_upb, [1500, 1300, 100])


def test_fit_transitions_raises_on_non_convergence(spark, messy, monkeypatch):
    monkeypatch.setattr("loanfold.models.transitions.NEWTON_STEPS", 1)
    data = DataFolder(spark, messy.folder)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_transitions(data.static, data.monthly)


def test_forecast_reconciles_with_open_balances(spark, messy):
    forecast = (
        lifetime_loss_forecast(spark, messy.folder).toPandas().sort_values("year_no")
    )
    assert (forecast.select_dtypes("number") >= 0).all(axis=None)
    outflows = (
        forecast.amortized + forecast.prepaid + forecast.liquidated + forecast.removed
    )
    np.testing.assert_allclose(
        forecast.start_upb - outflows, forecast.end_upb, atol=1e-6
    )

    by_loan = forecast.groupby(["batch", "ln_id"])
    assert (by_loan.end_upb.last() == 0).all() and (
        forecast.loss <= forecast.liquidated
    ).all()
    open_loans = messy.query(
        """SELECT batch, ln_id, arg_max(upb, n) AS owed
        FROM loan_months
        GROUP BY ALL HAVING count(*) FILTER (zb != '00') = 0 AND owed > 0"""
    ).to_pylist()
    balances = {(loan["batch"], loan["ln_id"]): loan["owed"] for loan in open_loans}
    assert by_loan.start_upb.first().to_dict() == balances


def test_backtested_prepayments_are_close_to_actuals(spark, medium):
    data = DataFolder(spark, medium.folder)
    static = data.static.where("trim(fp_dt) <= '202101'")
    monthly = data.monthly.where("trim(month) <= '202012'")
    first_year = forecast_losses(static, monthly).where("year = 2021").toPandas()
    payoffs = medium.query(
        "SELECT batch, ln_id, upb FROM month_pairs WHERE next.zb = '01' AND year(next.month) = 2021"
    )
    observed_prepaid = first_year.merge(
        payoffs.to_pandas(), on=["batch", "ln_id"]
    ).upb.sum()
    assert first_year.prepaid.sum() == pytest.approx(observed_prepaid, rel=0.25)
