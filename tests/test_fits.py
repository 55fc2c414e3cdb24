"""Tests for grouped regressions and loan segmentation against in-memory reference results."""

import numpy as np
import pandas as pd
import pytest

from loanfold import Table
from loanfold.models.least_squares import (
    rate_spread_regression,
    repeat_value_index,
    estimate_market_rates,
)
from loanfold.models.segments import loan_segments, segment_loans
from tests.made_up import static_records, static_row

LOAN_KEY = ["batch", "ln_id"]


def index_by_loan(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index(LOAN_KEY).sort_index()


@pytest.fixture(params=["messy", "medium"])
def data(request):
    return request.getfixturevalue(request.param)


def test_fitted_rates_match_numpy_least_squares(spark, data):
    loans = data.query(
        """SELECT batch, ln_id, vintage, rate::DOUBLE AS paid, 1 AS one, fico, ltv,
            occ = 'I' AS investor, term <= 180 AS short
        FROM loan_terms"""
    ).drop_null()
    fitted = rate_spread_regression(spark, data.folder).toPandas()
    joined = loans.to_pandas().merge(fitted, on=[*LOAN_KEY, "vintage"])
    assert len(joined) == len(fitted) == loans.num_rows
    for _, vintage in joined.groupby("vintage"):
        design = vintage[["one", "fico", "ltv", "investor", "short"]].to_numpy(float)
        weights = np.linalg.lstsq(design, vintage.paid, rcond=1e-12)[0]
        np.testing.assert_allclose(vintage.fitted_rate, design @ weights, atol=1e-9)


def test_regression_handles_single_loan_and_collinear_features(spark):
    rows = [static_row(ln_id="lone", fp_dt="201501", rate="4.5")]
    rows += [
        static_row(ln_id=str(n), fico=str(700 + 30 * n), ltv=str(60 + 7 * n), rate=rate)
        for n, rate in enumerate(["3", "6", "6"])
    ]
    fitted_df = estimate_market_rates(static_records(spark, rows)).select(
        "ln_id", "fitted_rate"
    )
    assert dict(fitted_df.collect()) == pytest.approx(
        {"lone": 4.5, "0": 3.5, "1": 5, "2": 6.5}
    )


def test_price_index_matches_ridge_solution(spark, data):
    pairs = data.query(
        """SELECT state, year(fp_dt) AS sold, year(prior.fp_dt) AS bought,
            ln(opb::DOUBLE / ltv / prior.opb * prior.ltv) AS growth
        FROM loan_terms JOIN prior_loans USING (batch, ln_id)
        WHERE state = prior.state AND sold > bought"""
    ).drop_null()
    expected = []
    for state, homes in pairs.to_pandas().groupby("state"):
        years = sorted({*homes.sold, *homes.bought})
        design = np.array(
            [(homes.sold == year) * 1 - (homes.bought == year) for year in years]
        ).T
        penalized = np.vstack([design, 0.1 * np.eye(len(years))])
        log_levels = np.linalg.lstsq(
            penalized, np.append(homes.growth, np.zeros(len(years)))
        )[0]
        index = map(pytest.approx, 100 * np.exp(log_levels - log_levels[0]))
        expected += [
            (state, *row) for row in zip(years, abs(design).sum(axis=0), index)
        ]
    assert (
        expected
        and sorted(repeat_value_index(spark, data.folder).collect()) == expected
    )


def test_segments_are_compact_saved_and_reproducible(spark, medium, tmp_path):
    terms = medium.query(
        "SELECT batch, ln_id, fico, ltv, dti, rate::DOUBLE, ln(opb::DOUBLE) FROM loan_terms"
    )
    features = index_by_loan(terms.drop_null().to_pandas())
    features = (features - features.mean()) / features.std(ddof=0)
    actual = index_by_loan(
        loan_segments(spark, medium.folder, str(tmp_path)).toPandas()
    )
    assert actual.index.equals(features.index) and set(actual.segment) == set(range(20))

    centroids = features.groupby(actual.segment).mean().to_numpy()
    distances = np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2)
    expected_distances = distances[range(len(actual)), actual.segment]
    np.testing.assert_allclose(actual.distance, expected_distances, atol=1e-8)
    assert np.mean(distances.argmin(axis=1) == actual.segment) >= 0.95
    assert np.sum(actual.distance**2) <= np.sum(features.to_numpy() ** 2) / 2

    stored_df = Table(spark, str(tmp_path)).read().select("segment", "loans")
    assert dict(stored_df.collect()) == actual.segment.value_counts().to_dict()

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    rerun = index_by_loan(loan_segments(other_session, medium.folder).toPandas())
    pd.testing.assert_frame_equal(rerun, actual)


def test_fewer_distinct_points_than_segments_yields_one_segment_per_point(
    spark, tmp_path
):
    rows = [
        static_row(ln_id=str(n), fico=str(700 + n % 2), rate="4.1") for n in range(30)
    ]
    actual = segment_loans(
        static_records(spark, rows), Table(spark, str(tmp_path))
    ).collect()
    assert len({(int(row.ln_id) % 2, row.segment) for row in actual}) == 2
    assert len({row.segment for row in actual}) == 2 and {
        row.distance for row in actual
    } == {0}
