"""Tests for scoring a later release with previously saved models."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from loanfold import Table
from loanfold.models.scoring import MODEL_JOBS, release_scoring
from tests.made_up import monthly_row, make_release_lines, static_row, write_folder

LOAN_KEY = ["batch", "ln_id"]
LATER_QUARTER = [
    static_row("2024Q1", ln_id="strong", fp_dt="202403", fico="810", ltv="50"),
    static_row("2024Q1", ln_id="weak", fp_dt="202403", fico="600", ltv="97"),
    static_row(
        "2024Q1", ln_id="unreadable", fp_dt="", fico="", ltv="", occ="?", rate=""
    ),
    *(
        monthly_row("2024Q1", ln_id=ln_id, month=month)
        for ln_id in ("strong", "weak", "unreadable", "orphan")
        for month in ("202403", "202404")
    ),
    monthly_row("2024Q1") | {"line_text": "deliberately|cut off"},
]


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return tmp_path_factory.mktemp("scoring")


@pytest.fixture(scope="module")
def fitted(spark, medium, store):
    jobs = MODEL_JOBS.items()
    return {
        m: fit(spark, medium.folder, f"{store}/models/{m}").toPandas()
        for m, fit in jobs
    }


@pytest.fixture(scope="module")
def scores(spark, medium, store, fitted):
    """Score reissued 2016 data and a later quarter from a folder with no raw training data."""

    def read_rows(name):
        return pq.read_table(f"{medium.folder}/{name}.parquet").to_pylist()

    raw = read_rows("static_raw") + read_rows("monthly_raw")
    reissued = [row for row in raw if "2016" in row["src_path"]]
    specs = {name: read_rows(name) for name in ("field_specs", "field_levels")}
    data_dir = write_folder(
        store / "in",
        release_lines=make_release_lines(reissued + LATER_QUARTER),
        **specs,
    )
    return release_scoring(spark, data_dir, str(store)).toPandas()


def test_reissued_loan_scores_match_training_scores(scores, fitted):
    loans = scores.merge(fitted["default"], on=LOAN_KEY)
    loan_months = scores.merge(fitted["prepayment"], on=[*LOAN_KEY, "month"])
    assert len(loan_months) > 1000
    assert (loans.default_score == loans.score).all()
    assert (loan_months.prepay_score == loan_months.score).all()


def test_scores_later_quarter_through_latest_month(scores):
    latest = scores[scores.month == date(2024, 4, 1)].set_index("ln_id")
    assert sorted(latest.index) == ["strong", "unreadable", "weak"]
    assert latest.default_score["weak"] > latest.default_score["strong"]
    assert scores.predicted_severity.between(-0.5, 1.5).all()
    for probabilities in (scores.default_score, scores.prepay_score):
        assert probabilities.between(0, 1, inclusive="neither").all()


def test_scoring_reuses_models_and_quarantines_malformed_lines(spark, scores, store):
    assert len(list(store.glob("models/*/model-*"))) == 3
    (quarantine_dir,) = store.glob("releases/*/quarantine")
    assert Table(spark, str(quarantine_dir)).read().count() == 1
