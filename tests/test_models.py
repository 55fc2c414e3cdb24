"""Tests for model jobs: output rows, labels and holdout loss against a constant baseline."""

import numpy as np
import pandas as pd
import pytest

from loanfold import DataFolder
from loanfold.models import credit
from loanfold.models.calibration import compute_calibration, default_model_calibration
from loanfold.models.linear import LinearModel, fit_linear, fit_logistic
from loanfold.models.prepayment import prepayment_model
from tests.comparing import assert_same_rows
from tests.made_up import static_records, static_row


def log_loss(truth, chance):
    return -np.mean(truth * np.log(chance) + (1 - truth) * np.log(1 - chance))


def squared_error(truth, estimate):
    return np.mean((truth - estimate) ** 2)


def holdout_gain(pdf: pd.DataFrame, truth: str, estimate: str, loss) -> float:
    """Return the relative reduction in holdout loss compared with predicting the training mean."""
    holdout = pdf[pdf.holdout]
    train_mean = pdf[~pdf.holdout][truth].mean()
    return 1 - loss(holdout[truth], holdout[estimate]) / loss(
        holdout[truth], train_mean
    )


@pytest.mark.parametrize(
    ("job", "statement", "in_range"),
    [
        (credit.default_model, "default_labels", "score > 0 AND score < 1"),
        (prepayment_model, "prepayment_labels", "score > 0 AND score < 1"),
        (credit.severity_model, "severity_labels", "predicted BETWEEN -0.5 AND 1.5"),
    ],
)
def test_messy_rows_are_all_labelled_and_scored(spark, messy, job, statement, in_range):
    scored_df = job(spark, messy.folder)
    assert_same_rows(scored_df.drop("score", "predicted"), messy.of(statement))
    assert scored_df.where(f"({in_range}) IS NOT TRUE").isEmpty()


@pytest.mark.parametrize(
    ("job", "truth", "estimate", "loss", "least_gain"),
    [
        (credit.default_model, "label", "score", log_loss, 0.03),
        (prepayment_model, "label", "score", log_loss, 0.03),
        (credit.severity_model, "severity", "predicted", squared_error, 0.2),
        (credit.failed_score_imputation, "fico", "predicted_fico", squared_error, 0.2),
    ],
)
def test_holdout_loss_beats_constant_baseline(
    spark, large, job, truth, estimate, loss, least_gain
):
    predictions = job(spark, large.folder).toArrow().to_pandas().dropna(subset=truth)
    assert holdout_gain(predictions, truth, estimate, loss) > least_gain


def test_calibration_aggregates_by_score_band(spark):
    rows = [(True, 1, 0.25)] * 3 + [(True, 0, 0.4), (True, 0, 0.5), (False, 0, 0.01)]
    bands_df = compute_calibration(
        spark.createDataFrame(rows, ["holdout", "label", "score"])
    )
    assert sorted(bands_df.collect()) == [
        (False, 1 / 128, 1, 0, 0.01, pytest.approx(-0.01 / 0.0099**0.5)),
        (True, 0.25, 4, 3, pytest.approx(1.15), pytest.approx(1.85 / 0.8025**0.5)),
        (True, 0.5, 1, 0, 0.5, -1),
    ]


def test_default_model_is_calibrated(spark, large):
    bands = (
        default_model_calibration(spark, large.folder).where("expected >= 5").collect()
    )
    assert len(bands) >= 8 and all(abs(band.z) < 3 for band in bands)


def test_saved_model_scores_match_rerun_with_different_partitioning(
    spark, messy, tmp_path
):
    credit.default_model(spark, messy.folder, str(tmp_path))
    scored_df = credit.predict_default_probabilities(
        DataFolder(spark, messy.folder).static, str(tmp_path)
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    rerun_df = credit.default_model(other_session, messy.folder).select(
        scored_df.columns
    )
    with_history_df = scored_df.join(rerun_df, ["batch", "ln_id"], "left_semi")
    assert sorted(with_history_df.collect()) == sorted(rerun_df.collect())


def test_imputation_preserves_valid_scores_without_holdout_leakage(spark):
    def run_imputation(fico_fn):
        rows = [
            static_row(ln_id=f"F10Q1{n:07d}", rate=str(3 + n % 4 / 4), fico=fico_fn(n))
            for n in range(80)
        ]
        return sorted(
            credit.impute_credit_scores(static_records(spark, rows)).collect()
        )

    def make_correlated_fico(n):
        return str(800 - n % 4 * 30) if n % 7 else "9999"

    before = run_imputation(make_correlated_fico)
    assert all(row.filled_fico == (row.fico or row.predicted_fico) for row in before)
    assert all(
        abs(row.filled_fico - 800 + n % 4 * 30) < 10 for n, row in enumerate(before)
    )

    assert any(row.holdout for row in before)
    after = run_imputation(
        lambda n: "301" if before[n].holdout else make_correlated_fico(n)
    )
    assert [row.predicted_fico for row in after] == [
        row.predicted_fico for row in before
    ]


def test_empty_input_or_constant_labels_yield_intercept_only_model(spark):
    df = spark.range(9).selectExpr("id", "0 AS label")
    assert fit_linear(df, "label", ["id"], fallback=5.0) == LinearModel(0.0, {})
    assert fit_linear(df.limit(0), "label", ["id"], fallback=5.0) == LinearModel(
        5.0, {}
    )
    probabilities_df = df.select(fit_logistic(df, "label", ["id"]).chance())
    assert probabilities_df.first()[0] == pytest.approx(0.05)
