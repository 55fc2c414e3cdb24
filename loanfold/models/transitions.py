"""Monthly status transition probabilities by delinquency stage, credit, loan age and rate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfold.functions.loans import (
    LOAN_KEY_COLUMNS,
    DELINQUENCY_STAGES,
    STATUS_FIELDS,
    STATUSES,
    status_index,
)
from loanfold.functions.months import payment_age
from loanfold.models import inputs
from loanfold.operators.panel import loan_terms, get_month_transitions, next_value
from loanfold.operators.records import Records

# Each feature is rounded to an integer and clipped to its range. Any number of transitions thus
# aggregates to at most 50,000 groups, and the fit needs only the count per group.
BINNED_FEATURES = (
    (inputs.CREDIT_SCORE, -3, 2),
    (inputs.LEVERAGE, -2, 2),
    (inputs.DEBT_BURDEN, -2, 2),
    ("2 * (coalesce(cur_rate, rate) - offered_rate)", 0, 3),
)
SEASONING_MONTHS = 12

SLOPE_PENALTY = 4.0
NEWTON_STEPS = 100
CONVERGENCE_TOLERANCE = 1e-6
UNSEEN_TRANSITION_LOGIT = -50.0


def with_transition_features(loan_months_df: DataFrame, static: Records) -> DataFrame:
    """Add loan terms, ``loan_age`` and the ``traits`` feature array to rows with month and rate.

    The array holds an intercept term, the binned features and a first-year flag, in that order.
    Loans without a static record are retained and get the features of a typical loan.
    """
    loans_df = loan_terms(
        static, "fp_dt", "fico", "ltv", "dti", "rate", "term", "mi", "opb"
    )
    joined_df = loan_months_df.join(loans_df, list(LOAN_KEY_COLUMNS), "left")
    joined_df = joined_df.withColumn("loan_age", payment_age("fp_dt", "month"))
    rates_df = inputs.offered_rates(loans_df)
    with_rates_df = inputs.with_offered_rate(
        joined_df, "month", rates_df, static.layout.as_of
    )
    return with_rates_df.withColumn("traits", _build_feature_array())


def fit_transitions(static: Records, monthly: Records) -> np.ndarray:
    """Fit a multinomial logit per stage. Return weights indexed by stage, feature and next status.

    Unobserved transitions get effectively zero probability, and a stage with no observed
    transitions is treated as an absorbing state.
    """
    month_pairs_df = get_month_transitions(
        monthly, ["cur_rate", *STATUS_FIELDS], STATUS_FIELDS
    ).withColumns({"stage": status_index(), "target": status_index(next_value)})
    transitions_df = month_pairs_df.where(
        f"stage < {len(DELINQUENCY_STAGES)} AND target IS NOT NULL"
    )
    counts_df = (
        with_transition_features(transitions_df, static)
        .groupBy("stage", "traits", "target")
        .count()
    )
    count_rows = sorted(counts_df.collect())

    weights = np.zeros(
        (len(DELINQUENCY_STAGES), len(BINNED_FEATURES) + 2, len(STATUSES))
    )
    weights[:, 0, :] = UNSEEN_TRANSITION_LOGIT
    for stage in range(len(DELINQUENCY_STAGES)):
        stage_rows = [row for row in count_rows if row.stage == stage]
        if not stage_rows:
            weights[stage, 0, stage] = 0
            continue
        targets = sorted({row.target for row in stage_rows})
        counts = np.array(
            [[row["count"] * (row.target == t) for t in targets] for row in stage_rows]
        )
        weights[stage][:, targets] = _fit_multinomial_logit(
            np.array([row.traits for row in stage_rows]), counts
        )
    return weights


def _build_feature_array() -> Column:
    bin_exprs = [
        f"least(greatest(rint(coalesce({sql}, 0)), {lower_bound}), {upper_bound})"
        for sql, lower_bound, upper_bound in BINNED_FEATURES
    ]
    return F.expr(
        f"array(1d, {', '.join(bin_exprs)}, if(loan_age <= {SEASONING_MONTHS}, 1d, 0d))"
    )


def _fit_multinomial_logit(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Maximize the penalized likelihood by damped Newton steps, starting from class frequencies."""
    num_features = features.shape[1]
    num_classes = counts.shape[1]
    weights = np.zeros((num_features, num_classes))
    weights[0] = np.log(counts.sum(axis=0) / counts.sum())
    penalty = np.repeat([0.0] + [SLOPE_PENALTY] * (num_features - 1), num_classes)
    row_totals = counts.sum(axis=1, keepdims=True)
    for _ in range(NEWTON_STEPS):
        exp_logits = np.exp(features @ weights)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = (
            features.T @ (counts - row_totals * probs)
        ).ravel() - penalty * weights.ravel()
        covariance = (row_totals * probs)[:, :, None] * (
            np.eye(num_classes) - probs[:, None, :]
        )
        hessian = np.einsum(
            "ni,nj,nab->iajb", features, features, covariance, optimize=True
        )
        penalized_hessian = hessian.reshape(weights.size, -1) + np.diag(penalty)
        step = np.linalg.lstsq(penalized_hessian, gradient)[0].reshape(weights.shape)
        weights += step / max(1.0, np.abs(step).max())
        if gradient @ step.ravel() < CONVERGENCE_TOLERANCE:
            return weights
    raise ArithmeticError(
        f"the transition model did not converge in {NEWTON_STEPS} steps"
    )
