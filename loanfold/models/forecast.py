"""Forecast each open loan's expected balance, prepayments, defaults and losses to maturity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import (
    TERMINAL_STATUSES,
    LOAN_KEY_COLUMNS,
    DELINQUENCY_STAGES,
    STATUS_FIELDS,
    STATUSES,
    is_terminated,
    status_index,
)
from loanfold.models import credit
from loanfold.models.linear import fit_linear
from loanfold.models.transitions import (
    SEASONING_MONTHS,
    fit_transitions,
    with_transition_features,
)
from loanfold.operators.records import Records
from loanfold.session import materialize
from loanfold.sources.data_folder import DataFolder

ASSUMED_MONTHS_LEFT = 360

POSITION_COLUMNS = ("months_left", "young_months", "severity", "upb", "monthly_rate")

# Every flow except "defaulted" reduces the balance. A defaulted balance remains outstanding until
# the loan cures or is liquidated.
FLOW_COLUMNS = ("amortized", *TERMINAL_STATUSES, "defaulted")
MEASURE_COLUMNS = ("start_upb", *FLOW_COLUMNS, "loss", "end_upb", "survival")
FORECAST_SCHEMA = (
    "batch string, ln_id string, last_month date, year int, year_no int, "
    + ", ".join(f"{name} double" for name in MEASURE_COLUMNS)
)


def get_open_positions(static: Records, monthly: Records) -> DataFrame:
    """Return non-terminated loans with a positive balance, as of their last reported balance."""
    fields = ("month", "upb", *STATUS_FIELDS, "cur_rate", "r_term_lgl")
    has_month = F.col("month").isNotNull()
    latest_df = (
        monthly.checked(*LOAN_KEY_COLUMNS, *fields)
        .groupBy(*LOAN_KEY_COLUMNS)
        .agg(
            F.max(
                F.when(has_month & F.col("upb").isNotNull(), F.struct(*fields))
            ).alias("latest"),
            F.count_if(has_month & is_terminated()).alias("endings"),
        )
        .where("endings = 0 AND latest.upb > 0")
        .select(*LOAN_KEY_COLUMNS, "latest.*")
    )
    months_left_sql = f"coalesce(r_term_lgl, term - loan_age, {ASSUMED_MONTHS_LEFT})"
    return with_transition_features(latest_df, static).withColumns(
        {
            "stage": F.coalesce(
                status_index(), F.lit(DELINQUENCY_STAGES.index("current"))
            ),
            "months_left": F.expr(f"greatest({months_left_sql}, 1)"),
            "monthly_rate": F.expr("coalesce(cur_rate, rate, offered_rate, 0) / 1200"),
            "young_months": F.expr(f"coalesce({SEASONING_MONTHS + 1} - loan_age, 0)"),
        }
    )


def project_cash_flows(
    positions_df: DataFrame, transition_weights: np.ndarray
) -> DataFrame:
    """Project open positions with a ``severity`` to maturity, one row per loan and calendar year.

    The first row (``year_no`` 1) runs from the month after the loan's last report to year end, so
    rows with the same ``year`` cover the same months and can be summed.

    Each month, a loan's stage probabilities are updated using the transition weights, and its
    balance amortizes on a level-payment schedule. Offered rates are held at their last known
    value. The computation is vectorized over each Arrow batch of loans.
    """
    num_stages = len(DELINQUENCY_STAGES)
    d90_index = DELINQUENCY_STAGES.index("d90")
    default_indices = [STATUSES.index(name) for name in ("d90", "reo", "liquidated")]

    def compute_probs(features: np.ndarray, unseasoned: bool) -> np.ndarray:
        """Return transition probabilities indexed by stage, next status and loan."""
        adjusted_features = np.vstack(
            [features[:-1], np.full(features.shape[1], unseasoned)]
        )
        exp_logits = np.exp(transition_weights.transpose(0, 2, 1) @ adjusted_features)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def project_years(
        loans_pdf: pd.DataFrame, month_offset: int
    ) -> Iterator[pd.DataFrame]:
        months_left, unseasoned_months, severity, balance, rate = (
            loans_pdf[name].to_numpy(float) for name in POSITION_COLUMNS
        )
        rate = np.maximum(rate, 1e-12)
        features = np.column_stack(loans_pdf["traits"])
        transition_probs = compute_probs(features, unseasoned=True)
        seasoned_probs = compute_probs(features, unseasoned=False)
        stage_probs = np.eye(num_stages).take(loans_pdf["stage"], axis=1)
        for year in range(int(np.ceil((month_offset + months_left.max()) / 12))):
            months = range(
                max(12 * year - month_offset, 0), 12 * year + 12 - month_offset
            )
            flows = dict.fromkeys(FLOW_COLUMNS, 0.0) | {
                "start_upb": balance * stage_probs.sum(axis=0)
            }
            for month in months:
                becomes_seasoned = np.maximum(unseasoned_months, 0) == month
                transition_probs[..., becomes_seasoned] = seasoned_probs[
                    ..., becomes_seasoned
                ]
                from_performing, from_defaulted = (
                    np.einsum(
                        "sn,stn->tn",
                        stage_probs[stage_slice],
                        transition_probs[stage_slice],
                    )
                    for stage_slice in (slice(d90_index), slice(d90_index, None))
                )
                stage_probs, exit_probs = np.split(
                    from_performing + from_defaulted, [num_stages]
                )
                for name, exit_prob in zip(TERMINAL_STATUSES, exit_probs):
                    flows[name] += balance * exit_prob
                flows["defaulted"] += balance * from_performing[default_indices].sum(
                    axis=0
                )
                principal_fraction = rate / np.expm1(
                    np.maximum(months_left - month, 1) * np.log1p(rate)
                )
                principal_due = balance * np.where(
                    months_left - month <= 1, 1, principal_fraction
                )
                flows["amortized"] += principal_due * stage_probs.sum(axis=0)
                balance = balance - principal_due
            survival = stage_probs.sum(axis=0) * (balance > 0)
            forecast_pdf = loans_pdf[["batch", "ln_id", "last_month"]].assign(
                **flows,
                year=loans_pdf["first_year"] + year,
                year_no=year + 1,
                loss=flows["liquidated"] * severity,
                end_upb=balance * survival,
                survival=survival,
            )
            yield forecast_pdf[months_left > months.start]

    def project_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for month_offset, loans_pdf in batch.groupby("months_gone"):
                yield pd.concat(project_years(loans_pdf, month_offset))

    # Rows are small but compute-heavy, so the partition count must not be based on data size.
    num_partitions = int(
        positions_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    date_exprs = (
        "year(add_months(month, 1)) AS first_year",
        "month(month) % 12 AS months_gone",
    )
    input_df = positions_df.selectExpr(
        *LOAN_KEY_COLUMNS,
        "month AS last_month",
        *date_exprs,
        "stage",
        "traits",
        *POSITION_COLUMNS,
    )
    return input_df.repartition(num_partitions, *LOAN_KEY_COLUMNS).mapInPandas(
        project_batches, FORECAST_SCHEMA
    )


def forecast_losses(static: Records, monthly: Records) -> DataFrame:
    """Fit the transition and severity models on loan history, then project the open loans."""
    liquidations_df = materialize(
        credit.severity_examples(static, monthly), "severity-examples"
    )
    severity_model = fit_linear(
        liquidations_df,
        "severity",
        credit.SEVERITY_INPUTS_AT_ORIGINATION,
        credit.ASSUMED_SEVERITY,
    )
    positions_df = get_open_positions(static, monthly).withColumn(
        "severity", severity_model.estimate(0, 1)
    )
    return project_cash_flows(positions_df, fit_transitions(static, monthly))


def lifetime_loss_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected cash flows and losses of each open loan, by year to maturity.

    Summing ``loss`` gives the lifetime loss to reserve for. In every row, ``end_upb`` equals
    ``start_upb`` minus the amortized, prepaid, liquidated and removed amounts.
    """
    data = DataFolder(spark, data_dir)
    return forecast_losses(data.static, data.monthly)
