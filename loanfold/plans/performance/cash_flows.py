"""Loan cash flow reports: balance roll-forward, amortization gap and realized yield."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.functions.loans import (
    ZB_LIQUIDATED,
    LOAN_KEY_COLUMNS,
    ZB_PREPAID,
    ZB_OPEN,
    is_terminated,
    is_liquidated,
    is_open,
)
from loanfold.functions.measures import total
from loanfold.functions.months import payment_age, scheduled_balance_factor
from loanfold.operators.fold import partition_for_sort
from loanfold.operators.panel import (
    loan_history_window,
    loan_months,
    loan_terms,
    get_month_transitions,
    next_value,
)
from loanfold.operators.records import Records
from loanfold.sources.data_folder import DataFolder

MAX_NEWTON_STEPS = 60

# Newton's method converges quadratically, so the error after a step this small is negligible.
CONVERGENCE_TOLERANCE = 1e-8


def compute_balance_movements(monthly: Records) -> DataFrame:
    """Compute each month's opening balance, outflows, inflows and closing balance.

    ``unreported`` is the balance of loans with no usable row that month. When they report again,
    they count under ``entered`` along with new loans. The output ends at the last reported month.
    """
    transitions = get_month_transitions(monthly, ["upb", "zb"], ["upb", "zb"])
    upb = F.when(is_open(), F.col("upb").cast("double"))
    next_upb = next_value("upb")
    next_zb = next_value("zb")
    exit_conditions = {
        "prepaid": next_zb == ZB_PREPAID,
        "liquidated": is_liquidated(next_value),
        "removed": is_terminated(next_value)
        & ~next_zb.isin(ZB_PREPAID, *ZB_LIQUIDATED),
    }
    remains_open = (is_open() & (next_zb == ZB_OPEN) & (next_upb >= 0)).eqNullSafe(True)
    outflows = {
        "principal_paid": total(upb - next_upb, remains_open),
        **{name: total(upb, condition) for name, condition in exit_conditions.items()},
        "unreported": total(
            upb, ~remains_open & ~is_terminated(next_value).eqNullSafe(True)
        ),
    }
    monthly_totals = transitions.groupBy("month").agg(
        total(upb).alias("balance"),
        total(next_upb, remains_open).alias("carried"),
        *(amount.alias(name) for name, amount in outflows.items()),
    )
    # Each row is used twice: for its own month's closing balance, and for the next month's
    # opening balance and outflows.
    is_opening = F.col("later") == 1
    return (
        monthly_totals.withColumn(
            "last_month", F.max("month").over(Window.partitionBy())
        )
        .selectExpr("*", "explode(array(0, 1)) AS later")
        .where("balance > 0 AND add_months(month, later) <= last_month")
        .groupBy(F.add_months("month", F.col("later")).alias("month"))
        .agg(
            total("balance", is_opening).alias("opening_upb"),
            *(total(name, is_opening).alias(name) for name in outflows),
            (total("balance", ~is_opening) - total("carried", is_opening)).alias(
                "entered"
            ),
            total("balance", ~is_opening).alias("closing_upb"),
        )
    )


def balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's change in outstanding balance by cause.

    Opening balance minus outflows plus ``entered`` equals the closing balance, which is the next
    month's opening balance. This report is used to reconcile the accounts with the loan data.
    """
    return compute_balance_movements(DataFolder(spark, data_dir).monthly)


def compare_balance_to_schedule(static: Records, monthly: Records) -> DataFrame:
    """Compare each amortizing fixed-rate loan's latest positive balance with its schedule."""
    terms = loan_terms(static, "am_type", "io", "opb", "rate", "term", "fp_dt")
    has_balance = (F.col("upb") > 0) & F.col("month").isNotNull()
    latest_balances = (
        partition_for_sort(monthly.checked(*LOAN_KEY_COLUMNS, "month", "upb"))
        .groupBy(*LOAN_KEY_COLUMNS)
        .agg(F.max(F.when(has_balance, F.struct("month", "upb"))).alias("latest"))
        .where("latest IS NOT NULL")
        .select(*LOAN_KEY_COLUMNS, "latest.*")
    )
    term = F.col("term")
    payments_due = F.least(F.greatest(payment_age("fp_dt", "month"), F.lit(0)), term)
    scheduled_upb = F.col("opb") * scheduled_balance_factor(
        F.col("rate"), term, payments_due
    )
    return (
        terms.where("am_type = 'FRM' AND io = 'N'")
        .dropna()
        .join(latest_balances, list(LOAN_KEY_COLUMNS))
        .select(
            "batch",
            "ln_id",
            "month",
            "upb",
            payments_due.alias("payments_due"),
            scheduled_upb.alias("scheduled_upb"),
            F.try_divide("upb", scheduled_upb).alias("upb_ratio"),
        )
    )


def amortization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each level-payment loan's balance is from its amortization schedule.

    A ratio below 1 means extra principal was paid; above 1 means arrears or modified terms.
    """
    data = DataFolder(spark, data_dir)
    return compare_balance_to_schedule(data.static, data.monthly)


def compute_yields(monthly: Records) -> DataFrame:
    """Compute each loan's initial balance, total received and annual factor (1 + annual yield).

    A month's cash flow is the interest on the previous balance, plus the balance reduction and any
    foreclosure gain or loss. The last month also includes the remaining balance.
    """
    preceding_window = loan_history_window().rowsBetween(Window.unboundedPreceding, -1)
    months_through_payoff = (
        loan_months(monthly, "upb", "cur_rate", "fcl_loss")
        .dropna(subset=["upb", "cur_rate"])
        .withColumn(
            "paid_off_before", F.bool_or(F.col("upb") == 0).over(preceding_window)
        )
        .where("paid_off_before IS NOT TRUE")
    )

    def lag_as_double(name: str) -> Column:
        return F.lag(name).over(loan_history_window()).cast("double")

    elapsed_months = F.col("month_no") - lag_as_double("month_no")
    carried_upb = F.when(
        F.lead("month_no").over(loan_history_window()).isNotNull(), F.col("upb")
    ).otherwise(0)
    upb_with_interest = lag_as_double("upb") * (
        1 + lag_as_double("cur_rate") / 1200 * elapsed_months
    )
    cash_flows = months_through_payoff.withColumns(
        {
            "amount": upb_with_interest
            + F.coalesce("fcl_loss", F.lit(0.0))
            - carried_upb,
            "years": (
                F.col("month_no") - F.first("month_no").over(loan_history_window())
            )
            / 12,
        }
    )
    is_inflow = F.col("amount") > 0
    loans = cash_flows.groupBy(*LOAN_KEY_COLUMNS).agg(
        F.count("*").alias("months"),
        F.min_by("upb", "month_no").cast("double").alias("invested"),
        F.sum(F.when(is_inflow, F.col("amount")).otherwise(0)).alias("received"),
        F.sort_array(
            F.collect_list(F.when(is_inflow, F.struct("years", "amount")))
        ).alias("flows"),
    )
    annual_factor = F.exp(continuous_yield(F.col("invested"), F.col("flows")))
    return loans.where("months >= 2").select(
        "batch",
        "ln_id",
        "invested",
        "received",
        F.when(F.col("received") > 0, annual_factor).alias("annual_factor"),
    )


def continuous_yield(price: Column, flows: Column) -> Column:
    """Solve for the continuously compounded rate that discounts ``flows`` to ``price``.

    ``flows`` must be positive ``(years, amount)`` cash flows sorted by time. Their log present
    value is convex in the rate, so Newton's method converges from any initial guess. Discounting
    relative to the least-discounted flow prevents overflow.
    """

    def apply_newton_step(rate: Column) -> Column:
        anchor_years = F.try_element_at(flows, F.when(rate >= 0, 1).otherwise(-1))[
            "years"
        ]

        def add_discounted_flow(acc: Column, flow: Column) -> Column:
            discounted = flow["amount"] * F.exp(rate * (anchor_years - flow["years"]))
            return F.array(acc[0] + discounted, acc[1] + discounted * flow["years"])

        def update_rate(acc: Column) -> Column:
            delta = (F.log(acc[0] / price) - rate * anchor_years) * acc[0] / acc[1]
            return F.array(rate + delta, F.abs(delta))

        return F.aggregate(flows, F.lit([0.0, 0.0]), add_discounted_flow, update_rate)

    convergence_error = F.raise_error(
        f"a yield was not found in {MAX_NEWTON_STEPS} steps"
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), MAX_NEWTON_STEPS),
        F.lit([0.0, 1.0]),
        lambda state, _: F.when(
            state[1] > CONVERGENCE_TOLERANCE, apply_newton_step(state[0])
        ).otherwise(state),
        lambda state: F.when(
            state[1] > CONVERGENCE_TOLERANCE, convergence_error
        ).otherwise(state[0]),
    )


def realized_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loan's realized annual yield, net of any foreclosure loss.

    ``annual_factor`` is one plus that yield. Open loans are valued at their latest balance.
    """
    return compute_yields(DataFolder(spark, data_dir).monthly)
