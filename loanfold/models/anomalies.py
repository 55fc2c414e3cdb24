"""Rank loans whose histories are anomalous even though each value passes validation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.loans import LOAN_KEY_COLUMNS, is_terminated
from loanfold.operators.panel import loan_history_window, loan_months, loan_terms
from loanfold.operators.ranks import with_ranks
from loanfold.operators.records import Records
from loanfold.session import materialize
from loanfold.sources.data_folder import DataFolder

COMPARED_COLUMNS = ("month_no", "upb", "dq", "age", "r_term_lgl", "cur_rate", "ended")

# Predicates that flag anomalies. ``was`` is the previous reported month, ``gap`` months earlier.
ANOMALY_RULES = {
    "balance_jumps": "upb > was.upb * 1.01 + 1 AND mod != 'Y' AND NOT was.ended",
    "balance_halves": "upb < was.upb / 2 AND r_term_lgl > 12 AND NOT ended",
    "balance_frozen": "upb = was.upb AND dq + was.dq = 0 AND age > 7 AND io = 'N' AND NOT ended",
    "owes_after_end": "ended AND upb > 0",
    "reports_after_end": "was.ended",
    "arrears_outrun_time": "dq > was.dq + gap",
    "age_slips": "age - was.age != gap AND mod != 'Y'",
    "term_slips": "was.r_term_lgl - r_term_lgl != gap AND mod != 'Y'",
    "fixed_rate_moves": "cur_rate != was.cur_rate AND am_type = 'FRM' AND mod = 'N'",
    "owes_more_than_lent": "upb > opb * 1.05 AND mod = 'N'",
}


def count_anomalies(static: Records, monthly: Records) -> DataFrame:
    """Return each loan's month count, anomaly count per rule and first anomalous month."""
    history = (
        loan_months(monthly, "upb", "dq", "age", "r_term_lgl", "cur_rate", "mod", "zb")
        .withColumn(
            "ended", F.count_if(is_terminated()).over(loan_history_window()) > 0
        )
        .withColumn(
            "was", F.lag(F.struct(*COMPARED_COLUMNS)).over(loan_history_window())
        )
        .withColumn("gap", F.expr("month_no - was.month_no"))
        .join(
            loan_terms(static, "am_type", "io", "opb"), list(LOAN_KEY_COLUMNS), "left"
        )
    )
    is_anomalous = " OR ".join(f"({predicate})" for predicate in ANOMALY_RULES.values())
    return history.groupBy(*LOAN_KEY_COLUMNS).agg(
        F.expr("int(count(*)) AS months"),
        F.expr(f"min(if({is_anomalous}, month, NULL)) AS first_odd_month"),
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in ANOMALY_RULES.items()
        ),
    )


def rank_anomalies(static: Records, monthly: Records) -> DataFrame:
    """Return each loan's anomaly ``score``, ``reasons`` and rank (``place``); ties share a rank.

    Each rule is weighted by its log inverse frequency across loans, so rare anomalies score higher.
    Repeat occurrences have diminishing weight. Values that failed validation are null here and do
    not contribute to the score.
    """
    anomaly_counts = materialize(count_anomalies(static, monthly), "oddities")
    n_loans, *loans_per_rule = anomaly_counts.selectExpr(
        "count(*)", *(f"count_if({name} > 0)" for name in ANOMALY_RULES)
    ).first()
    score_sql = " + ".join(
        f"{math.log((n_loans + 1) / (count + 0.5))!r}d * log2(1 + {name})"
        for name, count in zip(ANOMALY_RULES, loans_per_rule)
    )
    reasons_sql = ", ".join(f"if({name} > 0, '{name}', NULL)" for name in ANOMALY_RULES)
    scored = anomaly_counts.selectExpr(
        "*",
        f"round({score_sql}, 2) AS score",
        f"array_compact(array({reasons_sql})) AS reasons",
    )
    # Rounded log scores have bounded cardinality, so rank distinct scores to avoid sorting loans.
    score_ranks = with_ranks(scored.groupBy("score").count(), [], "score").selectExpr(
        "score", "n - below - count + 1 AS place"
    )
    return scored.join(F.broadcast(score_ranks), "score").select(
        "batch", "ln_id", "place", "score", "reasons", "first_odd_month", "months"
    )


def history_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a review queue of loans, ranking the most anomalous histories first.

    A mistyped balance or a swapped row passes validation but fails a month-over-month comparison.
    ``reasons`` lists the triggered rules and ``first_odd_month`` is the first affected month.
    """
    data = DataFolder(spark, data_dir)
    return rank_anomalies(data.static, data.monthly)
