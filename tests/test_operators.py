"""Tests for the generic operators against plain Python references, using skewed synthetic data."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, zip_longest
from random import Random
from statistics import median_low

import numpy as np
import pytest
from pyspark.errors import PySparkException

from loanfold import Records
from loanfold.operators.fold import aggregate_by_loan
from loanfold.operators.periods import build_validity_periods
from loanfold.operators.ranks import lower_median
from loanfold.plans.loading.updates import (
    apply_monthly_updates,
    create_static_table,
    upsert_static,
)
from loanfold.plans.performance.cash_flows import balance_rollforward, compute_yields
from loanfold.plans.portfolio.refinancing import trace_chains
from tests.made_up import (
    LAYOUTS,
    as_update,
    make_dataframe,
    monthly_records,
    monthly_row,
    static_records,
    static_row,
)


def test_lower_median_is_exact(spark):
    rng = Random(1)
    groups = {
        "wide": [
            rng.choice([-1, 0, 1, 1]) * 10 ** rng.uniform(-40, 38) for _ in range(3000)
        ],
        "narrow": [1000 + rng.random() for _ in range(500)],
        "negative": [-3.0, -2.0, -1.0, 0.0],
        "repeated": [0.0] * 50 + [1.0] * 50,
        "single": [7.0],
    }
    counts = Counter(
        (name, float(value)) for name, values in groups.items() for value in values
    )
    histogram = [(*key, count) for key, count in counts.items()]
    medians_df = lower_median(
        spark.createDataFrame(histogram, ["name", "value", "count"]), ["name"]
    )
    assert dict(medians_df.collect()) == {
        name: median_low(values) for name, values in groups.items()
    }


def test_validity_periods_span_minute_boundaries(spark):
    rng, change_log, expected = Random(2), [], []
    for key, size in (("busy", 2000), ("quiet", 12), ("new", 1)):
        seconds = sorted(rng.sample(range(30_000), size))
        times = [datetime(2024, 3, 1) + timedelta(seconds=second) for second in seconds]
        entries = [
            (rng.choice("aaaab"), time) for time in [None] * (key != "new") + times
        ]
        change_log += [(key, *entry) for entry in entries]
        starts = [next(run) for _, run in groupby(entries, lambda entry: entry[0])]
        periods = enumerate(
            zip_longest(starts, [time for _, time in starts[1:]]), start=1
        )
        expected += [(key, version, *start, end) for version, (start, end) in periods]
    rng.shuffle(change_log)
    df = spark.createDataFrame(
        change_log, "key string, value string, valid_from timestamp"
    )
    assert sorted(build_validity_periods(df, ["key"], "value").collect()) == sorted(
        expected
    )


def test_trace_chains_resolves_roots_and_detects_cycles(spark):
    prior_ids = {f"chain{i}": f"chain{i - 1}" for i in range(70)}
    prior_ids |= {f"fan{i}": "chain40" for i in range(300)}
    prior_ids |= {f"ring{i}": f"ring{(i + 1) % 5}" for i in range(5)}
    prior_ids |= {"tail": "ring0", "selfish": "selfish", "alone": ""}

    def find_root(ln_id):
        for depth in range(len(prior_ids)):
            if prior_ids[ln_id] not in prior_ids or prior_ids[ln_id] == ln_id:
                return ln_id, depth, False
            ln_id = prior_ids[ln_id]
        return None, None, True

    rows = [
        static_row(ln_id=ln_id, pre_harp_ln_id=prior)
        for ln_id, prior in prior_ids.items()
    ]
    traced = trace_chains(make_dataframe(spark, "static_raw", rows)).collect()
    actual = {row.ln_id: (row.root_ln_id, row.depth, row.looped) for row in traced}
    assert actual == {ln_id: find_root(ln_id) for ln_id in prior_ids}


def test_static_upsert_is_idempotent_and_handles_out_of_order_updates(spark, tmp_path):
    existing = [static_row(), static_row(), static_row(ln_id="B"), static_row("2010Q2")]
    table = create_static_table(static_records(spark, existing), str(tmp_path))
    newer = [
        as_update(static_row(fico="bad"), 1, 9),
        as_update(static_row(ln_id="C"), 2),
    ]
    older = [as_update(static_row(fico="600"), 3, 5)]
    for feed in (newer, older, newer):
        upsert_static(
            table,
            Records(make_dataframe(spark, "static_updates", feed), LAYOUTS.static),
        )
    df = (
        table.read()
        .orderBy("file_static", "ln_id")
        .select("ln_id", "fico", "update_id")
    )
    assert df.collect() == [
        ("A", -1, 1),
        ("B", 740, None),
        ("C", 740, 2),
        ("A", 740, None),
    ]


def test_aggregated_history_reflects_monthly_updates(spark):
    existing = [
        monthly_row(month=month)
        for month in ("201001", "201001", "201002", "201003", "x")
    ]
    feed = [
        as_update(monthly_row(month="201001", upb="1"), 1, seconds=9),
        as_update(monthly_row(month="201001", upb="2"), 2, seconds=5),
        as_update(monthly_row(month=" 201002"), 3, op="D"),
        as_update(monthly_row(month="201004", upb="4"), 4),
        as_update(monthly_row(month="y"), 5, op="D"),
    ]
    updates = Records(make_dataframe(spark, "monthly_updates", feed), LAYOUTS.monthly)
    history = (
        aggregate_by_loan(
            apply_monthly_updates(monthly_records(spark, existing), updates),
            ["monthly"],
        )
        .first()
        .monthly
    )
    assert [(f"{entry.month:%Y%m}", entry.upb) for entry in history] == [
        ("197001", 100_000),
        ("201001", 1),
        ("201003", 100_000),
        ("201004", 4),
    ]


def test_balance_rollforward_reconciles_within_and_across_months(spark, messy):
    months = balance_rollforward(spark, messy.folder).orderBy("month").toPandas()
    outflows = months.loc[:, "principal_paid":"unreported"].sum(axis=1)
    np.testing.assert_allclose(
        months.opening_upb - outflows + months.entered, months.closing_upb
    )
    np.testing.assert_allclose(months.opening_upb[1:], months.closing_upb[:-1])


def test_compute_yields_handles_typical_and_extreme_cash_flows(spark):
    histories = {
        "par": [("201001", "1000", "0"), ("201002", "500", "0"), ("201003", "0", "0")],
        "ruin": [("199001", "2000000", "0"), ("202401", "0", "-1999999")],
        "windfall": [("201001", "0.01", "0"), ("201002", "0", "2000000")],
        "total loss": [("201001", "1000", "0"), ("201002", "0", "-5000")],
    }
    rates = {"par": "6"}
    rows = [
        monthly_row(
            ln_id=ln_id,
            month=month,
            upb=upb,
            fcl_loss=loss,
            cur_rate=rates.get(ln_id, "0"),
        )
        for ln_id, history in histories.items()
        for month, upb, loss in history
    ]
    factors_df = compute_yields(monthly_records(spark, rows)).select(
        "ln_id", "annual_factor"
    )
    assert dict(factors_df.collect()) == {
        "par": pytest.approx(1.005**12),
        "ruin": pytest.approx((1 / 2e6) ** (1 / 34)),
        "windfall": pytest.approx((1 + 2e6 / float(np.float32(0.01))) ** 12),
        "total loss": None,
    }


def test_compute_yields_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("loanfold.plans.performance.cash_flows.MAX_NEWTON_STEPS", 1)
    rows = [monthly_row(month=month) for month in ("201001", "201002", "201003")]
    with pytest.raises(PySparkException, match="not found in 1 steps"):
        compute_yields(monthly_records(spark, rows)).collect()
