"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import product

import pytest

from loanfold.plans.performance.estimates import (
    PERCENTS,
    approx_balance_quantiles,
    approx_distinct_delinquents,
)
from loanfold.plans.quality.profiles import approx_field_cardinality


@pytest.fixture(params=["messy", "large"])
def data(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_balance_quantiles(spark, data):
    exact = {
        row["month"]: row["balances"] for row in data.of("exact_balances").to_pylist()
    }
    rows = sorted(approx_balance_quantiles(spark, data.folder).collect())
    assert [row[:2] for row in rows] == sorted(product(exact, PERCENTS))
    assert rows == sorted(rows, key=lambda row: (row.month, row.upb))
    for month, pct, n, upb in rows:
        min_rank = bisect_left(exact[month], upb) + 1
        max_rank = bisect_right(exact[month], upb)
        tolerance = n / 200 + 1
        assert n == len(exact[month]) and min_rank <= max_rank
        assert min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance


def test_distinct_delinquents(spark, data):
    exact = data.of("exact_distinct_delinquents").sort_by("month").to_pylist()
    assert sorted(approx_distinct_delinquents(spark, data.folder).collect()) == [
        (row["month"], row["delinquent_rows"], approx_count(row["loans"]))
        for row in exact
    ]


def test_field_cardinality(spark, data):
    exact = sorted(
        tuple(row.values()) for row in data.of("exact_field_cardinality").to_pylist()
    )
    assert len(exact) == 63
    assert sorted(approx_field_cardinality(spark, data.folder).collect()) == [
        (layout, field, filled, approx_count(distinct))
        for layout, field, filled, distinct in exact
    ]
