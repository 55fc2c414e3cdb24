"""Tests that memory-intensive steps are repartitioned according to input file size."""

import re
from datetime import date

import pytest

from loanfold import DataFolder
from loanfold.jobs import discover_jobs
from loanfold.operators import spread
from tests.made_up import monthly_row, static_row, write_folder


def run_and_assert_repartitioned(spark, capsys, folder, job, monthly):
    """Return a job's sorted rows, asserting it shuffles monthly data before a sort or aggregate."""
    static = [
        static_row(ln_id=ln_id) for ln_id in sorted({row["ln_id"] for row in monthly})
    ]
    df = discover_jobs()[job](
        spark, write_folder(folder, static_raw=static, monthly_raw=monthly)
    )
    df.explain()
    plan_above_scan = re.split(
        r"FileScan parquet \[[^\]]*\bmonth#", capsys.readouterr().out
    )[0]
    assert not re.search("Sort|Aggregate", plan_above_scan.rpartition("Exchange")[2])
    return sorted(df.collect())


def get_loan_join_types(df, capsys):
    """Return the plan's strategies for joining static rows to aggregated monthly rows."""
    df.explain()
    return re.findall(r"(\w+Join) \[coalesce\(ln_id", capsys.readouterr().out)


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    folder = tmp_path / "100% new"
    df = DataFolder(spark, write_folder(folder, monthly_raw=[monthly_row()])).table(
        "monthly_raw"
    )
    size_bytes = (folder / "monthly_raw.parquet").stat().st_size
    monkeypatch.setattr(spread, "BYTES_PER_TASK", size_bytes // 9 + 1)
    assert spread.repartition_by_input_size(df, "ln_id").rdd.getNumPartitions() == 9


def test_partition_size_is_bounded_for_large_inputs():
    counts = [spread.partitions_for(mb * 2**20) for mb in (40, 400, 4_000, 64_000)]
    assert counts == [10, 100, 200, 2_000]


def test_geographic_exposure_repartitions_and_breaks_ties(spark, capsys, tmp_path):
    monthly = [
        monthly_row(month="201002", upb="7", age="2", e_ltv="120"),
        monthly_row(month="201001", upb="9"),
        monthly_row(month="201002", upb="7", age="3", e_ltv="90"),
    ]
    rows = run_and_assert_repartitioned(
        spark, capsys, tmp_path, "geographic_exposure", monthly
    )
    assert [row[2:] for row in rows] == [(1, 7, 0, 1)] * 3


def test_amortization_gap_repartitions_and_finds_latest_balance(
    spark, capsys, tmp_path
):
    monthly = [monthly_row(month=f"20100{n}", upb=str(3 - n)) for n in (2, 3, 1)]
    (row,) = run_and_assert_repartitioned(
        spark, capsys, tmp_path, "amortization_gap", monthly
    )
    assert (row.month, row.upb) == (date(2010, 2, 1), 1)


def test_loss_severity_repartitions_and_keeps_earlier_loss_event(
    spark, capsys, tmp_path
):
    monthly = [
        monthly_row(month="201101", zb="03", zb_upb="200"),
        monthly_row(month="201012", fcl_loss="-50", fcl_exp="-10", fcl_pro_net="160"),
        monthly_row(month="201011", fcl_loss="-99"),
    ]
    rows = run_and_assert_repartitioned(
        spark, capsys, tmp_path, "loss_severity", monthly
    )
    assert rows == [(2010, "03", 1, 200, 160, -10, -50, 0.25)]


def test_roll_rate_matrix_repartitions_and_pairs_months_across_years(
    spark, capsys, tmp_path
):
    reports = [
        ("201011", 0),
        ("201012", 1),
        ("201101", 0),
        ("201101", 2),
        ("201102", 3),
    ]
    reports += [("x", 0), ("201201", 0)]
    monthly = [
        monthly_row(month=month, dq_stat=str(dq), upb="5") for month, dq in reports
    ]
    assert run_and_assert_repartitioned(
        spark, capsys, tmp_path, "roll_rate_matrix", monthly
    ) == [
        (2010, "current", "d30", 1, 5, 1),
        (2010, "d30", "d60", 1, 5, 1),
        (2011, "d60", "d90", 1, 5, 1),
    ]


def test_portfolio_snapshot_repartitions_and_ignores_later_months(
    spark, capsys, tmp_path
):
    monthly = [
        monthly_row(month="202201", upb="0", zb="01"),
        monthly_row(month="202110", upb="8"),
        monthly_row(month="202012", upb="9"),
        monthly_row(ln_id="ended", month="202001", zb="01"),
        monthly_row(ln_id="ended", month="202112"),
    ]
    (row,) = run_and_assert_repartitioned(
        spark, capsys, tmp_path, "portfolio_snapshot", monthly
    )
    assert (row.ln_id, row.month, row.upb, row.months_stale) == (
        "A",
        date(2021, 10, 1),
        8,
        2,
    )


@pytest.mark.parametrize(
    "job", ["loss_severity", "geographic_exposure", "fico_ltv_grid"]
)
def test_static_rows_are_not_broadcast(spark, capsys, tmp_path, job):
    folder = write_folder(
        tmp_path, static_raw=[static_row()], monthly_raw=[monthly_row()]
    )
    assert get_loan_join_types(discover_jobs()[job](spark, folder), capsys) == [
        "SortMergeJoin"
    ]


def test_loss_severity_counts_each_matched_static_row(spark, tmp_path):
    static = [static_row(ln_id=ln_id) for ln_id in ("A", "A", None, "static only")]
    monthly = [
        monthly_row(ln_id=ln_id, zb="03", zb_upb="200", fcl_loss="-50")
        for ln_id in ("A", " ", "monthly only")
    ]
    folder = write_folder(tmp_path, static_raw=static, monthly_raw=monthly)
    rows = discover_jobs()["loss_severity"](spark, folder).collect()
    assert rows == [(2010, "03", 3, 600, 0, 0, -150, 0.25)]


def test_portfolio_snapshot_sort_merge_join_keeps_each_matched_static_row(
    spark, capsys, tmp_path
):
    static = [
        static_row(),
        static_row(),
        static_row(fico="600"),
        static_row(ln_id=None),
    ]
    static += [static_row(ln_id="static only")]
    monthly = [
        monthly_row(ln_id=ln_id, upb="8") for ln_id in ("A", " ", "monthly only")
    ]
    folder = write_folder(tmp_path, static_raw=static, monthly_raw=monthly)
    snapshot_df = discover_jobs()["portfolio_snapshot"](spark, folder)
    rows = sorted((row.ln_id, row.fico, row.upb) for row in snapshot_df.collect())
    assert rows == [("", 740, 8), ("A", 600, 8), ("A", 740, 8), ("A", 740, 8)]
    assert set(get_loan_join_types(snapshot_df, capsys)) == {"SortMergeJoin"}
