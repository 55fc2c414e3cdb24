"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from loanfold import DataFolder
from loanfold.jobs import discover_jobs
from loanfold.operators.joins import skew_aware_join


@pytest.fixture
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_loan_table_scans_and_shuffles_each_input_once(cluster_like, small, plan_of):
    plan = plan_of(DataFolder(cluster_like, small.folder).book.table(), "formatted")
    assert plan.count("monthly_raw.parquet") == plan.count("static_raw.parquet") == 1
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("job", "columns", "shuffles_by_loan"),
    [
        ("loan_maxima", {"lp_dt", "defect_dt", "zb_dt", "zb_upb"}, 2),
        ("history_gap_audit", {"month"}, 1),
        ("payment_history_strings", {"month", "dq_stat"}, 1),
        ("monthly_delinquency", {"month", "upb", "dq_stat", "zb"}, 1),
        ("roll_rate_matrix", {"month", "upb", "dq_stat", "zb"}, 1),
        ("approx_distinct_delinquents", {"month", "dq_stat"}, 0),
    ],
)
def test_reports_prune_columns_and_avoid_extra_shuffles(
    cluster_like, small, plan_of, job, columns, shuffles_by_loan
):
    plan = plan_of(discover_jobs()[job](cluster_like, small.folder), "formatted")
    (schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):string", schema)) == {"src_path", "ln_id", *columns}
    assert plan.count("hashpartitioning(ln_id") == shuffles_by_loan


@pytest.mark.parametrize(
    "job", ["fico_ltv_grid", "geographic_exposure", "portfolio_snapshot"]
)
def test_reports_on_raw_rows_avoid_collect_list(cluster_like, small, plan_of, job):
    assert "collect_list" not in plan_of(
        discover_jobs()[job](cluster_like, small.folder)
    )


@pytest.mark.parametrize("job", ["last_foreclosure", "loan_maxima"])
def test_monthly_rows_are_hash_aggregated_before_any_sort(
    cluster_like, small, plan_of, job
):
    scan_stage = plan_of(discover_jobs()[job](cluster_like, small.folder)).rpartition(
        "Exchange"
    )[2]
    assert " HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_seller_ranking_applies_group_limit_before_shuffle(
    cluster_like, small, plan_of
):
    plan = plan_of(discover_jobs()["seller_defect_ranking"](cluster_like, small.folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_numeric_field_is_parsed_once(cluster_like, small, plan_of):
    df = DataFolder(cluster_like, small.folder).monthly.checked("upb")
    assert plan_of(df, "codegen").count("Float.valueOf") == 1


def test_batch_filter_is_pushed_down_to_scan(cluster_like, small, plan_of):
    monthly = DataFolder(cluster_like, small.folder).monthly
    path, batch = monthly.files[0]
    plan = plan_of(monthly.of_batches([batch]).staged(), "formatted")
    assert f"EqualTo(src_path,{path})" in re.search(r"PushedFilters: .*", plan)[0]


def test_skewed_join_key_is_split_across_tasks(cluster_like, plan_of):
    cluster_like.conf.set("spark.sql.shuffle.partitions", "16")
    for setting, value in {
        "forceOptimizeSkewedJoin": "false",
        "advisoryPartitionSizeInBytes": "20k",
        "skewJoin.skewedPartitionThresholdInBytes": "20k",
    }.items():
        cluster_like.conf.set(f"spark.sql.adaptive.{setting}", value)
    skewed_df = cluster_like.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS payload"
    )
    joined_df = skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)
