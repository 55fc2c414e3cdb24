"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

import shutil
from pathlib import Path
from random import Random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanfold import Download, Table
from loanfold.sources.downloads import stream_lines
from loanfold.streaming.alerts import stream_delinquency_alerts
from loanfold.streaming.arrivals import PairLoader, stream_pair_arrival
from loanfold.streaming.intake import stream_monthly_stage, stream_qa_daily
from loanfold.streaming.loan_status import LoanStatus, stream_loan_status
from tests.comparing import assert_same_rows
from tests.made_up import (
    LAYOUTS,
    as_line,
    as_update,
    make_dataframe,
    monthly_row,
    static_row,
)

FEEDS = {
    stream_monthly_stage: "monthly_updates",
    stream_qa_daily: "monthly_updates",
    stream_loan_status: "monthly_updates",
    stream_delinquency_alerts: "monthly_updates",
    stream_pair_arrival: "release_lines",
}


def split_feed_in_three(feed):
    """Split into three chunks: updates at random, lines by source file with pairs separated."""
    if "line_text" in feed.column_names:
        files = sorted(
            set(feed["src_path"].to_pylist()), key=lambda path: (path[-10:], path)
        )
        return [
            feed.filter(pc.field("src_path").isin(files[start::3]))
            for start in range(3)
        ]
    shuffled_indices = Random(3).sample(range(feed.num_rows), feed.num_rows)
    return [feed.take(shuffled_indices[start::3]) for start in range(3)]


def make_failing_write(after_result):
    """Return a `Table.write` wrapper that raises just before or after writing the result table."""
    original_write = Table.write

    def failing_write(table, *args):
        is_result = table.path.endswith("/result")
        if after_result or not is_result:
            original_write(table, *args)
        if is_result:
            raise RuntimeError("stopped")

    return failing_write


def prepare_stream_folder(feed_name, source_dir, target_dir):
    shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns(f"{feed_name}.*")
    )
    (target_dir / f"{feed_name}.parquet").mkdir()
    return target_dir


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_chunked_feed_with_restarts_matches_batch_result(
    spark, messy, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("loanfold.streaming.loan_status.RUNS_PER_MERGE", 2)
    feed_name = FEEDS[job]
    data_dir = prepare_stream_folder(feed_name, messy.folder, tmp_path / "data")
    args = spark, str(data_dir), str(tmp_path / "tables")
    full_feed = pq.read_table(f"{messy.folder}/{feed_name}.parquet")
    for index, chunk in enumerate(split_feed_in_three(full_feed)):
        pq.write_table(
            chunk, data_dir / f"{feed_name}.parquet" / f"piece-{index}.parquet"
        )
        if index < 2:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    Table, "write", make_failing_write(after_result=index == 0)
                )
                job(*args)
    assert_same_rows(job(*args), messy.of(job.__name__))
    assert [entry.run for entry in Table(spark, f"{args[2]}/result").ledger()] == [
        1,
        2,
        3,
    ]


def test_output_is_empty_until_feed_files_arrive(spark, messy, tmp_path):
    data_dir = prepare_stream_folder("monthly_updates", messy.folder, tmp_path / "data")
    args = spark, str(data_dir), str(tmp_path / "tables")
    assert stream_loan_status(*args).isEmpty()

    shutil.copy(
        f"{messy.folder}/monthly_updates.parquet", data_dir / "monthly_updates.parquet"
    )
    assert_same_rows(stream_loan_status(*args), messy.of("stream_loan_status"))


def test_daily_qa_uses_utc_regardless_of_session_time_zone(spark, messy):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_same_rows(
        stream_qa_daily(non_utc_session, messy.folder), messy.of("stream_qa_daily")
    )


def test_quarter_loads_only_after_both_files_arrive(spark, tmp_path):
    downloads = tmp_path / "downloads"
    downloads.mkdir()
    (downloads / "notes.txt").write_text("no data")
    loader = PairLoader(spark, str(tmp_path / "tables"), LAYOUTS)

    def write_and_ingest(row):
        (downloads / Path(row["src_path"]).name).write_text(as_line(row))
        return (
            loader.catch_up(stream_lines(spark, str(downloads))).drop("batch").collect()
        )

    assert write_and_ingest(monthly_row()) == [("waiting", 0, 1, 0, 0, 0)]
    assert write_and_ingest(static_row()) == [("loaded", 1, 1, 0, 1, 1)]


@pytest.mark.parametrize("arrivals", [("loans", "new"), ("new", "loans")])
def test_duplicate_file_handling_matches_batch_load(spark, tmp_path, arrivals):
    downloads = tmp_path / "downloads"
    downloads.mkdir()
    (downloads / "loans_time_2010Q1.txt").write_text(as_line(monthly_row()))
    loader = PairLoader(spark, str(tmp_path / "tables"), LAYOUTS)
    for name in arrivals:
        (downloads / f"{name}_2010Q1.txt").write_text(as_line(static_row(seller=name)))
        loader.catch_up(stream_lines(spark, str(downloads)))
    assert loader.result.read().select("seller").collect() == [("new",)]
    batch_df = Download(spark, [str(downloads)], LAYOUTS).book().table()
    assert_same_rows(loader.result.read(), batch_df)


def test_micro_batch_writes_only_affected_statuses(spark, tmp_path):
    status = LoanStatus(spark, str(tmp_path), LAYOUTS)
    first_batch = [
        as_update(monthly_row(ln_id=str(index)), index) for index in range(50)
    ]
    second_batch = [
        as_update(monthly_row(ln_id="1", month="201002"), 50),
        as_update(monthly_row(ln_id="2"), 51, op="D"),
    ]
    for run, updates in enumerate((first_batch, second_batch), start=1):
        status.apply(
            status.prepare(make_dataframe(spark, "monthly_updates", updates)), run
        )
    for table in (status.result, status.versions):
        assert [table.open([entry.folder]).count() for entry in table.ledger()] == [
            50,
            2,
        ]
    month_counts = dict(status.read().select("ln_id", "months_held").collect())
    assert (
        len(month_counts),
        month_counts["0"],
        month_counts["1"],
        "2" in month_counts,
    ) == (49, 1, 2, False)


def test_rejects_checkpoint_older_than_tables(spark, messy, tmp_path):
    Table(spark, str(tmp_path / "result")).write(spark.range(1), run=5)
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        stream_monthly_stage(spark, messy.folder, str(tmp_path))
