"""Tests for loading text files into a loan table: the CLI, resumed loads and reissued files."""

import gzip
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanfold import Download, IncompleteDownload, Table
from loanfold.cli import main
from loanfold.sources.downloads import open_quarantine
from tests.made_up import LAYOUTS, as_line, monthly_row, static_row

LOAD_ARGS = ["load", "--any-area"]


def write_files(folder: Path, rows: list[dict], line_ending: str = "\n") -> str:
    folder.mkdir(exist_ok=True)
    for row in rows:
        with open(folder / Path(row["src_path"]).name, "a", newline="") as file:
            file.write(as_line(row) + line_ending)
    return str(folder)


def make_row_pair(quarter: str = "2010Q1", **static_overrides: str) -> list[dict]:
    return [static_row(quarter, **static_overrides), monthly_row(quarter)]


def test_loads_two_datasets_into_one_table(spark, tmp_path, capsys):
    table_path = str(tmp_path / "loans")
    seller = 'Oak "|" Bank'
    standard_dir = write_files(
        tmp_path / "a b+c [1]",
        make_row_pair(seller=seller) + make_row_pair("2010Q2"),
        "\r\n",
    )
    main([*LOAD_ARGS, "--dir", standard_dir, "--table", table_path])
    non_standard_dir = write_files(tmp_path / "excl", make_row_pair())
    main(
        [*LOAD_ARGS, "--dir", non_standard_dir, "--table", table_path, "--create", "N"]
    )

    sql = "SELECT file_static, standard, seller, monthly.upb, all_fail FROM loans"
    main(["query", "--table", table_path, sql, "--out", str(tmp_path / "answer")])
    assert sorted(spark.read.parquet(str(tmp_path / "answer")).collect()) == [
        (f"file:{standard_dir}/loans_2010Q1.txt", "Y", seller, [100_000], []),
        (f"file:{standard_dir}/loans_2010Q2.txt", "Y", "Elm Lending", [100_000], []),
        (f"file:{tmp_path}/excl/loans_2010Q1.txt", "N", "Elm Lending", [100_000], []),
    ]

    main([*LOAD_ARGS, "--dir", standard_dir, "--table", table_path, "--resume"])
    main(["describe", "--table", table_path])
    stdout = capsys.readouterr().out
    assert "loaded 0 batches" in stdout and "monthly.age_fp_dt" in stdout
    assert re.search(r"\|fico +\|int .*\|301 to 850 +\|-1 ", stdout)

    main(["find", "--table", table_path, "A", "B", "--out", str(tmp_path / "found")])
    assert spark.read.parquet(str(tmp_path / "found")).count() == 3


def test_load_requires_area_validation_option(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["load", "--dir", str(tmp_path), "--table", str(tmp_path / "loans")])
    assert "--specs --areas --any-area" in capsys.readouterr().err


def test_shared_quarantine_stays_in_sync_with_table(spark, tmp_path):
    def load_and_read_quarantine(folder_name, bad_line, *extra_args):
        folder = tmp_path / folder_name
        write_files(folder, [static_row()])
        (folder / "loans_time_2010Q1.txt").write_text(
            f"{as_line(monthly_row())}\n{bad_line}\n"
        )
        path_args = [
            "--table",
            str(tmp_path / "loans"),
            "--quarantine",
            str(tmp_path / "bad"),
        ]
        main([*LOAD_ARGS, "--dir", str(folder), *path_args, *extra_args])
        return sorted(
            row.line_text
            for row in open_quarantine(spark, path_args[-1]).read().collect()
        )

    assert load_and_read_quarantine("standard", "one") == ["one"]
    assert load_and_read_quarantine("excl", "two", "--create", "N") == ["one", "two"]
    assert load_and_read_quarantine("standard", "three", "--replace") == [
        "three",
        "two",
    ]


def test_load_fails_when_quarter_has_no_monthly_file(spark, tmp_path, capsys):
    folder = write_files(tmp_path / "in", [*make_row_pair(), static_row("2010Q2")])
    with pytest.raises(SystemExit):
        main([*LOAD_ARGS, "--dir", folder, "--table", str(tmp_path / "loans")])
    assert "2010Q2: no_monthly" in capsys.readouterr().err
    assert not (tmp_path / "loans").exists()


def test_rejects_folder_without_data_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("too short a name")
    with pytest.raises(IncompleteDownload, match="no data files"):
        Download(spark, [str(tmp_path)], LAYOUTS)


def test_reads_last_file_by_name_even_if_compressed(spark, tmp_path):
    folder = write_files(tmp_path, make_row_pair(fico="700"))
    newer_line = as_line(static_row(fico="800")).encode()
    (tmp_path / "loans_2010Q1.txt.gz").write_bytes(gzip.compress(newer_line))
    assert Download(spark, [folder], LAYOUTS).book().static.cleaned(
        "fico"
    ).collect() == [(800,)]


def test_cli_lists_and_runs_jobs_by_name(spark, small, capsys):
    main(["jobs"])
    assert "roll_rate_matrix" in capsys.readouterr().out
    main(["run", "pair_check", "--data", small.folder, "--as-of", "2024-06-30"])
    assert "folder_loadable" in capsys.readouterr().out


def test_skips_files_of_unselected_batches(spark, tmp_path):
    folder = write_files(tmp_path, make_row_pair() + make_row_pair("2010Q2"))
    # This is not a valid gzip stream, so any attempt to read it would fail.
    (tmp_path / "loans_time_2010Q1.txt.gz").write_text("deliberately corrupted")
    book = Download(spark, [folder], LAYOUTS).book()
    assert book.of_batches(book.batches[1:]).monthly.rows.count() == 1
