"""Tests for the stored loan table: releases, update feeds, ID lookups and SQL access by name."""

import pyarrow.parquet as pq
import pytest

from loanfold import Table
from loanfold.plans.loading.refresh import loan_table_refresh
from loanfold.plans.loading.releases import release_apply
from loanfold.plans.loading.serving import loan_lookup, loan_table_publish
from tests.expected import ExpectedResults
from tests.made_up import (
    as_line,
    monthly_row,
    make_release_lines,
    static_row,
    write_folder,
)


def loans(*loan_ids, quarter="2010Q1"):
    return [
        [make_row(quarter, ln_id=ln_id) for ln_id in loan_ids]
        for make_row in (static_row, monthly_row)
    ]


def test_loan_with_malformed_lines_is_not_counted_as_withdrawn(spark, tmp_path):
    static, monthly = loans("stays", "garbled", "withdrawn")
    # Corrupt one loan by adding an extra field to both its static and monthly lines.
    malformed = [
        row | {"line_text": as_line(row) + "|"} for row in (static[1], monthly[1])
    ]
    lines = make_release_lines(
        [static[0], monthly[0], *malformed, static_row("2022Q1")]
    )
    data_dir = write_folder(
        tmp_path, static_raw=static, monthly_raw=monthly, release_lines=lines
    )

    assert sorted(
        release_apply(spark, data_dir, str(tmp_path / "loans")).collect()
    ) == [
        ("/in/2010Q1", "loaded", 2, 1, 1, 2, 1, 1, 100_000, 1, 1),
        ("/in/2022Q1", "waiting", None, 1, 0, 0, 0, 0, 0, 0, 0),
    ]
    (release_dir,) = (tmp_path / "loans" / "releases").iterdir()
    (lost_loan,) = Table(spark, f"{release_dir}/lost").read().collect()
    assert (lost_loan.ln_id, lost_loan.opb) == ("garbled", 100_000)
    assert (
        Table(spark, f"{release_dir}/quarantine")
        .read()
        .where("reason = 'too_many'")
        .count()
        == 2
    )


def test_release_updates_published_table_and_codebook(spark, tmp_path):
    static = [static_row(fico="x"), static_row("2010Q2")]
    monthly = [monthly_row(upb="x"), monthly_row(step_mod="Y"), monthly_row("2010Q2")]
    lines = make_release_lines([static_row(), monthly_row()])
    data_dir = write_folder(
        tmp_path, static_raw=static, monthly_raw=monthly, release_lines=lines
    )
    codebook_rows = loan_table_publish(spark, data_dir, name="mortgages").collect()

    codebook = {(row.run, row.column_name): row[2:] for row in codebook_rows}
    assert len(codebook) == len(codebook_rows) == 2 * 60
    assert codebook[1, "fico"] == (301, 850, None, [], "-1", None, 2, 1)
    assert codebook[1, "mod.step_mod"] == (None, None, None, ["N", "Y"], "X", "N", 1, 0)
    assert codebook[2, "zb_dt"] == (
        199001,
        None,
        0,
        [],
        "1970-01-01",
        "1970-01-01",
        2,
        2,
    )
    assert [codebook[run, "monthly.upb"][-2:] for run in (1, 2)] == [(3, 1), (2, 0)]
    assert (codebook[2, "fico"][-2:], codebook[2, "mod.step_mod"][-2:]) == (
        (2, 0),
        (0, 0),
    )

    assert (
        spark.sql("SELECT fico, size(monthly) FROM mortgages").collect()
        == [(740, 1)] * 2
    )
    comments = {
        row.col_name: row.comment for row in spark.sql("DESCRIBE mortgages").collect()
    }
    assert comments["opb"] == "Original balance" and all(comments.values())
    assert spark.table("mortgages_codebook").count() == 60


@pytest.fixture(scope="module")
def updated(messy, tmp_path_factory):
    """Return expected results for raw tables with the update feeds already applied at source."""

    def apply_updates(kind, merged_table, key_columns):
        unchanged_sql = f"""
            SELECT row_no FROM {kind}_rows ANTI JOIN (
                SELECT {key_columns} FROM {kind}_rows
                WHERE source = 'feed' AND NOT list_contains(failed, 'month')
            ) USING ({key_columns})
            WHERE source = 'raw' AND form = 'cleaned'"""
        raw = pq.read_table(f"{messy.folder}/{kind}_raw.parquet").to_pylist()
        upserts_sql = f"SELECT DISTINCT * FROM {kind}_updates SEMI JOIN {merged_table} USING (update_id)"
        unchanged = [
            raw[row_no - 1]
            for row_no in messy.query(unchanged_sql)["row_no"].to_pylist()
        ]
        return unchanged + messy.query(upserts_sql).to_pylist()

    static = apply_updates("static", "static_update_upsert", "batch, ln_id")
    monthly = apply_updates("monthly", "monthly_update_merge", "batch, ln_id, month")
    folder = tmp_path_factory.mktemp("updated")
    return ExpectedResults(write_folder(folder, static_raw=static, monthly_raw=monthly))
