"""Tests for table write modes and write atomicity."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from loanfold import Table
from loanfold.sources.table import parse_write_mode


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "my table [1]"), "batch", order_by=["value"])


def rows(table, *values):
    values_sql = ", ".join(f"('{value[0]}', '{value}')" for value in values)
    return table.spark.sql(f"VALUES {values_sql} AS t(batch, value)")


def read_stored_values(table, partitions=None):
    reopened = Table(table.spark, table.path, "batch")
    return sorted(row.value for row in reopened.read(partitions).collect())


def test_only_y_flag_selects_reset_mode():
    modes = [parse_write_mode(flag) for flag in ("Y", "y", "N", "yes", "")]
    assert modes == ["reset", "reset", "append", "append", "append"]


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_adds_rows_and_reset_overwrites_without_deleting_files(table):
    table.write(rows(table, "a1"))
    table.write(rows(table, "a2"))
    assert read_stored_values(table) == ["a1", "a2"]

    table.write(rows(table, "b1"), "reset")
    assert read_stored_values(table) == ["b1"]
    assert [Path(folder).exists() for folder in table.unused_folders()] == [True, True]


def test_replace_overwrites_only_specified_partitions(table):
    table.write(rows(table, "a1", "b1", "c1"))
    table.write(rows(table, "a2"), "replace", ["a", "c"])
    table.write(rows(table, "a3"), "append", ["a"])
    assert read_stored_values(table) == ["a2", "a3", "b1"]
    assert read_stored_values(table, ["b", "c"]) == ["b1"]
    assert table.finished_parts() == {"a": 3, "b": 1, "c": 2}


def read_file_values(file_uris):
    arrow_tables = (
        pq.ParquetFile(unquote(urlparse(uri).path)).read() for uri in file_uris
    )
    return sorted(
        value
        for arrow_table in arrow_tables
        for value in arrow_table["value"].to_pylist()
    )


def test_read_prunes_partitions_of_multi_partition_write(table):
    assert table.write(rows(table, "a1", "b1", "/1")) == ["/", "a", "b"]
    assert read_file_values(table.read(["b"]).inputFiles()) == ["b1"]
    assert read_stored_values(table, ["z"]) == []


def test_read_skips_files_of_replaced_partitions(table):
    table.write(rows(table, "a1", "b1"))
    unchanged_files = set(table.read(["b"]).inputFiles())
    table.write(rows(table, "a2"), "replace", ["a"])
    assert read_file_values(table.read().inputFiles()) == ["a2", "b1"]
    assert (
        unchanged_files < set(table.read().inputFiles())
        and len(table.unused_folders()) == 1
    )


def test_rejects_rows_outside_specified_partitions(table):
    with pytest.raises(ValueError, match="outside the parts"):
        table.write(rows(table, "a1", "b1"), "replace", ["a"])
    assert not table.exists()


def test_published_table_returns_current_rows_in_any_session(table):
    def query_published_values():
        return sorted(
            row.value for row in table.spark.newSession().sql("FROM letters").collect()
        )

    table.publish("letters")
    table.write(rows(table, "a1").limit(0))
    assert query_published_values() == []
    table.write(rows(table, "a1", "b1"))
    table.write(rows(table, "c1"))
    assert query_published_values() == ["a1", "b1", "c1"]
    table.write(rows(table, "a2"), "replace", ["a", "c"])
    assert query_published_values() == ["a2", "b1"]


def test_failed_write_leaves_table_unchanged(table):
    table.write(rows(table, "a1"))
    failing_df = table.spark.range(2).selectExpr(
        "'b' batch", "string(raise_error('lost')) value"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, "reset")
    assert read_stored_values(table) == ["a1"]


def test_rejects_schema_mismatch(table):
    table.write(rows(table, "a1"))
    with pytest.raises(ValueError, match="cannot take"):
        Table(table.spark, table.path).write(table.spark.range(1))
