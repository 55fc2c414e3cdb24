"""Load the static and monthly files into typed, validated staging tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanfold.session import resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.table import Table, parse_write_mode


def cluster_by_loan(df: DataFrame, *extra_sort_cols: str) -> DataFrame:
    """Cluster rows into output files by loan id and sort within each partition.

    Unlike a plain repartition, a rebalance lets Spark split a skewed id across several files.
    """
    return df.hint("rebalance", "ln_id").sortWithinPartitions("ln_id", *extra_sort_cols)


def static_stage_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    create: str = "Y",
    as_of: date | None = None,
) -> DataFrame:
    """Load the static files into a typed, validated staging table and read it back.

    No rows are dropped. Invalid cells are set to their field's missing-value sentinel and listed in
    ``qa_static``, so downstream steps need no parsing and can still identify the failures.
    """
    staged_df = DataFolder(spark, data_dir, as_of).static.staged()
    table = Table(spark, resolve_output_dir(spark, output_dir, "static-stage"))
    table.write(cluster_by_loan(staged_df), parse_write_mode(create))
    return table.read()


def monthly_stage_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    create: str = "Y",
    as_of: date | None = None,
) -> DataFrame:
    """Load the monthly files into a typed, validated staging table and read it back.

    No rows are dropped. Invalid cells are set to their field's missing-value sentinel and listed in
    ``qa_monthly``. The numeric ``dq`` and the ``reo`` flag are derived from the delinquency code.
    """
    staged_df = DataFolder(spark, data_dir, as_of).monthly.staged()
    table = Table(spark, resolve_output_dir(spark, output_dir, "monthly-stage"))
    table.write(cluster_by_loan(staged_df, "month"), parse_write_mode(create))
    return table.read()


def monthly_load_with_nulls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    create: str = "Y",
    as_of: date | None = None,
) -> DataFrame:
    """Write the typed monthly rows with nulls instead of sentinels, for analysts and BI tools.

    A sentinel such as -1 silently distorts a sum or a mean, whereas nulls are ignored. The
    ``failed`` array distinguishes validation failures from dates that were left blank.
    """
    staged_df = DataFolder(spark, data_dir, as_of).monthly.staged_with_nulls()
    table = Table(spark, resolve_output_dir(spark, output_dir, "monthly-with-nulls"))
    table.write(staged_df, parse_write_mode(create))
    return table.read()
