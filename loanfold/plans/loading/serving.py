"""Serve the stored loan table through lookups by loan id and as a named SQL catalog table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions import cells
from loanfold.functions.literals import quote, string_array
from loanfold.functions.loans import IS_NOT_DELETE, trim_text
from loanfold.layout import Layouts
from loanfold.operators.dictionary import describe
from loanfold.operators.joins import get_first_per_key
from loanfold.operators.loading import load, open_loan_table
from loanfold.operators.lookup import LoanFinder
from loanfold.plans.loading.releases import apply_release
from loanfold.session import materialize, resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.table import Table


def loan_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ln_ids: str | Collection[str] | None = None,
) -> DataFrame:
    """Look up loans and their histories in the stored table by loan id alone.

    Defaults to the loans with a delete in the monthly feed, so deletes can be reviewed before they
    are applied. Ids not in the table are returned with ``found`` set to false. If the table does
    not exist, it is first built from the raw tables.
    """
    data = DataFolder(spark, data_dir)
    table = open_loan_table(spark, resolve_output_dir(spark, output_dir, "loans"))
    if not table.exists():
        load(data.book, table)
    finder = LoanFinder(table)
    finder.update_index()
    if ln_ids is None:
        deletes_df = data.table("monthly_updates").where(f"NOT {IS_NOT_DELETE}")
        requested_df = materialize(
            deletes_df.select(trim_text("ln_id")).distinct(), "requests"
        )
        loans_df = finder.find(requested_df)
    else:
        ids_expr = string_array({ln_ids} if isinstance(ln_ids, str) else set(ln_ids))
        requested_df = spark.sql(
            f"SELECT explode(cast({ids_expr} AS array<string>)) AS ln_id"
        )
        loans_df = finder.find(ln_ids)
    return requested_df.join(loans_df, "ln_id", "left").selectExpr(
        "ln_id",
        "file_static IS NOT NULL AS found",
        *("file_static", "vintage", "servicer", "opb", "zb_dt"),
        *(f"monthly.{field} AS monthly_{field}" for field in ("month", "upb", "dq")),
        "all_fail",
    )


def build_codebook(
    loans_df: DataFrame, specs_df: DataFrame, levels_df: DataFrame
) -> DataFrame:
    """List the bounds, valid codes, missing-value sentinel and default of the table's raw fields.

    Includes nested fields. If a field appears in both layouts, the monthly spec takes precedence.
    """
    columns_df = describe(loans_df).withColumn(
        "field", F.substring_index("column_name", ".", -1)
    )
    codes_df = levels_df.groupBy("spec_id").agg(
        F.sort_array(F.collect_set("code")).alias("codes")
    )
    return (
        columns_df.join(get_first_per_key(specs_df, ["field"], ["layout"]), "field")
        .join(codes_df, "spec_id", "left")
        .selectExpr(
            "column_name",
            "lo",
            "hi",
            "int(months_ahead) AS months_ahead",
            "coalesce(codes, array()) AS codes",
            "missing_text",
            "default_text",
        )
    )


def missing_counts(loans_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Count the total values and the missing-value sentinels for each raw field in the table."""
    fields = {field.name: field for layout in layouts for field in layout.fields}
    count_exprs = []
    for (name,) in describe(loans_df).select("column_name").collect():
        if field := fields.get(name.rpartition(".")[2]):
            sentinel = cells.typed_literal(field, field.missing)
            total_expr = "count(*)"
            missing_expr = f"count_if({name} = {sentinel})"
            if "." in name:
                total_expr = f"nvl(sum(size({name})), 0)"
                missing_expr = f"{total_expr} - nvl(sum(size(array_remove({name}, {sentinel}))), 0)"
            metrics_sql = f"{total_expr} AS n_values, {missing_expr} AS n_missing"
            count_exprs.append(f"struct({quote(name)} AS column_name, {metrics_sql})")
    return loans_df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").selectExpr(
        "inline(counts)"
    )


def loan_table_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "loan_table",
) -> DataFrame:
    """Register the loan table and its codebook in the catalog, then apply a release.

    Analysts can then query it with SQL alone. ``<name>_codebook`` documents the valid values and
    missing-value sentinels. Returns the codebook with value counts queried through the catalog,
    after the initial load (run 1) and after the release (run 2).
    """
    data = DataFolder(spark, data_dir)
    table = open_loan_table(spark, resolve_output_dir(spark, output_dir, "loans"))
    table.publish(name)

    def snapshot_counts(run: int) -> DataFrame:
        counts_df = missing_counts(spark.table(name), data.layouts).withColumn(
            "run", F.lit(run)
        )
        return materialize(counts_df, "missing-counts")

    load(data.book, table)
    codebook_table = Table(spark, f"{table.path}/codebook")
    codebook_table.write(
        build_codebook(table.read(), *map(data.table, ("field_specs", "field_levels"))),
        "reset",
    )
    codebook_table.publish(f"{name}_codebook")
    initial_counts_df = snapshot_counts(1)
    apply_release(data.table("release_lines"), data.layouts, table)
    codebook_df = spark.table(f"{name}_codebook")
    result_df = codebook_df.join(
        initial_counts_df.union(snapshot_counts(2)), "column_name"
    )
    return result_df.select("run", *codebook_df.columns, "n_values", "n_missing")
