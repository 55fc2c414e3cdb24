"""Apply the static restatement and monthly correction feeds in a single batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions import paths
from loanfold.functions.loans import (
    IS_NOT_DELETE,
    LOAN_KEY_COLUMNS,
    VERSION_COLUMNS,
    loan_key,
    trim_text,
)
from loanfold.functions.months import MISSING_DATE
from loanfold.operators.joins import skew_aware_join, get_last_row_per_key
from loanfold.operators.periods import build_validity_periods
from loanfold.operators.records import Records
from loanfold.session import materialize, resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.table import Table


def create_static_table(static: Records, path: str) -> Table:
    """Write the typed static rows with null version columns for later upserts to populate."""
    table = Table(
        static.rows.sparkSession, path, paths.batch("file_static"), order_by=["ln_id"]
    )
    null_version_exprs = ("timestamp(NULL) AS sent_at", "bigint(NULL) AS update_id")
    table.write(static.staged().selectExpr(*null_version_exprs, "*"), "reset")
    return table


def upsert_static(table: Table, updates: Records) -> None:
    """Upsert the latest version of each restated loan as one row, rewriting only affected batches.

    Stored versions are deduplicated together with the incoming ones, so the upsert is idempotent
    and the feed may be applied incrementally or out of order.
    """
    files_df = updates.rows.select(F.col("src_path").alias("file_static")).distinct()
    batches = table.parts_in(files_df)
    existing_df = table.read(batches).withColumn("batch", F.expr(table.part_of))
    versions_df = existing_df.where("update_id IS NOT NULL").unionByName(
        updates.staged(*VERSION_COLUMNS, "batch")
    )
    updated_keys_df = updates.accepted(*LOAN_KEY_COLUMNS).distinct()
    unchanged_df = skew_aware_join(
        existing_df.where("update_id IS NULL"),
        updated_keys_df,
        LOAN_KEY_COLUMNS,
        "left_anti",
    )
    merged_df = unchanged_df.unionByName(
        get_last_row_per_key(versions_df, LOAN_KEY_COLUMNS, VERSION_COLUMNS)
    ).drop("batch")
    table.write(merged_df, "replace", batches)


def static_update_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed static table, then upsert the restatement feed into it.

    Each restated loan ends up with one row from its latest update, identified by ``update_id``.
    All other rows are unchanged.
    """
    data = DataFolder(spark, data_dir)
    table = create_static_table(
        data.static, resolve_output_dir(spark, output_dir, "static-stage")
    )
    upsert_static(table, data.records("static_updates"))
    return table.read().selectExpr("* EXCEPT (sent_at, update_id)", "update_id")


def apply_static_updates(static: Records, updates: Records) -> Records:
    """Return the raw static rows with each updated loan's rows replaced by its latest update."""
    latest_df = get_last_row_per_key(
        updates.keyed(*LOAN_KEY_COLUMNS),
        [f"key_{name}" for name in LOAN_KEY_COLUMNS],
        VERSION_COLUMNS,
    )
    unchanged = static.not_matching(updates.accepted(*LOAN_KEY_COLUMNS).distinct())
    return Records(
        unchanged.rows.unionByName(latest_df.select(static.rows.columns)), static.layout
    )


def apply_monthly_updates(
    monthly: Records, updates: Records, loan_keys_df: DataFrame | None = None
) -> Records:
    """Return the raw monthly rows with the updates applied, ready for any load or report.

    A loan-month's latest update replaces or deletes all its rows, and the replacement row carries
    its ``update_id``. Updates without a valid month are skipped. If ``loan_keys_df`` is given, only
    those loans are returned; its keys must be distinct and include every updated loan.

    A single join matches rows to their loan's array of corrected months, so they are shuffled at
    most once and each loan's rows stay co-located for downstream aggregation.
    """
    key_to_field = {f"key_{name}": name for name in (*LOAN_KEY_COLUMNS, "month")}
    latest_df = get_last_row_per_key(
        updates.keyed(*key_to_field.values()), list(key_to_field), VERSION_COLUMNS
    )
    valid_updates_df = materialize(latest_df, "corrections").where(
        F.col("key_month") != MISSING_DATE
    )
    join_keys = [f"key_{name}" for name in LOAN_KEY_COLUMNS]
    changes_df = valid_updates_df.select(*key_to_field)
    if loan_keys_df is not None:
        changes_df = changes_df.unionByName(
            loan_keys_df.select(*LOAN_KEY_COLUMNS).toDF(*join_keys),
            allowMissingColumns=True,
        )
    by_loan_df = changes_df.groupBy(*join_keys).agg(
        F.collect_list("key_month").alias("corrected_months")
    )
    corrected_months_df = materialize(by_loan_df, "corrected-months")
    is_corrected = f"array_contains(corrected_months, {monthly.cleaned_sql('month')})"
    unchanged_df = (
        skew_aware_join(
            monthly.keyed(*LOAN_KEY_COLUMNS),
            corrected_months_df,
            join_keys,
            "left" if loan_keys_df is None else "inner",
        )
        .where(f"{is_corrected} IS NOT TRUE")
        .select(monthly.rows.columns)
    )
    upserts_df = valid_updates_df.where(IS_NOT_DELETE).select(
        "update_id", *monthly.rows.columns
    )
    return Records(
        unchanged_df.unionByName(upserts_df, allowMissingColumns=True), monthly.layout
    )


def monthly_update_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed monthly rows with the feed's inserts, updates and deletes applied.

    This is the most current data between releases. ``update_id`` is null for unchanged rows.
    """
    data = DataFolder(spark, data_dir)
    merged_df = apply_monthly_updates(
        data.monthly, data.records("monthly_updates")
    ).staged("update_id", "batch")
    table = Table(spark, resolve_output_dir(spark, output_dir, "monthly-corrected"))
    table.write(merged_df, "reset")
    return table.read()


def build_servicing_periods(static_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build each loan's servicer periods. The static file's period has a null ``valid_from``."""
    initial_df = (
        static_df.select(*loan_key(), trim_text("servicer"))
        .groupBy(*LOAN_KEY_COLUMNS)
        .agg(F.max("servicer").alias("servicer"))
    )
    servicer_updates_df = updates_df.select(
        *loan_key(),
        trim_text("servicer"),
        F.col("sent_at").alias("valid_from"),
        "update_id",
    )
    transfers_df = get_last_row_per_key(
        servicer_updates_df, [*LOAN_KEY_COLUMNS, "valid_from"], ["update_id"]
    ).drop("update_id")
    change_log_df = transfers_df.unionByName(initial_df, allowMissingColumns=True)
    return build_validity_periods(change_log_df, LOAN_KEY_COLUMNS, "servicer").select(
        "batch", "ln_id", "period_no", "servicer", "valid_from", "valid_to"
    )


def servicer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each loan's servicer history as an SCD Type 2 table.

    Each restatement overwrites the servicer, so this history is needed to attribute past
    performance. The current period has a null ``valid_to``.
    """
    data = DataFolder(spark, data_dir)
    table = Table(spark, resolve_output_dir(spark, output_dir, "servicer-history"))
    table.write(
        build_servicing_periods(data.table("static_raw"), data.table("static_updates")),
        "reset",
    )
    return table.read()
