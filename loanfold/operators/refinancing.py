"""Link loans to the prior loans they refinanced and resolve the resulting refinance chains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanfold.functions.loans import LOAN_KEY_COLUMNS
from loanfold.operators.joins import skew_aware_join
from loanfold.session import materialize


def with_prior_loan(loans_df: DataFrame) -> DataFrame:
    """Return loans that reference a prior loan, with that loan's columns in the ``prior`` struct.

    The prior loan is another loan whose id equals ``pre_harp_ln_id``, taking the lowest batch if
    several match. It is null if none match. Only an id's first two batches can be selected, so each
    loan joins to at most one row however often the id is duplicated.
    """
    batch_rank = F.row_number().over(Window.partitionBy("ln_id").orderBy("batch"))
    loan_struct = F.struct(*loans_df.columns)
    candidates_df = (
        loans_df.withColumn("place", batch_rank)
        .where("place <= 2")
        .groupBy(F.col("ln_id").alias("pre_harp_ln_id"))
        .agg(
            F.max(F.when(F.col("place") == 1, loan_struct)).alias("first"),
            F.max(F.when(F.col("place") == 2, loan_struct)).alias("second"),
        )
    )
    linked_df = loans_df.where("pre_harp_ln_id != ''")
    is_self_match = F.expr("first.ln_id = ln_id AND first.batch = batch")
    prior_loan = F.when(is_self_match, F.col("second")).otherwise(F.col("first"))
    return skew_aware_join(linked_df, candidates_df, ["pre_harp_ln_id"], "left").select(
        *loans_df.columns, prior_loan.alias("prior")
    )


def resolve_root_loans(edges_df: DataFrame) -> DataFrame:
    """Traverse edges (``batch``, ``ln_id``, ``root_batch``, ``root_ln_id``) to their root loans.

    Returns each linked loan's root key, ``depth`` and ``looped`` flag. The root key and depth are
    null if the path leads into a cycle. Each iteration doubles the distance covered (pointer
    jumping), so a chain of a million edges takes twenty. If an iteration resolves no paths, all
    remaining paths lead into cycles.
    """
    initial_df = edges_df.withColumns(
        {"depth": F.lit(1).cast("bigint"), "ended": F.lit(False)}
    )
    paths_df, n_active = _materialize_paths(initial_df)
    resolved_dfs: list[DataFrame] = []
    while n_active:
        resolved_dfs.append(paths_df.where("ended"))
        active_df = paths_df.where("NOT ended")
        prev_n_active = n_active
        paths_df, n_active = _materialize_paths(
            _extend_paths(active_df, reduce(DataFrame.union, resolved_dfs, active_df))
        )
        if n_active == prev_n_active:
            break
    return reduce(DataFrame.union, resolved_dfs, paths_df).selectExpr(
        *LOAN_KEY_COLUMNS,
        "if(ended, root_batch, NULL) AS root_batch",
        "if(ended, root_ln_id, NULL) AS root_ln_id",
        "if(ended, int(depth), NULL) AS depth",
        "NOT ended AS looped",
    )


def _extend_paths(active_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    """Extend each active path with the path that starts at its current endpoint."""
    next_paths_df = all_paths_df.selectExpr(
        "batch AS root_batch",
        "ln_id AS root_ln_id",
        "struct(root_batch, root_ln_id, depth, ended) AS onward",
    )
    return skew_aware_join(
        active_df, next_paths_df, ["root_ln_id", "root_batch"], "left"
    ).selectExpr(
        *LOAN_KEY_COLUMNS,
        "coalesce(onward.root_batch, root_batch) AS root_batch",
        "coalesce(onward.root_ln_id, root_ln_id) AS root_ln_id",
        "depth + coalesce(onward.depth, 0) AS depth",
        "coalesce(onward.ended, true) AS ended",
    )


def _materialize_paths(paths_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the paths and return them with the number still unresolved."""
    projected_df = paths_df.select(
        *LOAN_KEY_COLUMNS, "root_batch", "root_ln_id", "depth", "ended"
    )
    materialized_df = materialize(projected_df, "refinance-walks")
    return materialized_df, materialized_df.where("NOT ended").count()
