"""Corpus loading and DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.session import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A hash table of this many 64-bit ids takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def coalesce_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name), F.lit("")).alias(col_name)


def select_texts(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select id and text, dropping rows with a null id and replacing null text with ``""``."""
    return df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long"), coalesce_empty("text")
    )


def split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match the single-column ``ids`` DataFrame and rows that do not.

    Rows with a null id are excluded from both. ``ids`` is counted eagerly to choose the join
    strategy: a small list is broadcast to avoid shuffling ``df``, and a larger one uses a shuffle
    hash join, which still avoids a sort.
    """
    (join_key,) = ids.columns
    ids = materialize(ids, "ids")
    hinted_ids = ids.hint(
        "broadcast" if ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
    )
    df = df.where(F.col(join_key).isNotNull())
    condition = df[join_key] == hinted_ids[join_key]
    return df.join(hinted_ids, condition, "left_semi"), df.join(
        hinted_ids, condition, "left_anti"
    )


def exclusive_running_sum(size_col: str, order_col: str) -> Column:
    """Sum ``size_col`` over all preceding rows. Intended for small tables with one row per file."""
    window = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(size_col).over(window), F.lit(0))


def count_partitions(total: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total``, with a minimum of one."""
    return max(1, -(-(total or 0) // partition_size))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
