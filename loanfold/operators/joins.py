"""Joins and per-key deduplication that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows whose keys may be skewed with an aggregate that has one row per key.

    Spark would run a plain join inside the aggregate's stage, where adaptive execution cannot
    split a skewed partition. A null-safe condition hashes differently, so the (small) aggregate is
    shuffled once more and the join can be split, or broadcast if its runtime size allows.
    """
    right_keys = {key: f"other_{key}" for key in keys}
    condition = F.expr(" AND ".join(f"`{key}` <=> `{right_keys[key]}`" for key in keys))
    return df.join(agg_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in sort order. Each task shuffles only one row per key."""
    return _select_one_per_key(df, keys, order_by, F.max_by)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in sort order. Each task shuffles only one row per key."""
    return _select_one_per_key(df, keys, order_by, F.min_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("winner")
    )
    return deduped_df.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )
