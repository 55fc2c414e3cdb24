"""Build validity periods from a change log (a type 2 slowly changing dimension)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanfold.operators.joins import skew_aware_join


def build_validity_periods(
    change_log: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_col`` into numbered validity periods.

    The log has one row per key and ``valid_from``, which may be null for the initial value; the
    value itself is never null. The result adds ``period_no`` and ``valid_to``.

    A key's log is unbounded, so it is never processed in a single task: changes are detected within
    one-minute buckets, and only the per-minute summaries are sorted across the whole key.
    """
    bucket_keys = [*keys, "minute"]
    minute_window = Window.partitionBy(*bucket_keys).orderBy("valid_from")
    is_change = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(minute_window))
    changes = (
        change_log.withColumn("minute", F.floor(F.unix_seconds("valid_from") / 60))
        .withColumn("differs", is_change)
        .where("differs")
        .withColumns(
            {
                "place": F.row_number().over(minute_window),
                "next_in_minute": F.lead("valid_from").over(minute_window),
            }
        )
    )
    return (
        skew_aware_join(
            changes, _summarize_by_minute(changes, keys, value_col), bucket_keys
        )
        .where("place > continued")
        .selectExpr(
            *keys,
            "int(periods_before + place - continued) AS period_no",
            value_col,
            "valid_from",
            "coalesce(next_in_minute, next_opening) AS valid_to",
        )
    )


def _summarize_by_minute(
    changes: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each minute's count of earlier periods and the start of the first period after it.

    ``continued`` is 1 if the minute's first value equals the preceding minute's last value, else 0.
    """
    summary_df = changes.groupBy(*keys, "minute").agg(
        F.count("*").alias("changes"),
        F.min_by(value_col, "place").alias("first_value"),
        F.max_by(value_col, "place").alias("last_value"),
        F.min("valid_from").alias("first_change"),
        F.min("next_in_minute").alias("second_change"),
    )
    key_window = Window.partitionBy(*keys).orderBy("minute")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc("minute"))
    is_continuation = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(key_window)
    )
    first_period_start = F.expr("if(continued = 1, second_change, first_change)")
    prior_period_count = F.sum(F.col("changes") - F.col("continued")).over(
        preceding_window
    )
    return summary_df.withColumn("continued", is_continuation.cast("int")).select(
        *keys,
        "minute",
        "continued",
        F.coalesce(prior_period_count, F.lit(0)).alias("periods_before"),
        F.min(first_period_start).over(following_window).alias("next_opening"),
    )
