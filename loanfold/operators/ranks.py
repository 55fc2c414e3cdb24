"""Exact order statistics from histograms, without sorting any group's rows in one task.

A histogram has the group keys, a ``value`` and the ``count`` of rows with that value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanfold.operators.joins import skew_aware_join

# Bins are 0.4 percent wide, so 32-bit floats fill at most 100,000 bins of 66,000 values each.
BINS_PER_LOG_UNIT = 256
LOG_BIN_LOWER_BOUND = -105


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], order_by: str = "value"
) -> DataFrame:
    """Add ``below``, the group's count of rows with a lower value, and ``n``, its total row count.

    A group's distinct values are processed in a single task, so their cardinality must be low.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "below": F.sum("count").over(running_window) - F.col("count"),
            "n": F.sum("count").over(full_window),
        }
    )


def value_at_percentile(percentile: int, value: Column | str = "value") -> Column:
    """Return the nearest-rank percentile as an aggregate over the output of :func:`with_ranks`."""
    value = F.col(value) if isinstance(value, str) else value
    return F.max(F.when(F.col("below") * 100 < F.col("n") * percentile, value))


def lower_median(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's exact lower ``median``, regardless of cardinality.

    Values are first counted in logarithmic bins, then only the bin containing the median is ranked.
    """
    magnitude = F.log(F.abs(F.col("value").cast("double"))) - LOG_BIN_LOWER_BOUND
    signed_bin = F.signum("value").cast("int") * F.floor(magnitude * BINS_PER_LOG_UNIT)
    binned_df = histogram.withColumn("bin", F.coalesce(signed_bin, F.lit(0)))

    bin_counts = binned_df.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))
    rank_in_bin = F.expr("(n + 1) div 2 - below").alias("rank_in_bin")
    median_bins = (
        with_ranks(bin_counts, keys, "bin")
        .where(rank_in_bin.between(1, F.col("count")))
        .select(*keys, "bin", rank_in_bin)
    )
    candidates = with_ranks(
        skew_aware_join(binned_df, median_bins, [*keys, "bin"]), keys
    )
    up_to_median_df = candidates.where(F.col("below") < F.col("rank_in_bin"))
    return up_to_median_df.groupBy(*keys).agg(F.max("value").alias("median"))
