"""Repartition by input size to keep partitions small for steps that hold them in memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from loanfold.files import input_bytes

# Input file bytes per task. Rows take about twenty times as much memory in a sort or hash table.
BYTES_PER_TASK = 4 * 2**20
MAX_BYTES_PER_TASK = 32 * 2**20

# Up to this many partitions, Spark writes shuffle output directly; above it, rows are buffered.
MAX_UNBUFFERED_PARTITIONS = 200


def partitions_for(n_bytes: int) -> int:
    """Return the number of partitions to use for input files of the given total size."""
    n_unbuffered = min(math.ceil(n_bytes / BYTES_PER_TASK), MAX_UNBUFFERED_PARTITIONS)
    return max(n_unbuffered, math.ceil(n_bytes / MAX_BYTES_PER_TASK))


def repartition_by_input_size(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the size of the input files.

    A DataFrame with no input files uses the session's shuffle partition count.
    """
    if not (n_bytes := input_bytes(df)):
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, partitions_for(n_bytes)), *keys)
