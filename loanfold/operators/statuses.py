"""Count validation results per field from the ``statuses`` strings of validated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfold.functions.cells import STATUS_CODES
from loanfold.functions.literals import string_array
from loanfold.layout import Layout
from loanfold.operators.records import Records


def count_statuses(df: DataFrame, layout: Layout, key: str) -> DataFrame:
    """Return one row per key and field with ``n_rows``, ``n_fail`` and each ``n_<status>`` count.

    If the key is a layout field, it is parsed from raw text and is null where validation failed.
    There are few distinct status patterns, so rows are pre-aggregated by pattern and only those
    counts are exploded by field.
    """
    pattern_counts = Records(df.groupBy(key, "statuses").count(), layout)
    explode_fields_expr = (
        f"posexplode({string_array(layout.field_names)}) AS (i, field)"
    )
    count_exprs = (
        F.expr(
            f"sum(if(substr(statuses, i + 1, 1) = '{code}', count, 0)) AS n_{status}"
        )
        for status, code in STATUS_CODES.items()
    )
    return (
        pattern_counts.accepted(key, "statuses", "count")
        .selectExpr("*", explode_fields_expr)
        .groupBy(key, "field")
        .agg(F.sum("count").alias("n_rows"), *count_exprs)
        .withColumn("n_fail", F.col("n_type_fail") + F.col("n_value_fail"))
    )
