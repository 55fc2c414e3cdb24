"""Field profiling: exact numeric statistics and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.cells import passed_value
from loanfold.functions.literals import string_array
from loanfold.functions.measures import distinct_sketch
from loanfold.mortgage_layouts import lenient_layouts
from loanfold.operators.loan_table import LoanBook
from loanfold.operators.ranks import lower_median
from loanfold.operators.records import Records
from loanfold.session import materialize
from loanfold.sources.data_folder import DataFolder

NUMERIC_KINDS = ("int", "float")


def profile_numeric_fields(book: LoanBook) -> DataFrame:
    """Compute count, min, max, mean, sample stddev and exact median of each numeric field.

    Only valid values are included. The files are scanned once to build a histogram, from which
    all statistics are derived.
    """
    field_keys: list[tuple[str, str]] = []
    value_dfs = []
    for records in (book.static, book.monthly):
        fields = records.layout.of_kind(*NUMERIC_KINDS)
        valid_df = records.each_cell(passed_value, fields)
        casts_sql = ", ".join(f"double(`{field.name}`)" for field in fields)
        cells_df = valid_df.selectExpr(
            f"posexplode(array({casts_sql})) AS (place, value)"
        )
        value_dfs.append(
            cells_df.selectExpr(f"place + {len(field_keys)} AS field_no", "value")
        )
        field_keys += [(records.layout.name, field.name) for field in fields]
    grouped = (
        value_dfs[0]
        .union(value_dfs[1])
        .where("value IS NOT NULL")
        .groupBy("field_no", "value")
    )
    histogram = materialize(grouped.count(), "value-counts")

    # Center the moments on the median to avoid catastrophic cancellation.
    freq = F.col("count")
    deviation = F.col("value") - F.col("median")
    n = F.sum("count")
    sum_of_squares = F.sum(freq * deviation**2) - F.sum(freq * deviation) ** 2 / n
    median_per_field = F.broadcast(lower_median(histogram, ["field_no"]))
    stats_df = (
        histogram.join(median_per_field, "field_no")
        .groupBy("field_no")
        .agg(
            n.alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.sum(freq * F.col("value")) / n).alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std_dev"),
            F.max("median").alias("median_value"),
        )
    )
    rows_sql = ", ".join(
        f"({i}, '{layout}', '{name}')" for i, (layout, name) in enumerate(field_keys)
    )
    all_fields = histogram.sparkSession.sql(
        f"VALUES {rows_sql} AS t(field_no, layout, field)"
    )
    return (
        all_fields.join(stats_df, "field_no", "left").drop("field_no").fillna(0, ["n"])
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics for each numeric field, including an exact median.

    Only cells that passed validation are included, since defaults and sentinels would dominate
    the statistics.
    """
    return profile_numeric_fields(DataFolder(spark, data_dir).book)


def estimate_cardinalities(records: Records) -> DataFrame:
    """Return the non-blank count and approximate distinct count of each field."""
    field_names = records.layout.field_names
    values_sql = f"array({', '.join(f'trim(`{name}`)' for name in field_names)})"
    cells_df = records.rows.selectExpr(
        f"posexplode({values_sql}) AS (place, text)"
    ).where("text != ''")
    counts = cells_df.groupBy("place").agg(
        F.count("*").alias("n_filled"),
        F.hll_sketch_estimate(distinct_sketch("text")).alias("distinct_estimate"),
    )
    spark = records.rows.sparkSession
    all_fields = spark.sql(
        f"SELECT posexplode({string_array(field_names)}) AS (place, field)"
    )
    return all_fields.join(counts, "place", "left").drop("place").fillna(0)


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column with a HyperLogLog sketch.

    Thousands of distinct values in a code field, or only a few in an amount field, indicate
    misaligned columns.
    """
    data = DataFolder(spark, data_dir, layouts=lenient_layouts())
    return data.book.for_both_layouts(estimate_cardinalities)
