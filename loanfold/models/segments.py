"""Cluster loans by terms and credit into representative segments for cash-flow modelling."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfold.functions.measures import total
from loanfold.operators.panel import loan_terms
from loanfold.operators.records import Records
from loanfold.session import materialize, resolve_output_dir
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.table import Table

CLUSTERING_FEATURES = ("fico", "ltv", "dti", "rate", "log_opb")


def segment_loans(
    static: Records, centroids_table: Table, num_segments: int = 20
) -> DataFrame:
    """Return each loan's k-means ``segment`` and its ``distance`` to the segment's centroid.

    Loans with missing features are dropped. Distances are measured in standard deviations of each
    feature. Each segment's feature means, loan count and total original balance are written to
    ``centroids_table``.
    """
    terms_df = loan_terms(static, "fico", "ltv", "dti", "rate", "opb").dropna()
    loans_df = materialize(
        terms_df.where("opb > 0").withColumn("log_opb", F.log("opb")), "segment-terms"
    )
    num_points, *stddevs = loans_df.agg(
        F.count_distinct(*CLUSTERING_FEATURES), *map(F.stddev_pop, CLUSTERING_FEATURES)
    ).first()
    # Round so that summation order does not affect clustering. Constant features get zero weight.
    scales = {
        name: round(stddev or 0, 11)
        for name, stddev in zip(CLUSTERING_FEATURES, stddevs)
    }
    weights = {name: 1 / scale if scale else 0.0 for name, scale in scales.items()}
    feature_vector = array_to_vector(
        F.array(*(F.col(name) * weights[name] for name in CLUSTERING_FEATURES))
    )

    assigned_df = loans_df.withColumn("segment", F.lit(0))
    if num_points > 1:
        # Seeded initialization depends on row order, so partition and sort by feature values only.
        num_partitions = math.isqrt(num_points) // 25 + 1
        distinct_df = (
            loans_df.groupBy(*CLUSTERING_FEATURES)
            .count()
            .repartition(num_partitions, *CLUSTERING_FEATURES)
        )
        points_df = distinct_df.sortWithinPartitions(*CLUSTERING_FEATURES).select(
            feature_vector.alias("features"), "count"
        )
        k_means = KMeans(
            k=min(num_segments, num_points),
            initMode="random",
            seed=1,
            weightCol="count",
        )
        model = k_means.fit(points_df).setPredictionCol("segment")
        assigned_df = model.transform(loans_df.withColumn("features", feature_vector))

    summary_df = assigned_df.groupBy("segment").agg(
        F.count("*").alias("loans"),
        total("opb").alias("opb_total"),
        *(F.avg(name).alias(f"mean_{name}") for name in CLUSTERING_FEATURES),
    )
    centroids_table.write(summary_df, "reset")
    squared_diffs = (
        ((F.col(name) - F.col(f"mean_{name}")) * weights[name]) ** 2
        for name in CLUSTERING_FEATURES
    )
    return assigned_df.join(centroids_table.read(), "segment").select(
        "batch", "ln_id", "segment", F.sqrt(sum(squared_diffs)).alias("distance")
    )


def loan_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the loans into 20 segments and save each segment's centroid.

    A cash-flow model can then run on 20 representative lines instead of the whole portfolio.
    """
    centroids_table = Table(spark, resolve_output_dir(spark, output_dir, "segments"))
    return segment_loans(DataFolder(spark, data_dir).static, centroids_table)
