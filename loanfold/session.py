"""Spark session setup and the shared directory for intermediate job data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanfold.files import FileSystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Adaptive query execution splits partitions skewed by hot keys.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on the tuning."""
    config = {**DEFAULT_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("loanfold").config(map=config).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    It is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if shared_dir := spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir():
        return shared_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanfold-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if provided, otherwise a new path in the shared directory."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to the shared directory and read it back to avoid recomputation.

    The copy survives executor loss, and its size on disk lets Spark decide whether to broadcast it.
    The scratch directory is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, prefix)
    df.write.mode("errorifexists").parquet(scratch_path)
    FileSystem(spark, scratch_path).discard_at_exit(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)
