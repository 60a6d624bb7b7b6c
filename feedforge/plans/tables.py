"""Loading the input tables of a job from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; scans prune columns and push filters down."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
