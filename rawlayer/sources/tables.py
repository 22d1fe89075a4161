"""Reading the delivered tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (columns pruned and filters
    pushed into the scan by Catalyst)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
