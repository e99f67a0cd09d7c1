"""Read the input tables by name from a folder of parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; a missing table raises an error."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
