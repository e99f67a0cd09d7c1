"""Shared inputs of the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cellarmatch.session import table_path
from cellarmatch.sources.feeds import clean_requests
from cellarmatch.sources.tables import read_table

# The request table R in SQL: one row per seq with both ids present.
REQUESTS_SQL = """
requests AS (
  SELECT DISTINCT seq, person, item FROM wishes
  WHERE person IS NOT NULL AND item IS NOT NULL
)"""


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table R built from the ``wishes`` feed."""
    return clean_requests(read_table(spark, data_dir, "wishes"))


def output_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job over ``data_dir`` writes its table ``name``: under the
    shared work folder, one folder per input so jobs never overwrite the
    output of another input."""
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return table_path(spark, name, tag)
