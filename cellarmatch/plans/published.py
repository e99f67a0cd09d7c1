"""Jobs over allocations that were published earlier (``published_sales``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarmatch.operators.changes import allocation_changes
from cellarmatch.sources.tables import read_table

ALLOCATION_DIFF_BETWEEN_RUNS_SQL = """
WITH runs AS (
  SELECT tasting_id, run_no, lag(run_no) OVER (PARTITION BY tasting_id ORDER BY run_no) AS previous_run_no
  FROM (SELECT DISTINCT tasting_id, run_no FROM published_sales)),
before AS (
  SELECT r.tasting_id, r.run_no, r.previous_run_no, s.item, s.person
  FROM runs r JOIN published_sales s ON s.tasting_id = r.tasting_id AND s.run_no = r.previous_run_no),
after AS (
  SELECT r.tasting_id, r.run_no, r.previous_run_no, s.item, s.person
  FROM runs r JOIN published_sales s ON s.tasting_id = r.tasting_id AND s.run_no = r.run_no
  WHERE r.previous_run_no IS NOT NULL)
SELECT tasting_id, run_no, item, previous_run_no, b.person AS before_person, a.person AS after_person,
       CASE WHEN b.person IS NULL THEN 'sold' WHEN a.person IS NULL THEN 'withdrawn' ELSE 'moved' END AS change
FROM before b FULL JOIN after a USING (tasting_id, run_no, previous_run_no, item)
WHERE b.person IS DISTINCT FROM a.person"""


def allocation_diff_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that differ between each run and the one before it, to audit a rerun."""
    return allocation_changes(read_table(spark, data_dir, "published_sales"))
