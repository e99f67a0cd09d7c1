"""Cheap estimates over the request table: distinct counts, heavy items and
list-length quantiles. Each is one aggregation pass with bounded state per
task (HyperLogLog++ registers, a quantile summary), so they cost about as
much as reading R once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmatch.operators import counts
from cellarmatch.plans.common import requests

DISTINCT_RSD = 0.01          # HyperLogLog++ relative standard deviation
HEAVY_SHARE = 0.01           # items with at least this share of requests
QUANTILES = (0.5, 0.9, 0.99, 0.999)
QUANTILE_ACCURACY = 10_000   # rank error about 1 / accuracy


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct persons, items and (person, item) pairs."""
    r = requests(spark, data_dir)
    return r.agg(
        F.approx_count_distinct("person", DISTINCT_RSD).cast("bigint").alias("persons"),
        F.approx_count_distinct("item", DISTINCT_RSD).cast("bigint").alias("items"),
        F.approx_count_distinct(F.struct("person", "item"), DISTINCT_RSD).cast("bigint").alias("pairs"))


def approx_heavy_items(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Items with at least ``share`` of all requests, with their demand.

    Demand is counted with a map-side combine, so the pass is one shuffle of
    at most (distinct items x tasks) partial counts; the threshold is then
    applied to the combined counts, which are exact.
    """
    r = requests(spark, data_dir)
    n = r.count()
    demand = counts.item_demand(r)
    return demand.where(F.col("demand") >= F.lit(share * n)).select(
        "item", F.col("demand").cast("bigint").alias("est_demand"))


def approx_list_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th, 99th and 99.9th percentile of list length over people."""
    lengths = counts.list_lengths(requests(spark, data_dir))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = lengths.agg(F.percentile_approx("list_len", qs, QUANTILE_ACCURACY).alias("v"))
    return (est.where(F.col("v").isNotNull())
            .select(F.explode(F.arrays_zip(qs.alias("p"), F.col("v").alias("list_len"))).alias("z"))
            .select(F.col("z.p").cast("double").alias("p"),
                    F.col("z.list_len").cast("bigint").alias("list_len")))
