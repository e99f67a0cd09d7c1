"""Jobs that close the gap between the two-pass allocation and the best one.

``refill`` re-offers unsold items round after round; ``maximize`` reaches
the proven maximum, and returns the cover that proves it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmatch.operators import refill as refill_ops
from cellarmatch.operators.allocate import allocate
from cellarmatch.operators.award import award_pairs
from cellarmatch.operators.cap import cap_per_person
from cellarmatch.operators.counts import pairs_of_persons
from cellarmatch.operators.matching import maximize as largest_allocation
from cellarmatch.operators.matching import maximize_edges, request_edges
from cellarmatch.plans.allocation import CAP
from cellarmatch.plans.common import requests
from cellarmatch.session import materialize
from cellarmatch.sources.feeds import clean_requests
from cellarmatch.sources.tables import read_table


def refilled(r: DataFrame, cap: int = CAP) -> DataFrame:
    return refill_ops.refill(r, allocate(r, cap), cap)


def refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allocation after re-offering unsold items until none can be added."""
    return refilled(materialize(requests(spark, data_dir)))


def refill_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items added by each refill round and the running total."""
    return refill_ops.refill_summary(refill(spark, data_dir))


def maximize(spark: SparkSession, data_dir: str) -> DataFrame:
    """A largest possible allocation, proven maximal before it is returned."""
    return largest_allocation(requests(spark, data_dir), cap=CAP).allocation


def max_sales_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cover proving the maximum: persons (weight 3) and items (weight 1)
    touching every requested pair, weighing exactly the maximum."""
    return largest_allocation(requests(spark, data_dir), cap=CAP).cover


def max_sales_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of items that can be sold, and two simple bounds."""
    edges = materialize(request_edges(pairs_of_persons(requests(spark, data_dir))))
    best = maximize_edges(edges, cap=CAP)
    bounds = edges.agg(F.count_distinct("item").alias("requested_items"),
                       (F.count_distinct("person") * CAP).alias("persons_times_cap"))
    return bounds.select(F.lit(best.sold).cast("bigint").alias("max_sold"),
                         F.col("requested_items").cast("bigint"),
                         F.col("persons_times_cap").cast("bigint"))


def sales_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold by each method side by side, and the gap to the maximum."""
    # Both rules and the maximum start from the same pairs.
    pairs = materialize(pairs_of_persons(requests(spark, data_dir)))
    compat = materialize(cap_per_person(award_pairs(pairs), CAP).select("seq", "person", "item"))
    fewest_sold = cap_per_person(award_pairs(pairs, "fewest"), CAP).count()
    # Only requests for unsold items can still be met.
    wishes = read_table(spark, data_dir, "wishes").join(compat.select("item"), "item", "left_anti")
    filled = refill_ops.refill(clean_requests(wishes), compat, CAP)
    rounds = filled.agg(F.max("round")).first()[0] or 1
    best = maximize_edges(request_edges(pairs), cap=CAP)
    row = pairs.agg(F.count_distinct("item").alias("requested_items"))
    sold_compat = compat.count()
    return row.select(
        F.col("requested_items").cast("bigint"),
        F.lit(sold_compat).cast("bigint").alias("sold_compat"),
        F.lit(fewest_sold).cast("bigint").alias("sold_fewest"),
        F.lit(filled.count()).cast("bigint").alias("sold_refill"),
        F.lit(rounds).cast("bigint").alias("refill_rounds"),
        F.lit(best.sold).cast("bigint").alias("sold_max"),
        F.lit(best.sold - sold_compat).cast("bigint").alias("gap"))
