"""Check an allocation against the rules before it is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarmatch.operators.cap import DEFAULT_CAP

CHECKS = ("sold_twice", "over_cap", "unrequested", "total")


def validate_allocation(allocation: DataFrame, requests: DataFrame, cap: int = DEFAULT_CAP,
                        claimed_total: Column | DataFrame | None = None) -> DataFrame:
    """``check, violations``: one row for each rule, present even at 0.

    ``sold_twice`` counts items on more than one row, ``over_cap`` persons
    on more than ``cap`` rows, ``unrequested`` rows whose pair is not
    requested, and ``total`` is 1 when the claimed total (a one-row,
    one-column DataFrame) differs from the number of rows.
    """
    def one(name: str, df: DataFrame, value: Column) -> DataFrame:
        return df.agg(value.cast("bigint").alias("violations")).select(
            F.lit(name).alias("check"), "violations")

    per_item = allocation.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    per_person = allocation.groupBy("person").agg(F.count(F.lit(1)).alias("n"))
    pairs = requests.select("person", "item").distinct()
    unrequested = allocation.join(pairs, ["person", "item"], "left_anti")
    parts = [
        one("sold_twice", per_item, F.count_if(F.col("n") > 1)),
        one("over_cap", per_person, F.count_if(F.col("n") > cap)),
        one("unrequested", unrequested, F.count(F.lit(1))),
    ]
    rows = allocation.agg(F.count(F.lit(1)).alias("rows"))
    if claimed_total is None:
        parts.append(rows.select(F.lit("total").alias("check"),
                                 F.lit(0).cast("bigint").alias("violations")))
    else:
        claimed = claimed_total.toDF("claimed")
        both = rows.unionByName(claimed, allowMissingColumns=True).agg(
            F.max("rows").alias("rows"), F.max("claimed").alias("claimed"))
        parts.append(both.select(
            F.lit("total").alias("check"),
            F.when(F.col("claimed").isNotNull() & (F.col("claimed") == F.col("rows")), 0)
            .otherwise(1).cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
