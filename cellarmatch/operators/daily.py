"""Settle an allocation day by day, for sellers who cannot take a sale back.

Each day offers what is still unsold to everybody who has room, on all requests made up
to then. Its sales are committed and never change; requests that lose stay open for later
days. Undated requests are offered last, as one more day.

A run goes on at the first day that was not committed, so it can be stopped at any time
and repeated when new days have come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmatch.operators.cap import DEFAULT_CAP
from cellarmatch.operators.refill import open_requests, refill_round, still_open
from cellarmatch.session import Stages
from cellarmatch.sources.publish import commit, committed

UNDATED = "undated"  # sorts after all dates


def final_sales(requests: DataFrame, path: str) -> DataFrame:
    """``seq, person, item, day`` as committed in ``path`` so far."""
    spark = requests.sparkSession
    parts = committed(spark, path).values()
    if not parts:
        return requests.select("seq", "person", "item", "day").limit(0)
    return spark.read.parquet(*parts)


def settle_days(requests: DataFrame, path: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Settle every day of ``requests`` (seq, person, item, day) that ``path`` has no
    sales of yet, and return all sales. ``day`` is a date, or null if unknown.

    Requests that come in for a day already settled take part from the next one on.
    """
    spark = requests.sparkSession
    with Stages(spark) as stages:
        kept = stages.write(requests.select("seq", "person", "item", "day"))
        days = sorted((r.day.isoformat() if r.day else UNDATED) for r in kept.select("day").distinct().collect())
        done, pool, last = committed(spark, path), None, None
        for day in days:
            if day in done:
                continue
            date = F.lit(None if day == UNDATED else day).cast("date")
            come = kept if day == UNDATED else kept.where(F.col("day") <= date)
            if last:
                come = come.where(F.col("day").isNull() | (F.col("day") > F.lit(last).cast("date")))
            # A closed request never opens again: only what is left of the days before is looked at.
            fresh = open_requests(come, final_sales(kept, path), cap)
            pool = stages.write(fresh.unionByName(pool) if pool else fresh)
            part = commit(spark, path, day, refill_round(pool, cap).withColumn("day", date).write.parquet)
            pool, last = still_open(pool, spark.read.parquet(part), cap), day
    return final_sales(requests, path)
