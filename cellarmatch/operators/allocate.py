"""The two-pass allocation: award every item, then cap every person.

There is no second round: an item cut by the cap stays unsold even when
another requester has room (see :mod:`cellarmatch.operators.refill` for the
rounds that re-offer it, and :mod:`cellarmatch.operators.matching` for the
proven maximum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmatch.operators.award import award_items
from cellarmatch.operators.cap import DEFAULT_CAP, cap_per_person
from cellarmatch.operators.counts import pair_summary


def allocate(requests: DataFrame, cap: int = DEFAULT_CAP, rule: str = "compat") -> DataFrame:
    """``seq, person, item``: one row per sold item."""
    return cap_per_person(award_items(requests, rule), cap).select("seq", "person", "item")


def rejected_requests(requests: DataFrame, awards: DataFrame, allocation: DataFrame) -> DataFrame:
    """Every request not in the allocation, with why it was discarded.

    ``repeat`` when the row is not its pair's earliest, else ``lost_item``
    when its person did not win the item, else ``over_cap``.
    """
    firsts = pair_summary(requests).select("item", "person", "first_seq")
    winners = awards.select("item", F.col("person").alias("winner"))
    reason = (F.when(F.col("seq") > F.col("first_seq"), F.lit("repeat"))
              .when(F.col("person") != F.col("winner"), F.lit("lost_item"))
              .otherwise(F.lit("over_cap")))
    return (requests.join(allocation.select("seq"), "seq", "left_anti")
            .join(firsts, ["item", "person"])
            .join(winners, "item")
            .select("seq", "person", "item", reason.alias("reason")))
