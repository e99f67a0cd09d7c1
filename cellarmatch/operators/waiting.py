"""Waiting lists: who is next in line for an item if its buyer steps back.

The line follows the award rule (:mod:`cellarmatch.operators.award`), applied again and
again to those who have not had their turn. As long as the first requester of those
left stays, everybody with a shorter list than theirs goes before them, the latest
request first. Then it is the turn of that first requester themself, and the next one in
arrival order takes their role.

So a requester whose list is at least as long as all lists before theirs closes a
*section* of the line, and anybody else belongs to the section of the earliest requester
with a longer list. That requester is found among one row for each list length of an
item, not by going through the item's requesters one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarmatch.functions.ordering import number_rows
from cellarmatch.operators.cap import DEFAULT_CAP
from cellarmatch.operators.counts import pairs_of_persons


def waiting_lists(requests: DataFrame, allocation: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """``item, position, person, has_room``: every requester of an item but its buyer.

    ``has_room`` tells whether the person could buy one more item now. Those who could
    not keep their place. An item that only its buyer requested has no rows.
    """
    # At most ``cap`` items a person, so what they buy is one short row.
    buys = allocation.groupBy("person").agg(F.collect_list("item").alias("bought"))
    has_room = F.coalesce(F.size("bought") < cap, F.lit(True))
    waiting = (pairs_of_persons(requests).join(buys, "person", "left")
               .where(~F.coalesce(F.array_contains("bought", F.col("item")), F.lit(False)))
               .select("item", "person", "list_len", "first_seq", "last_seq", has_room.alias("has_room")))
    longer = Window.partitionBy("item").orderBy(F.col("list_len").desc()).rowsBetween(Window.unboundedPreceding, -1)
    closers = (waiting.groupBy("item", "list_len").agg(F.min("first_seq").alias("earliest"))
               .select("item", "list_len", F.min("earliest").over(longer).alias("closer")))
    closes = F.coalesce(F.col("first_seq") < F.col("closer"), F.lit(True))
    in_line = (waiting.join(closers, ["item", "list_len"])
               .select("item", "person", "has_room", "last_seq", closes.alias("closes"),
                       F.when(closes, F.col("first_seq")).otherwise(F.col("closer")).alias("section")))
    # One item may have a large share of all requesters: number the whole table, then
    # count from each item's first row.
    order = [F.col("item").asc(), F.col("section").asc(), F.col("closes").asc(), F.col("last_seq").desc()]
    numbered = number_rows(in_line, order, "row")
    starts = numbered.groupBy("item").agg(F.min("row").alias("start"))
    return numbered.join(starts, "item").select(
        "item", (F.col("row") - F.col("start") + 1).alias("position"), "person", "has_room")
