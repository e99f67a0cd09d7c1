"""Pass 1, the award: every requested item goes to one of its requesters.

Both rules compare ``list_len``, the number of request rows of a person, and
count ``demand``, the number of request rows of an item, on the whole input
with repeats included. Items are therefore decided independently.

``compat`` (the default) takes an item's rows in ``seq`` order. Let f be the
first row. A row *beats* f when its person's list is strictly shorter than
f's person's list. The winner is the person on the beating row with the
highest ``seq``, or f's person when no row beats f.

``fewest`` gives the item to the person with the shortest list, the earliest
request breaking ties.

In both cases the award row is the winner's earliest request for the item.
``seq`` may be any orderable column (a number, or a struct such as
``(file_name, line_no)``) as long as it is unique.

The plan works on (item, person) pairs and then on (item, list_len) groups.
Every step is an aggregation with a partial, map-side phase, so an item that
holds a large share of all requests is combined before each shuffle. The
only per-item group that is sorted whole holds one row per distinct list
length of the item's requesters, and a list length L needs L requests, so
it has at most about sqrt(2 * rows) entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarmatch.operators.counts import pairs_of_persons

AWARD_COLUMNS = ["seq", "person", "item", "demand"]
RULES = ("compat", "fewest")


def award_items(requests: DataFrame, rule: str = "compat", lengths: DataFrame | None = None) -> DataFrame:
    """One award row per item: ``seq, person, item, demand``.

    To decide some items only, pass all of their requests and, as ``lengths`` (person,
    list_len), how many requests each person made for any item.
    """
    return award_pairs(pairs_of_persons(requests, lengths), rule)


def award_pairs(pairs: DataFrame, rule: str = "compat") -> DataFrame:
    """:func:`award_items` on requests already counted by ``pairs_of_persons``."""
    if rule not in RULES:
        raise ValueError(f"unknown award rule {rule!r}; use one of {RULES}")
    if rule == "fewest":
        best = (pairs.groupBy("item")
                .agg(F.min(F.struct("list_len", "first_seq", "person")).alias("w"),
                     F.sum("copies").alias("demand")))
        return best.select(F.col("w.first_seq").alias("seq"), F.col("w.person").alias("person"),
                           "item", F.col("demand").cast("bigint").alias("demand"))

    # Per (item, list_len): the earliest row, and the latest-ending pair.
    by_length = (pairs.groupBy("item", "list_len")
                 .agg(F.sum("copies").alias("copies"),
                      F.min(F.struct("first_seq", "person")).alias("lo"),
                      F.max(F.struct("last_seq", "first_seq", "person")).alias("hi")))
    per_item = Window.partitionBy("item")
    ranked = (by_length
              .withColumn("first", F.min(F.struct(F.col("lo.first_seq").alias("seq"),
                                                  F.col("list_len"),
                                                  F.col("lo.person").alias("person"))).over(per_item)))
    decided = (ranked.groupBy("item")
               .agg(F.max("first").alias("first"),
                    F.sum("copies").alias("demand"),
                    F.max(F.when(F.col("list_len") < F.col("first.list_len"), F.col("hi")))
                    .alias("beat")))
    return decided.select(
        F.coalesce(F.col("beat.first_seq"), F.col("first.seq")).alias("seq"),
        F.coalesce(F.col("beat.person"), F.col("first.person")).alias("person"),
        "item",
        F.col("demand").cast("bigint").alias("demand"))


def award_fewest(requests: DataFrame) -> DataFrame:
    """Award under the shortest-list rule."""
    return award_items(requests, rule="fewest")
