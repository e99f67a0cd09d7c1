"""Refill: re-offer items left unsold to requesters who still have room.

The two-pass allocation never offers an item again once the cap cut it.
Each refill round takes the requests whose item is unsold and whose person
holds fewer than ``cap`` items, recomputes list lengths and demand on those
rows alone, awards every such item by the same rule, and lets each person
keep at most ``cap - held`` of the new awards in cap order. A round with
open requests always sells at least one item (every award's winner has
room), so the rounds end.

The open requests of a round are a subset of the previous round's, so each
round works on the shrinking set left by the last one; each round is
written to the checkpoint folder so the plan and the lineage stay one round
deep.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarmatch.operators.allocate import allocate
from cellarmatch.operators.award import award_items
from cellarmatch.operators.cap import DEFAULT_CAP, cap_per_person, held_counts
from cellarmatch.session import materialize

MOST_PARTS = 16  # written pieces of a result before they are written as one


def open_requests(requests: DataFrame, allocation: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Requests whose item is unsold and whose person has room, with ``held``."""
    held = held_counts(allocation)
    return (requests.join(allocation.select("item"), "item", "left_anti")
            .join(held, "person", "left")
            .withColumn("held", F.coalesce("held", F.lit(0)))
            .where(F.col("held") < cap)
            .select("seq", "person", "item", "held"))


def still_open(open_rows: DataFrame, added: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """What is left of ``open_rows`` after the sales ``added``, the only ones that can
    close any of them."""
    gained = held_counts(added).withColumnRenamed("held", "gained")
    return (open_rows.join(added.select("item"), "item", "left_anti").join(gained, "person", "left")
            .withColumn("held", F.col("held") + F.coalesce("gained", F.lit(0))).drop("gained")
            .where(F.col("held") < cap))


def refill_round(open_rows: DataFrame, cap: int = DEFAULT_CAP, rule: str = "compat") -> DataFrame:
    """The sales one round adds: award on the open rows, then cap at room."""
    awards = award_items(open_rows.select("seq", "person", "item"), rule)
    room = open_rows.select("person", (F.lit(cap) - F.col("held")).alias("room")).distinct()
    return cap_per_person(awards.join(room, "person"), cap, room="room").select(
        "seq", "person", "item")


def refill(requests: DataFrame, allocation: DataFrame | None = None, cap: int = DEFAULT_CAP,
           rule: str = "compat") -> DataFrame:
    """``seq, person, item, round``: the allocation after all refill rounds.

    ``allocation`` is round 1; it defaults to the two-pass allocation. Each
    round sells at least one item of the pool, which ends the loop.
    """
    if allocation is None:
        allocation = allocate(requests, cap, rule)
    sold = [materialize(allocation.select("seq", "person", "item").withColumn(
        "round", F.lit(1).cast("bigint")))]
    pool = materialize(open_requests(requests.select("seq", "person", "item"), sold[0], cap))
    for round_no in count(2):
        added = materialize(refill_round(pool, cap, rule).withColumn(
            "round", F.lit(round_no).cast("bigint")))
        if added.isEmpty():
            return reduce(DataFrame.unionByName, sold)
        sold.append(added)
        if len(sold) > MOST_PARTS:
            sold = [materialize(reduce(DataFrame.unionByName, sold))]
        pool = materialize(still_open(pool, added, cap))


def refill_summary(refilled: DataFrame) -> DataFrame:
    """``round, added, sold``: rows added by each round and the running total."""
    per_round = refilled.groupBy("round").agg(F.count(F.lit(1)).alias("added"))
    last = per_round.agg(F.coalesce(F.max("round"), F.lit(1)).alias("last"))
    rounds = last.select(F.explode(F.sequence(F.lit(1).cast("bigint"),
                                              F.col("last").cast("bigint"))).alias("round"))
    running = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    # One row per round: a handful of rows, so one ordered window is cheap.
    return (rounds.join(per_round, "round", "left")
            .select("round", F.coalesce("added", F.lit(0)).cast("bigint").alias("added"))
            .withColumn("sold", F.sum("added").over(running).cast("bigint")))
