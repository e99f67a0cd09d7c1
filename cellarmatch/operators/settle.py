"""Sell what can be sold without a search when the most sales are wanted.

Two rules never lower the largest number of sales that is still possible:

* a person whose open wishes all fit their room can have any of them, so each item that
  such a person wants is sold to one of them;
* an item that only one person still wants is sold to them, if they have room.

Each round applies both to all open requests at once, and its sales and the people that
are full then close further requests. On most lists this settles everything in a few
rounds, each over fewer requests than the one before.

The rules also give the proof. Where the second rule fills up a person who still wants
more, that person is *closed*. Each request is for a sold item whose buyer is not closed,
or by a closed person, and these items and people together allow no more than the sales
made. See :mod:`cellarmatch.operators.matching` for what is left over.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cellarmatch.session import Stages


@dataclass
class Settled:
    sales: DataFrame     # seq, person, item, closes
    open: DataFrame      # seq, person, item, room: requests that neither rule settles
    n_open: int


def settle(edges: DataFrame, cap: int, stages: Stages) -> Settled:
    """Apply both rules to ``edges`` (person, item, seq, wishes; each pair once) until neither
    sells anything. ``closes`` marks the last sale to a person who is then closed.

    ``wishes``, the number of a person's open requests, is counted anew while what a round
    leaves is written, as a person's rows are together then.
    """
    def write(df: DataFrame) -> tuple[DataFrame, int]:
        rows = Observation()
        written = stages.write(df.observe(rows, F.count("*").alias("n")))
        return written, rows.get["n"]

    left = edges.select("seq", "person", "item", F.lit(cap).alias("room"), "wishes")
    n_left = edges.count()
    nothing = left.limit(0).select("seq", "person", "item", F.lit(False).alias("closes"))
    rounds = []
    while n_left:
        fits = F.col("wishes") <= F.col("room")
        # A hash spreads the items over those who could have them.
        takers = left.groupBy("item").agg(
            F.count("*").alias("wanted"),
            F.min(F.struct((~fits).alias("tight"), F.xxhash64("person", "item"), "person", "seq", "room")).alias("to"))
        rank = F.row_number().over(Window.partitionBy("person").orderBy("seq"))
        # Someone whose wishes fit is never ranked past their room.
        sales = (takers.where("not to.tight or wanted = 1").select("item", "to.*").withColumn("rank", rank)
                 .where(F.col("rank") <= F.lit(cap)).where("rank <= room"))
        sold, n_sold = write(sales.select(
            "seq", "person", "item", (F.col("tight") & (F.col("rank") == F.col("room"))).alias("closes")))
        if not n_sold:
            break
        rounds.append(sold)
        bought = sold.groupBy("person").agg(F.count("*").alias("bought"))
        # Whoever's wishes fit wants nothing more: all these items are sold now.
        left, n_left = write(
            left.where(~fits).join(sold.select("item"), "item", "left_anti").join(bought, "person", "left")
            .withColumn("room", (F.col("room") - F.coalesce("bought", F.lit(0))).cast("int")).drop("bought").where("room > 0")
            .withColumn("wishes", F.count("*").over(Window.partitionBy("person"))))
    return Settled(reduce(DataFrame.unionByName, rounds) if rounds else nothing, left.drop("wishes"), n_left)
