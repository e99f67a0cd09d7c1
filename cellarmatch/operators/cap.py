"""Pass 2, the cap: each person keeps at most ``cap`` of their awards.

A person's awards are ordered by ``demand`` ascending, then ``seq``
descending: the least-requested item first and, among equal demand, the
later request first. With a literal cap Spark plans a per-person top-k
(``WindowGroupLimit``) on both sides of the shuffle, so at most ``cap`` rows
per person and map task cross the network however many awards one person
holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarmatch.functions.ordering import number_rows

DEFAULT_CAP = 3


def cap_order() -> list[Column]:
    """The order in which a person's awards are kept."""
    return [F.col("demand").asc(), F.col("seq").desc()]


def cap_per_person(awards: DataFrame, cap: int = DEFAULT_CAP,
                   room: str | None = None) -> DataFrame:
    """Keep each person's first ``cap`` awards in cap order.

    ``room`` names an optional per-person column holding a smaller limit
    (used when people already hold items); rows must then satisfy both.
    """
    if cap < 0:
        raise ValueError("cap must be >= 0")
    rank = F.row_number().over(Window.partitionBy("person").orderBy(*cap_order()))
    kept = awards.withColumn("_cap_rank", rank).where(F.col("_cap_rank") <= F.lit(cap))
    if room is not None:
        kept = kept.where(F.col("_cap_rank") <= F.col(room))
    return kept.drop("_cap_rank")


def cap_ranks(awards: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Every award with ``cap_rank`` in its person's cap order and ``kept``.

    Unlike the cap itself, this ranks every award, so a per-person window
    would put all awards of one person in one task. Instead each award gets
    its position in the global order (person, then cap order), computed on
    range partitions that split a large person across tasks, and its rank
    is that position minus the position of the person's first award. The
    per-person minimum is an aggregation with a map-side step.
    """
    order = [F.col("person").asc()] + cap_order()
    numbered = number_rows(awards, order, "_pos")
    firsts = numbered.groupBy("person").agg(F.min("_pos").alias("_first"))
    rank = (F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return (numbered.join(firsts, "person")
            .select(*awards.columns, rank.alias("cap_rank"))
            .withColumn("kept", F.col("cap_rank") <= F.lit(cap)))


def held_counts(awards: DataFrame) -> DataFrame:
    """``person, held``: award rows per person."""
    return awards.groupBy("person").agg(F.count(F.lit(1)).alias("held"))


def over_cap_persons(awards: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """People holding more than ``cap`` awards, with how many they hold."""
    return held_counts(awards).where(F.col("held") > cap)


def over_cap_awards(awards: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The awards of people over the cap, with ``held``."""
    return awards.join(over_cap_persons(awards, cap), "person").select(
        *awards.columns, "held")
