"""Candidate pairs from lists of nodes that may be alike, without all pairs of a list.

Lists come from hashing, and a frequent value or a large group of copies makes some
of them very long. Everybody is first paired with the list's centre, the member that
meets most others: in a group of edited copies, that is close to the original. Once
these pairs are checked and connected, most lists hang together. Only where one does
not are the members outside its largest connected part paired with the rest. All
pairs that could still connect two components are among them.

Nodes carry ``trait``, small facts from which ``alike`` tells at once that most
unrelated pairs cannot be similar.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarmatch.session import Stages

Alike = Callable[[Column, Column], Column]


def in_company(posts: DataFrame) -> DataFrame:
    """The rows (list, node) whose list has two nodes or more, with its number of ``members``."""
    # Most lists have one node. A window finds the others in the same shuffle that gathers them.
    one = Window.partitionBy("list")
    return (posts.select("list", "node", F.min("node").over(one).alias("low"), F.max("node").over(one).alias("high"),
                         F.count("*").over(one).alias("members")).where("low != high").drop("low", "high"))


def shared_lists(shared: DataFrame, stages: Stages, traits: DataFrame | None = None) -> DataFrame:
    """The rows (list, node) from ``in_company`` with the list's centre, and the ``trait`` of
    both if there are ``traits`` (node, trait)."""
    met = shared.groupBy("node").agg(F.sum("members").alias("met"))
    known = stages.write(shared.select("list", "node").join(met if traits is None else met.join(traits, "node"), "node"))
    centres = known.groupBy("list").agg(F.max_by("node", F.struct("met", "node")).alias("centre"))
    placed = known.drop("met").join(centres, "list")
    if traits is not None:
        placed = placed.join(traits.select(F.col("node").alias("centre"), F.col("trait").alias("centre_trait")), "centre")
    return stages.write(placed)


def _pair(one: str, other: str) -> list[Column]:
    return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]


def close_pairs(posts: DataFrame, alike: Alike | None = None) -> DataFrame:
    """All pairs (a, b) with a common list, for short lists. A pair may come repeatedly."""
    sides = [posts.select("list", F.col("node").alias(x), *([F.col("trait").alias(f"{x}_trait")] if alike else [])) for x in "ab"]
    both = sides[0].join(sides[1], "list").where("a > b")
    return (both.where(alike(F.col("a_trait"), F.col("b_trait"))) if alike else both).select("a", "b")


def first_pairs(posts: DataFrame, alike: Alike | None = None) -> DataFrame:
    """Every member a with the centre b of its list, each pair once."""
    apart = posts.where("node != centre")
    return ((apart.where(alike(F.col("trait"), F.col("centre_trait"))) if alike else apart)
            .select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct())


def open_pairs(posts: DataFrame, parts: DataFrame, alike: Alike) -> DataFrame:
    """Pairs (a, b) in a common list that ``parts`` (node, root) does not connect,
    without those from ``first_pairs``."""
    known = posts.join(parts, "node", "left").select(
        "list", "centre", "node", "trait", F.coalesce("root", "node").alias("part"))
    sizes = known.groupBy("list", "part").agg(F.count("*").alias("n"))
    lists = (sizes.groupBy("list").agg(F.max(F.struct("n", "part")).alias("largest"), F.count("*").alias("parts"))
             .where("parts > 1").select("list", F.col("largest.part").alias("largest")))
    rest = known.join(lists, "list").where("part != largest and node != centre").select(
        "list", F.col("node").alias("one"), F.col("part").alias("one_part"), F.col("trait").alias("one_trait"))
    return (rest.join(known.where("node != centre"), "list")
            .where("part != one_part").where(alike(F.col("one_trait"), F.col("trait")))
            .select(*_pair("one", "node")).distinct())
