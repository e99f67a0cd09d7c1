"""The tree of common beginnings of conversations, and what sharing them would save.

A node is a sequence of turns with which at least one conversation starts. Trainers
and caches that work a common beginning out once want to know for every node how many
conversations go through it, how many branches end below it, and how much text is
spared in its subtree.

Sums over subtrees of any depth and width come from the Euler-tour technique:

1. Each prefix of a conversation is named by a 128-bit hash, combined along its turns.
   Equal names are one node.
2. Each node gets an arc on entering and an arc on leaving its subtree. The arcs form
   one list that walks around the tree.
3. The list is ranked: while it is long, arcs chosen by coin tosses absorb their
   successors, a quarter of them in each round; the short rest is walked, and the
   absorbed arcs get their places from those that took them in. Ranking also adds up
   what the arcs carry, so each arc knows the sums over all arcs before it.
4. A subtree's total is the difference between its two arcs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarmatch.llm.ordered import digests, in_order, running
from cellarmatch.session import Stages

SHORT = 1 << 15  # arcs that one task walks when the rest is absorbed
CARRIED = ["leaves", "saved"]
END = -1  # follows the last arc
NAME = "struct<high: bigint, low: bigint>"


def _coin(arc: Column, toss: int) -> Column:
    return F.xxhash64(arc, F.lit(toss)).bitwiseAND(F.lit(1)) == 1


def _walk(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places and sums along a whole list of at most ``SHORT`` arcs."""
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return
    arcs = pd.concat(parts, ignore_index=True)
    row_of = {arc: i for i, arc in enumerate(arcs["arc"])}
    after = [row_of.get(arc, -1) for arc in arcs["next"]]
    row = (set(range(len(arcs))) - set(after)).pop()
    order = []
    while row >= 0:
        order.append(row)
        row = after[row]
    arcs = arcs.iloc[order]
    sums = arcs[["place", *CARRIED]]
    arcs[["place", *CARRIED]] = sums.cumsum() - sums
    yield arcs[["arc", "place", *CARRIED]]


def rank_list(arcs: DataFrame, stages: Stages, short: int = SHORT) -> DataFrame:
    """Rank a linked list given as ``arc, next`` and what each arc carries.

    Returns each arc's place from 0 and the sums over the arcs before it. ``next`` is
    ``END`` at the last.
    """
    sums = ["place", *CARRIED]
    left = stages.write(arcs.select("arc", "next", F.lit(1).cast("long").alias("place"), *CARRIED))
    absorbed = []
    while left.count() > short:
        heads, next_heads = _coin(F.col("arc"), len(absorbed)), _coin(F.col("next"), len(absorbed))
        takes = heads & ~next_heads & (F.col("next") >= 0)
        takers = left.where(takes).select(F.struct("arc", *sums).alias("taker"), F.col("next").alias("taken"))
        met = stages.write(left.where(~heads).join(takers, F.col("arc") == F.col("taken"), "left").drop("taken"))
        absorbed.append(met.where("taker is not null").select("arc", "taker"))
        left = stages.write(
            left.where(heads & ~takes)
            .unionByName(met.where("taker is null").drop("taker"))
            .unionByName(met.where("taker is not null").select(
                F.col("taker.arc").alias("arc"), "next", *[(F.col(c) + F.col(f"taker.{c}")).alias(c) for c in sums])))
    schema = "arc long, " + ", ".join(f"{c} long" for c in sums)
    ranked = stages.write(left.coalesce(1).mapInPandas(_walk, schema))
    for level in reversed(absorbed):
        placed = (level.join(ranked.withColumnRenamed("arc", "of"), F.col("taker.arc") == F.col("of"))
                  .select("arc", *[(F.col(c) + F.col(f"taker.{c}")).alias(c) for c in sums]))
        ranked = stages.write(ranked.unionAll(placed))
    return ranked


def _prefixes(turns: DataFrame, stages: Stages) -> DataFrame:
    """A row for each turn of ``turns`` (conv, order, role, text): conv, depth, the
    names of the prefix up to it and of the one before, and the length of its text."""
    said = turns.select("conv", "order", F.xxhash64("role", "text").alias("one"),
                        F.xxhash64(F.lit(1), "text", "role").alias("two"), F.length("text").cast("long").alias("chars"))
    placed = in_order(said, "conv", ["order", "one"], stages)
    deep = stages.write(running(placed, "conv", {"depth": F.lit(1).cast("long")}))
    names = [F.xxhash64("depth", name) for name in ("one", "two")]
    summed = running(deep, "conv", {"high": names[0], "low": names[1]}, xor=True)
    before = [F.col(c).bitwiseXOR(name) for c, name in zip(("high", "low"), names)]
    return summed.select("conv", "depth", "chars", F.struct("high", "low").alias("node"),
                         F.struct(before[0].alias("high"), before[1].alias("low")).alias("parent"))


def _tour(nodes: DataFrame, stages: Stages) -> tuple[DataFrame, DataFrame]:
    """Number the nodes and link their arcs: 2 * number on entering, one more on leaving.

    Returns the nodes with number, parent_number and n_children, and the arcs.
    """
    placed = in_order(nodes, "parent", ["conv_id", "node"], stages).withColumn("number", F.col("at"))
    children = stages.write(running(placed, "parent", {"child": F.lit(1).cast("long")}).drop("at"))
    parents = children.select(F.col("node").alias("parent"), F.col("number").alias("parent_number"),
                              F.col("conv_id").alias("parent_conv_id"))
    families = children.where("depth > 0").groupBy("parent").agg(
        F.count("*").alias("n_children"), F.min_by("number", "child").alias("first_child")).withColumnRenamed("parent", "node")
    known = stages.write(children.join(parents, "parent", "left").join(families, "node", "left"))

    leaf = F.col("n_children").isNull()
    enter = known.select((F.col("number") * 2).alias("arc"),
                         F.when(leaf, F.col("number") * 2 + 1).otherwise(F.col("first_child") * 2).alias("next"),
                         leaf.cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    after = known.where("depth > 0").select(F.col("parent_number").alias("of"), (F.col("child") - 1).alias("elder"),
                                            F.col("number").alias("sibling"))
    leave = (known.join(after, (F.col("parent_number") == F.col("of")) & (F.col("child") == F.col("elder")), "left")
             .select((F.col("number") * 2 + 1).alias("arc"),
                     F.coalesce(F.col("sibling") * 2, F.col("parent_number") * 2 + 1, F.lit(END)).alias("next"),
                     F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))
    return known, enter.unionByName(leave)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text", short: int = SHORT) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``conversations`` may list further ids, of conversations without turns. A conversation's turns go by ``order``,
    null first, and repeated places by a hash of what is said. Null roles and texts
    equal empty ones, and repeated rows are turns of their own. Rows with a null id
    are ignored. Without conversations there are no nodes.

    Returns conv_id (the smallest that starts so), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens of the subtree (characters that all but one
    conversation could share), ends_sha256 (of the ids that end there, ascending and
    comma-joined), and node, the prefix's name.
    """
    said = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv"), F.col(order).alias("order"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    zero = F.lit(0).cast("long")
    ids = said.select("conv")
    if conversations is not None:
        ids = ids.unionAll(conversations.where(F.col(conv_id).isNotNull()).select(conv_id))
    with Stages(turns.sparkSession) as stages:
        empty = ids.distinct().select("conv", zero.alias("depth"), zero.alias("chars"), F.struct(zero, zero).cast(NAME).alias("node"),
                                      F.lit(None).cast(NAME).alias("parent"))
        prefixes = stages.write(_prefixes(said, stages).unionByName(empty))
        nodes = prefixes.groupBy("node").agg(
            F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
            F.first("chars").alias("chars"), F.first("parent").alias("parent"))
        known, arcs = _tour(nodes, stages)
        ranked = rank_list(arcs, stages, short)
        leaving = F.col("arc").bitwiseAND(F.lit(1)) == 1
        below = ranked.groupBy(F.shiftright("arc", 1).alias("number")).agg(
            *[F.sum(F.when(leaving, F.col(c)).otherwise(-F.col(c))).alias(c) for c in CARRIED])
        last = prefixes.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
        ends = digests(last.withColumn("id", F.col("conv").cast("string")), "node", ["conv"], ["id"], ",")
        nobody = F.sha2(F.lit("").cast("binary"), 256)
        return stages.result(
            known.join(below, "number").join(ends, "node", "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                F.coalesce("id_sha256", nobody).alias("ends_sha256"), "node"))

