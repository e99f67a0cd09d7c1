"""Link the similar texts in large groups without comparing all pairs.

Texts are sets of shingles. A frequent passage or many edited copies of one text bring
thousands together, and all their pairs would be far too many. Most members are close to
what is typical of their group, and those that are not can only be similar to each other
if they differ from it in the same way. So members are looked up by these differences.

Texts are given as node, ``shingles`` and ``inner``, two arrays of hashes. One of the first
counts as much as ``LETTERS`` of the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarmatch.llm.components import components
from cellarmatch.session import Stages

LETTERS = 5
SHORT_LIST = 16  # members of a list that are compared with each other directly


def weight(hashes: Column, inner: Column) -> Column:
    """What a set of shingles counts."""
    return F.size(hashes) * LETTERS + F.size(inner)


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) with ``percent`` % or more of their shingles in common."""
    sides = [texts.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_shingles"), F.col("inner").alias(f"{x}_inner"))
             for x in "ab"]
    shared = weight(F.array_intersect("a_shingles", "b_shingles"), F.array_intersect("a_inner", "b_inner"))
    total = weight(F.col("a_shingles"), F.col("a_inner")) + weight(F.col("b_shingles"), F.col("b_inner"))
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .where(shared * 100 >= (total - shared) * percent)
            .select("a", "b"))


def _typical(members: DataFrame) -> DataFrame:
    """For each group the shingles that half of its members or more have: usual_shingles
    and usual_inner. In a group of edited copies, this is what was copied."""
    sizes = members.groupBy("group").agg(F.count("*").alias("members"))
    runs = F.concat(F.transform("shingles", lambda x: F.struct(F.lit(False).alias("within"), x.alias("x"))),
                    F.transform("inner", lambda x: F.struct(F.lit(True).alias("within"), x.alias("x"))))
    usual = (members.select("group", F.explode(runs).alias("run")).groupBy("group", "run").agg(F.count("*").alias("n"))
             .join(sizes, "group").where("2 * n >= members"))
    return usual.groupBy("group").agg(F.collect_list(F.when(~F.col("run.within"), F.col("run.x"))).alias("usual_shingles"),
                                      F.collect_list(F.when(F.col("run.within"), F.col("run.x"))).alias("usual_inner"))


def open_members(posts: DataFrame, parts: DataFrame) -> DataFrame:
    """Members (group, node) of the lists that ``parts`` (node, root) does not connect, with
    all lists of one centre as one group."""
    known = posts.join(parts, "node", "left").select("list", "centre", "node", F.coalesce("root", "node").alias("part"))
    broken = known.groupBy("list").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    return known.join(broken, "list", "left_semi").select(F.col("centre").alias("group"), "node").distinct()


def _differences(opened: DataFrame, texts: DataFrame, stages: Stages) -> DataFrame:
    """For the members (group, node) their size (the weight of all shingles), differences (the
    shingles that set them apart from what is typical of the group) and apart, their weight."""
    members = stages.write(opened.join(texts, "node"))
    nothing = F.array().cast("array<bigint>")
    both = members.join(_typical(members), "group", "left").withColumns(
        {c: F.coalesce(c, nothing) for c in ("usual_shingles", "usual_inner")})

    def only_in(one: str, two: str, kind: int, counts: int) -> Column:
        return F.transform(F.array_except(one, two), lambda x: F.struct(
            x.alias("shingle"), F.lit(kind).alias("kind"), F.lit(counts).alias("counts")))

    apart = F.aggregate("differences", F.lit(0), lambda total, d: total + d["counts"])
    return stages.write(both.select(
        "group", "node", weight(F.col("shingles"), F.col("inner")).alias("size"),
        F.concat(only_in("shingles", "usual_shingles", 0, LETTERS), only_in("usual_shingles", "shingles", 1, LETTERS),
                 only_in("inner", "usual_inner", 2, 1), only_in("usual_inner", "inner", 3, 1)).alias("differences")).withColumn("apart", apart))


def connect_crowds(opened: DataFrame, links: DataFrame, texts: DataFrame, percent: int, stages: Stages) -> DataFrame:
    """Links that, with ``links``, connect all similar members of each group in ``opened``
    (group, node).

    If two similar texts have no difference from the typical text in common, the weights
    of their differences add up to what separates them. Then both are similar also to the
    text with the fewest differences, for its size, so all are compared with that one.

    Other similar texts share a difference. They differ from each other by a limited share of
    the smaller one, a quarter for 80 %. In any common order, what stands before the first shared difference
    in both lists is part of that, and so is what one list has more than the other from
    there on. So only first differences are looked up, the rarest first.
    """
    members = _differences(opened, texts, stages)
    # Texts of sizes x and y are similar if they differ by (x + y) * (100 - percent) / (100 + percent) or less.
    rest = F.col("apart") - F.col("size") * ((100 - percent) / (100 + percent))
    nearest = stages.write(members.groupBy("group").agg(F.min(F.struct(rest, "node")).alias("m")).select("group", F.col("m.node").alias("one")))
    pair = F.greatest("one", "node").alias("a"), F.least("one", "node").alias("b")
    near = stages.write(similar_pairs(members.join(nearest, "group").where("one != node").select(*pair).distinct(), texts, percent))

    parts = components(links.unionAll(near), stages)
    root = F.coalesce("root", "node")
    inside = nearest.withColumnRenamed("one", "node").join(parts, "node", "left").select("group", root.alias("inside"))
    placed = members.join(parts, "node", "left").withColumn("part", root).join(inside, "group").withColumn("outside", F.col("part") != F.col("inside"))
    placed = placed.join(placed.where("outside").select("group").distinct(), "group", "left_semi")

    key = ["group", "shingle", "kind"]
    gaps = stages.write(placed.select("group", "node", "part", "outside", "size", "apart", F.explode("differences").alias("d"))
                        .select("*", "d.*").drop("d"))
    common = gaps.groupBy(*key).agg(F.count("*").alias("n"))
    before = F.sum("counts").over(Window.partitionBy("group", "node").orderBy("n", "shingle", "kind")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    posted = stages.write(gaps.join(common, key).withColumn("before", F.coalesce(before, F.lit(0)))
                          .where(f"n > 1 and before * {percent} <= size * {100 - percent}")
                          .select(*key, "node", "part", "outside", "size", "before", (F.col("apart") - F.col("before")).alias("after")))
    outsiders = posted.where("outside").select(*key, F.col("node").alias("one"), *[
        F.col(c).alias(f"one_{c}") for c in ("part", "size", "before", "after")])
    sharing = outsiders.join(posted, key).where("part != one_part").where(
        f"(before + one_before + abs(after - one_after)) * {percent} <= least(size, one_size) * {100 - percent}")
    return near.unionAll(similar_pairs(sharing.select(*pair).distinct(), texts, percent))
