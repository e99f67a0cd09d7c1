"""The largest allocation: bipartite matching with person capacity.

Items have capacity 1 and persons capacity ``cap``; an edge is a requested
(person, item) pair, repeats counted once. First, all requests that need no
search are settled (:mod:`cellarmatch.operators.settle`). On what is left,
or from a valid allocation that the caller gives, the search grows
alternating trees breadth-first, one DataFrame join per level:

* every unsold item is the root of its own tree;
* a requester of a frontier item who is not yet in any tree joins the tree
  of one of those items, so trees never share a vertex. A hash of person and
  item picks it, which spreads a crowd that requests many of the items evenly
  over their trees, so that one search can sell them all;
* a newly reached person with room ends their tree: one such person per
  tree is chosen, and the tree stops growing;
* the items held by newly reached full persons form the next frontier.

When the search stops, every ended tree holds one augmenting path; the
paths are vertex-disjoint, so all are flipped at once by walking parents
back, one join per level. A search that ends no tree proves the allocation
maximal: the persons reached and the items not reached cover every edge,
and ``cap * persons + items`` equals the allocation's size (Konig's
theorem for b-matchings). That equality is checked, never assumed.

Each level and each phase is written to the checkpoint folder, so lineage
stays short and a lost executor only costs the current level. These tables
are removed at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cellarmatch.operators.cap import DEFAULT_CAP, held_counts
from cellarmatch.operators.counts import pairs_of_persons
from cellarmatch.operators.settle import settle
from cellarmatch.session import Stages

MOST_PARTS = 8  # written lists of visited persons before they are written as one


class NotProvenMaximal(RuntimeError):
    """Raised when the cover does not prove the result maximal."""


@dataclass
class MaximumResult:
    allocation: DataFrame      # seq, person, item
    cover: DataFrame           # kind, id, weight
    sold: int
    searches: int


def request_edges(pairs: DataFrame) -> DataFrame:
    """``person, item, seq, wishes`` from ``pairs_of_persons``: each requested pair once,
    with its lowest seq and how many items its person requested."""
    return pairs.select("person", "item", F.col("first_seq").alias("seq"), "wishes")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _search(edges: DataFrame, matched: DataFrame, stages: Stages):
    """Grow alternating trees from every unsold item. ``room`` of an edge is the
    number of items that its person may hold.

    Returns (visited persons, visited items, ends) where visited persons are
    ``person, parent_item, root``, visited items ``item, parent_person, root``
    and ends ``root, person`` for each tree that reached a person with room.
    Only each level's newly reached persons are written; the items they
    hold (the next frontier) are derived from written tables, so every
    level's plan reads files and never recomputes an earlier level.
    """
    held = stages.write(held_counts(matched))
    holders = matched.select("item", "person")
    free = (edges.select("item").distinct()
            .join(matched.select("item"), "item", "left_anti"))
    frontier = stages.write(free.select("item", F.lit(None).cast(edges.schema["person"].dataType).alias("parent_person"),
                                       F.col("item").alias("root")))
    item_levels = [frontier]
    person_levels: list[DataFrame] = []
    visited: list[DataFrame] = []
    end_levels: list[DataFrame] = []
    while True:
        reached = frontier.select("item", "root").join(edges.select("person", "item", "room"), "item")
        if visited:
            reached = reached.join(_union(visited), "person", "left_anti")
        level = (reached.groupBy("person")
                 .agg(F.min(F.struct(F.xxhash64("person", "item"), "item", "root")).alias("p"), F.first("room").alias("room"))
                 .select("person", F.col("p.item").alias("parent_item"),
                         F.col("p.root").alias("root"), "room")
                 .join(held, "person", "left")
                 .withColumn("has_room", F.coalesce("held", F.lit(0)) < F.col("room"))
                 .drop("held", "room"))
        # The level's counts are gathered while it is written, not by a second job.
        seen = Observation()
        new_persons = stages.write(level.observe(
            seen, F.count(F.lit(1)).alias("reached"), F.count_if("has_room").alias("with_room")))
        reached_count, with_room = seen.get["reached"], seen.get["with_room"]
        if reached_count == 0:
            break
        person_levels.append(new_persons.drop("has_room"))
        visited.append(new_persons.select("person"))
        if len(visited) > MOST_PARTS:
            visited = [stages.write(_union(visited))]
        level_ends = (new_persons.where("has_room")
                      .groupBy("root").agg(F.min("person").alias("person")))
        if with_room:
            end_levels.append(level_ends)
            growing = new_persons.where(~F.col("has_room")).join(
                level_ends.select("root"), "root", "left_anti")
        else:
            growing = new_persons
        frontier = (growing.join(holders, "person")
                    .select("item", F.col("person").alias("parent_person"), "root"))
        item_levels.append(frontier)
    persons = _union(person_levels) if person_levels else None
    ends = stages.write(_union(end_levels)) if end_levels else None
    # Path walks and the cover look items up many times: write them once.
    return persons, stages.write(_union(item_levels)), ends


def _flip(edges: DataFrame, matched: DataFrame, persons: DataFrame, items: DataFrame,
          ends: DataFrame, stages: Stages) -> DataFrame:
    """Flip every augmenting path ending at ``ends``."""
    step = ends.select("person")
    hops: list[DataFrame] = []
    while True:
        hop = stages.write(step.join(persons.select("person", "parent_item"), "person"))
        hops.append(hop)
        step = (hop.join(items.select(F.col("item").alias("parent_item"), "parent_person"),
                         "parent_item")
                .where(F.col("parent_person").isNotNull())
                .select(F.col("parent_person").alias("person")))
        if step.isEmpty():
            break
    moved = _union(hops).select("person", F.col("parent_item").alias("item"))
    kept = matched.join(moved.select("item"), "item", "left_anti")
    added = moved.join(edges, ["person", "item"]).select("seq", "person", "item")
    return kept.select("seq", "person", "item").unionByName(added)


def cover_of(edges: DataFrame, persons: DataFrame | None, items: DataFrame, cap: int) -> DataFrame:
    """``kind, id, weight``: persons reached (weight cap) and items not reached (1)."""
    unreached = (edges.select("item").distinct().join(items.select("item"), "item", "left_anti")
                 .select(F.lit("item").alias("kind"), F.col("item").alias("id"),
                         F.lit(1).cast("bigint").alias("weight")))
    if persons is None:
        return unreached
    reached = persons.select(F.lit("person").alias("kind"), F.col("person").cast("string").alias("id"),
                             F.lit(cap).cast("bigint").alias("weight"))
    return reached.unionByName(unreached)


def maximize(requests: DataFrame, start: DataFrame | None = None, cap: int = DEFAULT_CAP) -> MaximumResult:
    """The largest allocation of ``requests``, grown from ``start`` if there is one.

    Every level reaches a new person and every search but the last sells
    another item, so both loops end.
    """
    with Stages(requests.sparkSession) as stages:
        return maximize_edges(stages.write(request_edges(pairs_of_persons(requests))), start, cap)


def maximize_edges(edges: DataFrame, start: DataFrame | None = None, cap: int = DEFAULT_CAP) -> MaximumResult:
    """:func:`maximize` on a written table of ``request_edges``."""
    with Stages(edges.sparkSession) as stages:
        return _maximum(edges, start, cap, stages, stages.result)


def _maximum(edges: DataFrame, start: DataFrame | None, cap: int, stages: Stages,
             keep: Callable[[DataFrame], DataFrame]) -> MaximumResult:
    """:func:`maximize_edges` with the caller's stage tables. ``keep`` writes the result."""
    if start is not None:
        matched = stages.write(start.select("seq", "person", "item"))
        matched, cover, searches = _search_all(edges.withColumn("room", F.lit(cap)), matched, cap, stages)
    else:
        settled = settle(edges, cap, stages)
        sold = settled.sales.select("seq", "person", "item")
        matched, cover, searches = sold.limit(0), None, 0
        if settled.n_open:
            matched, cover, searches = _search_all(settled.open, stages.write(matched), cap, stages)
        matched, cover = sold.unionByName(matched), _whole_cover(settled.sales, cover, cap)
    matched, cover = keep(matched), keep(cover)
    total = matched.count()
    weight = cover.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    if weight != total:
        raise NotProvenMaximal(
            f"cover weighs {weight} but {total} are sold; the allocation is not proven maximal")
    return MaximumResult(matched, cover, total, searches)


def _search_all(edges: DataFrame, matched: DataFrame, cap: int, stages: Stages) -> tuple[DataFrame, DataFrame, int]:
    """Search and flip until nothing more is found: the allocation, its cover, and the
    number of searches."""
    for search in count(1):
        persons, items, ends = _search(edges, matched, stages)
        if ends is None or ends.isEmpty():
            return matched, stages.write(cover_of(edges, persons, items, cap)), search
        matched = stages.write(_flip(edges, matched, persons, items, ends, stages))


def _whole_cover(sales: DataFrame, searched: DataFrame | None, cap: int) -> DataFrame:
    """The cover after settling: closed persons, the cover ``searched`` of what was left,
    and the items sold while settling to anyone who is in neither."""
    cover = sales.where("closes").select(F.lit("person").alias("kind"), F.col("person").cast("string").alias("id"),
                                         F.lit(cap).cast("bigint").alias("weight"))
    if searched is not None:
        cover = cover.unionByName(searched)
    people = cover.where("kind = 'person'").select(F.col("id").try_cast(sales.schema["person"].dataType).alias("person"))
    items = sales.join(people, "person", "left_anti")
    return cover.unionByName(items.select(F.lit("item").alias("kind"), F.col("item").alias("id"), F.lit(1).cast("bigint").alias("weight")))


def _give_back(allocation: DataFrame, before: DataFrame, stages: Stages) -> DataFrame:
    """``allocation``, changed so that everybody has at least as many items as ``before``.

    Whoever has fewer takes items that they had before from those who have them now, who
    may then do the same. What each person takes for which loss is laid down first, so that
    every item has one successor at most. Then only the items that go back are followed.
    """
    changed = (before.select("item", "seq", F.col("person").alias("had_by"))
               .join(allocation.select("item", F.col("person").alias("got_by")), "item", "full")
               .where(~F.col("had_by").eqNullSafe(F.col("got_by"))))
    had, new = F.col("side") == 0, F.col("had_by").isNull()
    people = (changed.select("item", "seq", "had_by", F.posexplode(F.array("had_by", "got_by")).alias("side", "person"))
              .where("person is not null").groupBy("person").agg(
                  F.collect_list(F.when(had, F.struct("seq", "item"))).alias("had"),
                  F.collect_list(F.when(~had & ~new, F.col("item"))).alias("got"),
                  F.count_if(~had & new).cast("int").alias("new")))
    # Nobody takes new items away, so each makes up for one that its buyer had before.
    owed = F.greatest(F.size("had") - F.col("new"), F.lit(0))
    people = stages.write(people.withColumn("had", F.slice("had", F.lit(1), owed)).withColumn(
        "short", F.greatest(F.size("had") - F.size("got"), F.lit(0))))
    after_loss = F.arrays_zip("got", F.slice("had", F.col("short") + 1, F.size("had") - F.col("short")).alias("next"))
    successors = stages.write(people.select("person", F.explode(after_loss).alias("s")).where("s.next is not null")
                              .select(F.col("s.got").alias("lost"), "s.next.seq", "person", "s.next.item"))
    step = people.where("short > 0").select("person", F.explode(F.slice("had", F.lit(1), F.col("short"))).alias("s")).select(
        "s.seq", "person", "s.item")
    taken = []
    while True:
        step = stages.write(step)
        if step.isEmpty():
            break
        taken.append(step)
        step = successors.join(step.select(F.col("item").alias("lost")), "lost").drop("lost")
    if not taken:
        return allocation
    back = _union(taken)
    kept = allocation.join(back.select("item"), "item", "left_anti").select("seq", "person", "item")
    return stages.write(kept.unionByName(back))


def _numbered_people(edges: DataFrame) -> DataFrame:
    """``edges`` with a number for each person and the ``place`` of each pair among theirs.

    The rows of a person are together in ``edges``, so this needs no shuffle.
    """
    number = F.min("row").over(Window.partitionBy("person"))
    return (edges.withColumn("row", F.monotonically_increasing_id()).withColumn("number", number)
            .withColumn("place", F.col("row") - F.col("number")).drop("row"))


def maximize_evenly(requests: DataFrame, cap: int = DEFAULT_CAP, with_seq: bool = True) -> DataFrame:
    """``seq, person, item``: a largest allocation that leaves as few people as possible
    with nothing, among those as few as possible with one item, and so on.

    A largest allocation is found for each limit per person from 1 to ``cap``, and nobody
    gets less under a higher limit than under the one before. The largest numbers of sales
    under these limits also bound how many people can have an item, how many two, and so
    on. That the result reaches these bounds is checked, never assumed.

    Every limit looks at all requests, so people go by numbers until the end. Without
    ``with_seq`` the result is ``person, item``, and only names have to be looked up then.
    """
    with Stages(requests.sparkSession) as stages:
        # Dealt out by person, requests need no other shuffle to find the pairs and number the people.
        listed = stages.write(_numbered_people(request_edges(pairs_of_persons(requests.repartition("person")))))
        edges = listed.select(F.col("number").alias("person"), "item", F.col("place").alias("seq"), "wishes")
        best, sold = None, [0]
        for limit in range(1, cap + 1):
            found = _maximum(edges, None, limit, stages, stages.write)
            best = _give_back(found.allocation, best, stages) if best else found.allocation
            sold.append(found.sold)
        at_least = [F.count_if(F.col("held") >= k).alias(f"at_least_{k}") for k in range(1, cap + 1)]
        held = list(held_counts(best).agg(*at_least).first())
        if held != [after - before for before, after in zip(sold, sold[1:])]:
            raise NotProvenMaximal(f"{held} people hold 1, 2, ... items or more, but {sold[1:]} can be sold under these limits")
        chosen = best.select(F.col("person").alias("number"), F.col("seq").alias("place"), "item")
        if with_seq:
            return stages.result(chosen.drop("item").join(listed, ["number", "place"]).select("seq", "person", "item"))
        names = listed.where("place = 0").select("number", "person")
        return stages.result(chosen.join(names, "number").select("person", "item"))
