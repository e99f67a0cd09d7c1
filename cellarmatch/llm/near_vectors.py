"""Find vectors that point almost the same way, by lattice hashing.

Each table projects the vectors onto two random 8-dimensional spaces and decodes
both projections to the nearest point of the lattice E8, the densest packing there
is in 8 dimensions, so its cells are as round as can be. A vector is posted in its
own cell and in the neighbouring ones that it nearly fell into. Vectors that meet
in a cell are compared exactly. With the default tables, two vectors meet with a
probability of 0.97 at cosine 0.9 and over 0.998 from 0.93 on.

Vectors within half the linking angle of a common centre are all linked with each
other, so such a *ball* is counted, not paired. Only pairs across balls are listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmatch.llm.components import components
from cellarmatch.llm.lists import first_pairs, in_company, open_pairs, shared_lists
from cellarmatch.llm.words import mix
from cellarmatch.session import Stages
from cellarmatch.sources.tables import read_table

TABLES = 12
CELL = 1.8  # length of a unit vector's projection for which the lattice has spacing sqrt(2)


def lattice_points(x: np.ndarray) -> np.ndarray:
    """For points (n, 8) the nearest point of E8 and three near ones, doubled so
    that all coordinates are whole: shape (n, 4, 8), nearest first.

    E8 is the whole-number points with an even sum, and the same moved by a half.
    In either half, rounding gives a point; if its sum is odd, the coordinate that
    was rounded furthest is rounded the other way.
    """
    found, distances, rows = [], [], np.arange(len(x))
    for move in (0.0, 0.5):
        near = np.rint(x - move)
        off = x - move - near
        furthest = np.argsort(-np.abs(off), axis=1)
        other = np.where(off >= 0, 1.0, -1.0)
        odd = near.sum(axis=1) % 2 == 1
        first, second = furthest[:, 0], furthest[:, 1]
        one, two = near.copy(), near.copy()
        one[rows, first] += np.where(odd, other[rows, first], 0)
        two[rows, second] += other[rows, second]
        two[rows, first] += np.where(odd, 0, other[rows, first])
        for point in (one, two):
            found.append((2 * (point + move)).astype(np.int64))
            distances.append(((x - move - point) ** 2).sum(axis=1))
    order = np.argsort(np.stack(distances, axis=1), axis=1, kind="stable")
    return np.take_along_axis(np.stack(found, axis=1), order[:, :, None], axis=1)


def cells(unit: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Keys of the cells in which each unit vector is posted: own and neighbouring."""
    n, dimension = unit.shape
    random = np.random.default_rng(dimension)
    keys = []
    for table in range(tables):
        spaces = random.normal(size=(2, dimension, 8)) / CELL
        weights = random.integers(1, 2**63, size=8, dtype=np.uint64)
        one, two = ((lattice_points(unit @ s).astype(np.uint64) * weights).sum(axis=2, dtype=np.uint64) for s in spaces)
        for i, j in ((0, 0), (1, 0), (0, 1), (1, 1)):
            keys.append(mix(mix(one[:, i] + np.uint64(table)) + two[:, j]))
    return np.stack(keys, axis=1).view(np.int64).reshape(n, -1)


def _hashed(vectors: DataFrame) -> DataFrame:
    """Cells of usable vectors, which have one length within a batch group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column("size").to_pylist(), dtype=np.int64)
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                x = np.asarray(some.column("vector").flatten(), dtype=np.float64).reshape(-1, size)
                x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
                keys = cells(x / np.linalg.norm(x, axis=1, keepdims=True))
                ends = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column("node"), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                    ["node", "cells"])

    return vectors.select("node", F.size("vector").alias("size"), "vector").mapInArrow(run, "node long, cells array<long>")


def _cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``cosine`` to pairs (a, b), computed in double precision."""
    sides = [vectors.select(F.col("node").alias(x), F.col("vector").alias(f"{x}_vector")) for x in "ab"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (batch.column(f"{x}_vector") for x in "ab")
            starts = np.concatenate([[0], np.cumsum(one.value_lengths())])[:-1]
            x, y = (np.asarray(v.flatten(), dtype=np.float64) for v in (one, other))
            large = [np.repeat(np.maximum.reduceat(np.abs(v), starts), one.value_lengths()) for v in (x, y)]
            x, y = x / large[0], y / large[1]
            dot, one_square, other_square = (np.add.reduceat(v, starts) for v in (x * y, x * x, y * y))
            cosine = dot / np.sqrt(one_square * other_square)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(cosine)], ["a", "b", "cosine"])

    return (pairs.join(sides[0], "a").join(sides[1], "b").where("size(a_vector) = size(b_vector)")
            .mapInArrow(run, "a long, b long, cosine double"))


def near_vectors(table: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Link vectors with at least this cosine.

    Returns a row for every row of ``table``: id, n_links (other rows linked with
    it), component_id (the smallest id reachable by links) and kept (true for that
    id). Vectors that are null, empty, zero or hold null or non-finite components
    are linked with nothing, and so are vectors of different lengths with each other.
    """
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) \
        & F.exists("vector", lambda x: x != 0)
    with Stages(table.sparkSession) as stages:
        rows = stages.write(table.select(F.monotonically_increasing_id().alias("node"), F.col(vec_id).alias("id"),
                                         F.col(vector).alias("vector")))
        vectors = rows.where(usable).select("node", "vector")
        shared = stages.write(in_company(_hashed(vectors).select(F.explode("cells").alias("list"), "node").distinct()))
        posts = shared_lists(shared, stages, vectors.select("node", F.size("vector").alias("trait")))
        stars = stages.write(_cosines(first_pairs(posts, Column.__eq__), vectors).where(F.col("cosine") >= cosine))

        # Half the linking angle; the last digits are left to rounding.
        inner = math.sqrt((1 + cosine) / 2) + 1e-9
        balls = stages.write(stars.where(F.col("cosine") >= inner).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
        in_ball = [rows.select(F.col("node").alias(x)).join(balls.withColumnRenamed("node", x), x, "left")
                   .select(x, F.coalesce("root", x).alias(f"{x}_ball")) for x in "ab"]
        across = stars.join(in_ball[0], "a").join(in_ball[1], "b").where("a_ball != b_ball").select("a", "b")
        met = _cosines(open_pairs(posts, balls, Column.__eq__), vectors).where(F.col("cosine") >= cosine).select("a", "b")
        # Two vectors can meet in several cells, in either order.
        links = stages.write(across.unionAll(met).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

        parts = components(links.unionAll(balls.select(F.col("node").alias("a"), F.col("root").alias("b"))), stages)
        outer = (links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("outer")))
        members = in_ball[0].withColumnsRenamed({"a": "node", "a_ball": "ball"})
        sizes = members.groupBy("ball").agg(F.count("*").alias("members"))
        named = (rows.select("node", "id").join(parts, "node", "left").withColumn("root", F.coalesce("root", "node"))
                 .join(members, "node").join(outer, "node", "left").join(sizes, "ball"))
        smallest = named.groupBy("root").agg(F.min("id").alias("component_id"))
        return stages.result(named.join(smallest, "root").select(
            "id", (F.col("members") - 1 + F.coalesce("outer", F.lit(0))).alias("n_links"), "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among all embeddings at cosine 0.9 and above."""
    return near_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
