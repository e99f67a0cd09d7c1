"""Connected components of a graph given as a table of links.

Union-find without shared memory: in every round each node is hung under the
smallest node it can see, first over its larger neighbours, then over its smaller
ones, until all trees are stars. The number of rounds grows with the logarithm of
the longest chain. No round holds more rows than there are links, and a node with
very many links costs an aggregation and a join on its key, both of which Spark
can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmatch.session import Stages


def components(links: DataFrame, stages: Stages) -> DataFrame:
    """``links`` has columns a and b; returns node and root, the smallest node of
    its component, for every node but the roots themselves.

    Nulls and loops are ignored; repeated links and either direction are fine.
    """
    edges = stages.write(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        # Larger neighbours move to the smallest node around.
        around = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = around.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        hung = (edges.select(F.col("root").alias("node"), F.col("node").alias("larger"))
                .join(lowest, "node").select(F.col("larger").alias("node"), F.col("low").alias("root")).distinct())
        # Then smaller neighbours move to the smallest of them.
        lowest = hung.groupBy("node").agg(F.min("root").alias("low"))
        moved = (hung.join(lowest, "node").where("root != low")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        edges = stages.write(lowest.withColumnRenamed("low", "root").unionAll(moved).distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges
        before = state
