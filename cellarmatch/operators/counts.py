"""Per-key counts over a request table ``(seq, person, item)``.

``demand`` of an item and ``list_len`` of a person count request rows,
repeated (person, item) pairs included, before anything is removed. All of
them are aggregations with a map-side partial step, so a hot key is
combined before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def item_demand(requests: DataFrame) -> DataFrame:
    """``item, demand``: request rows per item."""
    return requests.groupBy("item").agg(F.count(F.lit(1)).alias("demand"))


def list_lengths(requests: DataFrame) -> DataFrame:
    """``person, list_len``: request rows per person."""
    return requests.groupBy("person").agg(F.count(F.lit(1)).alias("list_len"))


def pair_summary(requests: DataFrame) -> DataFrame:
    """``item, person, copies, first_seq, last_seq`` per requested pair."""
    return (requests.groupBy("item", "person")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq")))


def pairs_of_persons(requests: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """:func:`pair_summary` with each person's ``list_len`` and ``wishes``, the number of
    different items that they requested.

    Windows count on the rows of a person, so one shuffle serves everything, and none is
    needed for requests that are dealt out by person, as those of the feed are. ``lengths``
    (person, list_len) replaces the count if only some requests are given.
    """
    own, pair = Window.partitionBy("person"), Window.partitionBy("person", "item")
    listed = requests.join(lengths, "person") if lengths else requests.withColumn("list_len", F.count(F.lit(1)).over(own))
    return (listed
            .select("item", "person", "list_len", F.count(F.lit(1)).over(pair).alias("copies"),
                    F.min("seq").over(pair).alias("first_seq"), F.max("seq").over(pair).alias("last_seq"),
                    F.row_number().over(pair.orderBy("seq")).alias("_row"))
            .where(F.col("_row") == 1).drop("_row")
            .withColumn("wishes", F.count(F.lit(1)).over(own)))


def with_list_length(requests: DataFrame) -> DataFrame:
    """Each request with its person's ``list_len``."""
    return requests.join(list_lengths(requests), "person").select(
        *requests.columns, "list_len")


def with_demand(rows: DataFrame, demand: DataFrame) -> DataFrame:
    """Attach each row's item ``demand`` from a demand table."""
    return rows.join(demand, "item").select(*rows.columns, "demand")


def mark_repeats(requests: DataFrame) -> DataFrame:
    """Each request with ``first_seq`` of its pair and ``is_repeat``."""
    firsts = requests.groupBy("item", "person").agg(F.min("seq").alias("first_seq"))
    return (requests.join(firsts, ["item", "person"])
            .select(*requests.columns, "first_seq",
                    (F.col("seq") > F.col("first_seq")).alias("is_repeat")))


def contested_items(requests: DataFrame) -> DataFrame:
    """Items with more than one request row, with their demand."""
    return item_demand(requests).where(F.col("demand") > 1)


def requests_for(requests: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Semi join: the requests whose key appears in ``keys``."""
    return requests.join(keys, on, "left_semi")


def remove_requests(requests: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti join on row identity: the requests not in ``rejected``."""
    return requests.join(rejected.select("seq"), "seq", "left_anti")


def count_by(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per key, largest first, ties by key in binary string order."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(key).asc()))
