"""The request feed: turn delivered rows into the request table.

The feed delivers each request at least once; copies share their ``seq`` and
are identical. A request needs both a person and an item; rows missing
either are set apart. Ids are kept exactly as sent: no trimming, case
folding or Unicode normalization, and the empty string is a valid id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST_COLUMNS = ["seq", "person", "item"]


def clean_requests(wishes: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with non-null person and item.

    Copies of a seq are identical. The rows are dealt out and sorted by person, which
    brings copies together and lets list lengths and requested pairs be counted where
    the rows are, without another shuffle.
    """
    copies = Window.partitionBy("person", "item", "seq").orderBy("seq")
    return (wishes
            .where(F.col("person").isNotNull() & F.col("item").isNotNull())
            .select(*REQUEST_COLUMNS)
            .repartition("person")
            .withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)
            .drop("_copy"))


def null_id_rows(wishes: DataFrame) -> DataFrame:
    """Quarantine: one row per ``seq`` whose person or item is null."""
    missing = (F.when(F.col("person").isNull() & F.col("item").isNull(), F.lit("both"))
               .when(F.col("person").isNull(), F.lit("person"))
               .otherwise(F.lit("item")))
    return (wishes
            .where(F.col("person").isNull() | F.col("item").isNull())
            .dropDuplicates(["seq"])
            .select("seq", "person", "item", "received_at", missing.alias("missing")))


def redelivered_requests(wishes: DataFrame) -> DataFrame:
    """Request ids delivered more than once, with their number of copies."""
    return (wishes.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))
