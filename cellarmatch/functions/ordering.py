"""Number the rows of a DataFrame 1..n in a global order, without one task.

A window with no partition key would pull every row into one task. Instead
the rows are range-partitioned and sorted, each row gets its index within
its partition, and a partition's offset is the count of all rows in earlier
partitions. The per-partition counts are one row per partition, so joining
them back by broadcast is bounded by the partition count, not by the data.
The sorted rows are written to the checkpoint folder once so that both
reads see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarmatch.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order
    (end it with a unique key) for the numbering to be reproducible."""
    tagged = materialize(
        df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mono", _ROW_BITS))
    offsets = (tagged.groupBy("_part")
               .agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
               .withColumn("_offset",
                           F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
                               Window.unboundedPreceding, -1)))
               .select("_part", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint")
    return numbered.withColumn(name, position).drop("_mono", "_part", "_first", "_offset")
