"""Compare successive published allocations sale by sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocation_changes(sales: DataFrame) -> DataFrame:
    """What each run changed against the run before it.

    ``sales`` (tasting_id, run_no, person, item) holds whole allocations, one for each run
    of a tasting. Returns a row for each item whose buyer differs: tasting_id, run_no,
    item, previous_run_no, before_person, after_person and change, which is ``moved``,
    ``sold`` or ``withdrawn``. A tasting's first run has nothing to be compared with, and
    a run without sales does not exist.

    Each sale is posted twice, to its own run as the state after and to the next run as
    the state before. One grouping then stands for a full outer join, and a tasting of any
    size is spread over its items.
    """
    runs = sales.select("tasting_id", "run_no").distinct()
    by_tasting = Window.partitionBy("tasting_id").orderBy("run_no")
    runs = runs.select("tasting_id", "run_no", F.lag("run_no").over(by_tasting).alias("previous_run_no"),
                       F.lead("run_no").over(by_tasting).alias("next_run_no"))
    none = F.lit(None).cast("string")
    posted = sales.join(runs, ["tasting_id", "run_no"]).select("tasting_id", "item", F.explode(F.array(
        F.struct(F.when(F.col("previous_run_no").isNotNull(), F.col("run_no")).alias("run_no"), "previous_run_no",
                 none.alias("before_person"), F.col("person").alias("after_person")),
        F.struct(F.col("next_run_no").alias("run_no"), F.col("run_no").alias("previous_run_no"),
                 F.col("person").alias("before_person"), none.alias("after_person")))).alias("state"))
    both = (posted.select("tasting_id", "item", "state.*").where("run_no is not null")
            .groupBy("tasting_id", "run_no", "item", "previous_run_no")
            .agg(F.max("before_person").alias("before_person"), F.max("after_person").alias("after_person")))
    change = (F.when(F.col("before_person").isNull(), "sold").when(F.col("after_person").isNull(), "withdrawn").otherwise("moved"))
    return (both.where(~F.col("before_person").eqNullSafe(F.col("after_person")))
            .select("tasting_id", "run_no", "item", "previous_run_no", "before_person", "after_person", change.alias("change")))
