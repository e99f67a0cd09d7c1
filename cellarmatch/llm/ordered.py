"""Work along the order of rows within groups of any size.

A window over a group, or a function applied to it, takes all its rows in one task.
Here a group that is longer than a partition is worked on in several, and what one
part hands to the next is a single row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from cellarmatch.session import Stages

PART_BITS = 33  # monotonically_increasing_id has the partition's number above these bits


def in_order(df: DataFrame, group: str, order: list[str], stages: Stages) -> DataFrame:
    """Write ``df`` sorted by ``group``, then ``order``, and number its rows: ``at``
    rises along the order, with gaps between partitions."""
    return stages.write(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                        .withColumn("at", F.monotonically_increasing_id()))


def running(rows: DataFrame, group: str, totals: dict[str, Column], xor: bool = False) -> DataFrame:
    """Add running totals within each group to ``rows``, a table that has ``at``.

    ``totals`` names the values to add up, each row's own included; ``xor`` combines
    them by exclusive or instead. A null group is a group.
    """
    combine = F.bit_xor if xor else F.sum
    parts = rows.withColumn("part", F.shiftright("at", PART_BITS))
    ends = parts.groupBy(group, "part").agg(*[combine(value).alias(name) for name, value in totals.items()])
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A partition has at most one group that an earlier partition began, so this is one row each.
    begun = (ends.select(F.col(group).alias("begun_group"), F.col("part").alias("begun_part"), F.lag("part").over(
        Window.partitionBy(group).orderBy("part")).alias("before"), *[combine(name).over(earlier).alias(f"begun_{name}") for name in totals])
        .where("before is not null").drop("before"))
    within = Window.partitionBy("part", group).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = parts.select("*", *[combine(value).over(within).alias(name) for name, value in totals.items()])
    joined = counted.join(F.broadcast(begun), F.col(group).eqNullSafe(F.col("begun_group")) & (F.col("part") == F.col("begun_part")), "left")

    def whole(name: str) -> Column:
        before = F.coalesce(f"begun_{name}", F.lit(0))
        return (F.col(name).bitwiseXOR(before) if xor else F.col(name) + before).alias(name)

    return joined.select(*rows.columns, *[whole(name) for name in totals])


def digests(df: DataFrame, group: str, order: list[str], texts: list[str], between: str = "") -> DataFrame:
    """For each of the ``texts`` columns, the SHA-256 of a group's values joined in order
    (``<name>_sha256``, lowercase hex) and their characters, without what stands
    ``between`` them (``<name>_chars``). Null is empty.

    A digest can only be taken from front to back, so one task reads a group's rows,
    one after the other. It holds no more than a batch of them.
    """
    rows = (df.select(F.col(group).alias("group"), *order, *[F.col(t).alias(f"text_{i}") for i, t in enumerate(texts)])
            .repartition("group").sortWithinPartitions("group", *order).drop(*order))
    found = StructType([rows.schema["group"]])
    for name in texts:
        found = found.add(f"{name}_sha256", StringType()).add(f"{name}_chars", LongType())
    joint = between.encode()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None  # the group being read: its key, digests and counts
        for batch in batches:
            done = []
            columns = [column.to_pylist() for column in batch.columns]
            for key, *pieces in zip(*columns):
                if now is None or key != now[0]:
                    if now:
                        done.append(now)
                    now = (key, [hashlib.sha256() for _ in texts], [0] * len(texts))
                elif joint:
                    for digest in now[1]:
                        digest.update(joint)
                for i, piece in enumerate(pieces):
                    now[1][i].update((piece or "").encode())
                    now[2][i] += len(piece or "")
            key_type = batch.schema.field("group").type
            yield finished(done, key_type)
        if now:
            yield finished([now], key_type)

    def finished(done: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([key for key, _, _ in done], key_type)]
        for i in range(len(texts)):
            columns.append(pa.array([digest[i].hexdigest() for _, digest, _ in done], pa.string()))
            columns.append(pa.array([chars[i] for _, _, chars in done], pa.int64()))
        return pa.RecordBatch.from_arrays(columns, ["group", *found.names[1:]])

    return rows.mapInArrow(run, found).withColumnRenamed("group", group)
