"""Streaming pipelines with explicit source, output and checkpoint paths.

Sources are folders of parquet files; ``pattern`` selects the files (for
example ``wishes*.parquet``). Files may arrive in any order and any batch
sizes. Each pipeline is exactly-once on restart:

* appends go through Spark's file sink, whose commit log never writes a
  batch twice;
* pipelines that derive something from each batch do so in ``foreachBatch``
  and commit it under the batch's number. A batch that is replayed after a
  stop is left alone if it was committed, and done anew if not.

``available_now`` runs every pending file and stops, which is also how a
scheduled job catches up; otherwise the query keeps running.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarmatch.operators.award import award_items
from cellarmatch.operators.cap import DEFAULT_CAP, cap_per_person
from cellarmatch.operators.counts import list_lengths
from cellarmatch.operators.submissions import validate_submissions
from cellarmatch.session import delete_tree
from cellarmatch.sources.publish import commit, committed, current
from cellarmatch.sources.wish_text import dropped_request_lines, named_lines, number_lines, parse_request_lines


def read_stream(spark: SparkSession, folder: str, pattern: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files in ``folder`` whose names match ``pattern``."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _append(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return _run(df.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).option("path", path), available_now)


def ingest_wishes(spark: SparkSession, folder: str, pattern: str, table: str, quarantine: str,
                  checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append each request id once to ``table``; rows missing an id go to
    ``quarantine``. Redelivered copies are dropped by state keyed on seq,
    with no watermark, so a late copy is still recognised."""
    feed = read_stream(spark, folder, pattern, max_files_per_trigger)
    good = (feed.where(F.col("person").isNotNull() & F.col("item").isNotNull())
            .select("seq", "person", "item").dropDuplicates(["seq"]))
    missing = (F.when(F.col("person").isNull() & F.col("item").isNull(), F.lit("both"))
               .when(F.col("person").isNull(), F.lit("person")).otherwise(F.lit("item")))
    bad = (feed.where(F.col("person").isNull() | F.col("item").isNull())
           .dropDuplicates(["seq"])
           .select("seq", "person", "item", "received_at", missing.alias("missing")))
    return [_append(good, table, os.path.join(checkpoint, "requests"), available_now),
            _append(bad, quarantine, os.path.join(checkpoint, "quarantine"), available_now)]


def ingest_wish_lines(spark: SparkSession, folder: str, pattern: str, table: str, quarantine: str,
                      checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Parse wish lines as they arrive into ``table`` and ``quarantine``.
    Parsing needs only the line and its number, so it is stateless."""
    lines = read_stream(spark, folder, pattern, max_files_per_trigger)
    return [_append(parse_request_lines(lines), table, os.path.join(checkpoint, "parsed"),
                    available_now),
            _append(dropped_request_lines(lines), quarantine, os.path.join(checkpoint, "dropped"),
                    available_now)]


def ingest_wish_files(spark: SparkSession, folder: str, output: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse text files as they land whole in ``folder`` or below it. Each batch commits
    its parsed and its dropped lines to ``output``; see :func:`wish_file_rows`.

    Files of any size are split for reading, and lines keep their numbers.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        def write(part: str) -> None:
            lines = number_lines(batch)
            parse_request_lines(lines, byte_order_mark_rule=False).write.parquet(f"{part}/requests")
            dropped_request_lines(lines, byte_order_mark_rule=False).write.parquet(f"{part}/dropped")

        _commit_batch(spark, output, batch_id, write)

    return _run(named_lines(reader.text(folder), folder).writeStream.foreachBatch(store)
                .option("checkpointLocation", checkpoint), available_now)


def wish_file_rows(spark: SparkSession, output: str, kind: str = "requests") -> DataFrame:
    """What :func:`ingest_wish_files` has stored: ``requests``, or the ``dropped`` lines."""
    return spark.read.parquet(*[f"{part}/{kind}" for part in committed(spark, output).values()])


def _commit_batch(spark: SparkSession, output: str, batch_id: int, write: Callable[[str], None]) -> str | None:
    """Commit a batch's part, unless it was committed before; return its folder."""
    name = f"{batch_id:012d}"
    return None if name in committed(spark, output) else commit(spark, output, name, write)


def item_demand(spark: SparkSession, folder: str, pattern: str, table: str, checkpoint: str,
                available_now: bool = True,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish the demand of every item seen so far in ``table`` after each
    batch, counting a redelivered seq once."""
    feed = read_stream(spark, folder, pattern, max_files_per_trigger)
    demand = (feed.where(F.col("person").isNotNull() & F.col("item").isNotNull())
              .select("seq", "item").dropDuplicates(["seq"])
              .groupBy("item").agg(F.count(F.lit(1)).alias("demand")))

    made: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = _commit_batch(spark, table, batch_id, batch.write.parquet)
        _keep_latest(spark, made, folder)

    return _run(demand.writeStream.outputMode("complete").foreachBatch(publish)
                .option("checkpointLocation", checkpoint), available_now)


def _keep_latest(spark: SparkSession, made: list[str], folder: str | None) -> None:
    """Remove what this run published before the last version, which may still be read."""
    if folder:
        made.append(folder)
    while len(made) > 2:
        delete_tree(spark, made.pop(0))


def allocation(spark: SparkSession, folder: str, pattern: str, published: str, checkpoint: str,
               cap: int = DEFAULT_CAP, available_now: bool = True,
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the allocation over all requests so far up to date in ``published``.

    An item's winner depends on its own requests and on how long the lists of its
    requesters are. So a batch can only change items that it requests, and other items on
    the lists of the people in it. These are decided again, from all of their requests;
    all other awards stay. The cap is then applied to all awards.

    Each batch commits its new requests, and the list lengths, awards and allocation
    after it (:func:`current_allocation`).
    """
    feed = read_stream(spark, folder, pattern, max_files_per_trigger)
    fresh = (feed.where(F.col("person").isNotNull() & F.col("item").isNotNull())
             .select("seq", "person", "item").dropDuplicates(["seq"]))
    made: list[str] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        before = list(committed(spark, published).values())

        def write(part: str) -> None:
            batch.write.parquet(f"{part}/requests")
            new = spark.read.parquet(f"{part}/requests")
            lengths = list_lengths(new)
            if before:
                known = spark.read.parquet(f"{before[-1]}/lengths")
                lengths = lengths.unionByName(known).groupBy("person").agg(F.sum("list_len").alias("list_len"))
            lengths.write.parquet(f"{part}/lengths")

            if before:
                requests = spark.read.parquet(f"{part}/requests", *[f"{b}/requests" for b in before])
                changed = requests.join(new.select("person").distinct(), "person", "left_semi").select("item").distinct()
                changed.write.parquet(f"{part}/changed")
                changed = spark.read.parquet(f"{part}/changed")
                awards = award_items(requests.join(changed, "item", "left_semi"), lengths=spark.read.parquet(f"{part}/lengths"))
                awards = awards.unionByName(spark.read.parquet(f"{before[-1]}/awards").join(changed, "item", "left_anti"))
            else:  # every item is new
                new.select("item").distinct().write.parquet(f"{part}/changed")
                awards = award_items(new)
            awards.write.parquet(f"{part}/awards")
            kept = cap_per_person(spark.read.parquet(f"{part}/awards"), cap)
            kept.select("seq", "person", "item").write.parquet(f"{part}/allocation")

        part = _commit_batch(spark, published, batch_id, write)
        if part:
            made.append(part)
        while len(made) > 2:  # the requests are needed for later batches
            old = made.pop(0)
            for kind in ("lengths", "changed", "awards", "allocation"):
                delete_tree(spark, f"{old}/{kind}")

    return _run(fresh.writeStream.foreachBatch(update)
                .option("checkpointLocation", checkpoint), available_now)


def current_allocation(spark: SparkSession, published: str) -> DataFrame:
    """The latest allocation that :func:`allocation` has published."""
    return spark.read.parquet(f"{current(spark, published)}/allocation")


def validate_stream(spark: SparkSession, folder: str, pattern: str, requests: DataFrame,
                    lines_table: str, verdicts: str, checkpoint: str, cap: int = DEFAULT_CAP,
                    available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate submissions as their lines arrive.

    Each batch's lines are kept in ``lines_table``; the submissions the
    batch touches are then checked again on all their lines, and their
    verdicts are written under the batch id in ``verdicts``. The current
    verdict of a submission is the one from its latest batch
    (:func:`current_verdicts`)."""
    lines = read_stream(spark, folder, pattern, max_files_per_trigger).select(
        "submission_id", "line_no", "line")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        _commit_batch(spark, lines_table, batch_id, batch.write.parquet)
        touched = batch.select("submission_id").distinct()
        everything = (spark.read.parquet(*committed(spark, lines_table).values())
                      .select("submission_id", "line_no", "line")
                      .join(touched, "submission_id", "left_semi")
                      .dropDuplicates(["submission_id", "line_no"]))
        scored = validate_submissions(everything, requests, cap).withColumn("batch", F.lit(batch_id))
        _commit_batch(spark, verdicts, batch_id, scored.write.parquet)

    return _run(lines.writeStream.foreachBatch(score_batch)
                .option("checkpointLocation", checkpoint), available_now)


def current_verdicts(spark: SparkSession, verdicts: str) -> DataFrame:
    """The latest verdict of every submission from the verdict log."""
    log = spark.read.parquet(*committed(spark, verdicts).values())
    latest = Window.partitionBy("submission_id").orderBy(F.col("batch").desc())
    return (log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .drop("_r", "batch"))
