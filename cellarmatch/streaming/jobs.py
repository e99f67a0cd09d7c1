"""Jobs that keep up with growing input tables, run until caught up.

Each job reads its input table's new files or days, keeps its state and outputs under
the shared work folder (one set per input folder), and returns the
published result once every available file has been processed. Running a
job again resumes from its saved progress, unless a file that it has read was
replaced or removed since: then it starts anew, beside its earlier results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmatch.operators.daily import settle_days
from cellarmatch.plans.common import output_path, requests
from cellarmatch.session import is_folder
from cellarmatch.sources.publish import current
from cellarmatch.sources.tables import read_table
from cellarmatch.streaming import pipelines


def _paths(spark: SparkSession, job: str, data_dir: str, source: tuple[str, str], *names: str) -> list[str]:
    """Where the job keeps its state and outputs for the table as it stands now."""
    folder, pattern = source
    same = ["path", "modificationTime", "length"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select(same)
    log, start = output_path(spark, f"streams/{job}/files", data_dir), 0
    if is_folder(spark, log):
        seen = spark.read.parquet(log)
        start = seen.agg(F.max("start")).first()[0] or 0
        read = seen.where(F.col("start") == start)
        if read.join(files, same, "left_anti").isEmpty():
            files = files.join(read, same, "left_anti")
        else:
            start += 1
    files.withColumn("start", F.lit(start)).write.mode("append").parquet(log)
    return [output_path(spark, f"streams/{job}/{start}/{n}", data_dir) for n in names]


def _source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """The folder to watch for a table and the names of its files: the table's own
    folder if Spark wrote it as part files, else the folder that holds its one file."""
    path = os.path.join(data_dir, f"{table}.parquet")
    return (path, "*.parquet") if is_folder(spark, path) else (data_dir, f"{table}.parquet")


def stream_ingest_wishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the wishes feed into the request table, each seq once."""
    source = _source(spark, data_dir, "wishes")
    table, quarantine, ckpt = _paths(spark, "ingest_wishes", data_dir, source,
                                     "requests", "quarantine", "checkpoint")
    pipelines.ingest_wishes(spark, *source, table, quarantine, ckpt)
    return spark.read.parquet(table)


def stream_ingest_wish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wish lines as they arrive into the request table and quarantine."""
    source = _source(spark, data_dir, "wish_lines")
    table, quarantine, ckpt = _paths(spark, "ingest_wish_lines", data_dir, source,
                                     "requests", "quarantine", "checkpoint")
    pipelines.ingest_wish_lines(spark, *source, table, quarantine, ckpt)
    return spark.read.parquet(table)


def streaming_item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item demand kept current over the wishes feed."""
    source = _source(spark, data_dir, "wishes")
    table, ckpt = _paths(spark, "item_demand", data_dir, source, "demand", "checkpoint")
    pipelines.item_demand(spark, *source, table, ckpt)
    return spark.read.parquet(current(spark, table))


def allocate_daily_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales settled day by day as wishes came in, none of them ever taken back."""
    wishes = read_table(spark, data_dir, "wishes")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    # Copies of a request are identical, so each has its day.
    dated = (wishes.where("person is not null and item is not null")
             .groupBy("seq", "person", "item").agg(F.min(utc_day).alias("day")))
    sales, = _paths(spark, "daily_final", data_dir, _source(spark, data_dir, "wishes"), "sales")
    return settle_days(dated, sales)


def streaming_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allocation republished after every batch of the wishes feed."""
    source = _source(spark, data_dir, "wishes")
    published, ckpt = _paths(spark, "allocation", data_dir, source, "allocation", "checkpoint")
    pipelines.allocation(spark, *source, published, ckpt)
    return pipelines.current_allocation(spark, published)


def stream_validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of submitted reports, updated as their lines stream in."""
    source = _source(spark, data_dir, "report_lines")
    lines, verdicts, ckpt = _paths(spark, "validate", data_dir, source, "lines", "verdicts", "checkpoint")
    pipelines.validate_stream(spark, *source,
                              requests(spark, data_dir), lines, verdicts, ckpt)
    return pipelines.current_verdicts(spark, verdicts)
