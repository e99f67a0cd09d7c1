"""Tab-separated wish files: read them, number their lines, parse requests.

A wish file holds ``person<TAB>item`` lines. Lines are identified by
``(file_name, line_no)`` and arrive in file-name order (binary string
order), then line order. A line parses when it has exactly two non-empty
tab-separated tokens after one trailing carriage return is removed and, on
line 1, a byte-order mark; everything else is set apart with its reason.
"""

from __future__ import annotations

import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarmatch.functions.text import line_tokens, strip_edge_controls, token_reason
from cellarmatch.session import materialize

PARSED_COLUMNS = ["file_name", "line_no", "person", "item"]
DROPPED_COLUMNS = ["file_name", "line_no", "line", "tokens", "reason"]
PATTERN = re.compile(r"[*?{}\[\]\\]")  # what makes Spark read a path as a pattern


def read_wish_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in ``folder``, in subfolders too, into ``file_name, line_no,
    line``. ``file_name`` is the path below the folder. ``folder`` may also be a pattern,
    such as ``landing/*/*.tsv``; then ``file_name`` is the file's whole URL.

    A line ends at LF, CR or CRLF. The reader drops a byte-order mark at the start
    of a file, so parse the result with ``byte_order_mark_rule=False``. A missing folder
    raises an error, and so does a file that Spark passes over because of its name, such
    as ``_late.tsv``: its wishes would be lost without a trace.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    passed_over = _files_below(spark, folder) - {unquote(urlsplit(f).path) for f in lines.inputFiles()}
    if passed_over:
        raise ValueError(f"rename these files, Spark does not read them: {sorted(passed_over)[:20]}")
    return number_lines(named_lines(lines, folder))


def _files_below(spark: SparkSession, folder: str) -> set[str]:
    """The paths of all files in a folder, or in what a pattern matches, but empty ones,
    which have no lines."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = set()
    for top in [s.getPath() for s in store.globStatus(target)] if PATTERN.search(folder) else [target]:
        files = store.listFiles(top, True)
        while files.hasNext():
            status = files.next()
            if status.getLen():
                found.add(status.getPath().toUri().getPath())
    return found


def named_lines(text: DataFrame, folder: str) -> DataFrame:
    """``file_name, block, line`` from text files below ``folder``, as a table or a
    stream. ``block`` is where the split that holds the line begins in its file."""
    target = text.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    # Spark gives paths as URLs, in which + stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    if PATTERN.search(folder):
        name = F.regexp_replace(path, r"^([A-Za-z][A-Za-z0-9+.-]*:)///", "$1/")
    else:
        below = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
        name = F.substring(below, len(target.toUri().getPath()) + 2, 1 << 20)
    return text.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` from lines with their split's ``block``.

    Spark splits large files and packs small ones into one task, so line numbers are
    built from each split's own row order: a row's position in its split plus the line
    count of the file's earlier splits. The lines are written to the checkpoint folder
    once so both uses see the same rows.
    """
    raw = materialize(lines.withColumn("_mono", F.monotonically_increasing_id()))
    splits = (raw.groupBy("file_name", "block")
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
              .withColumn("_offset", F.coalesce(F.sum("_rows").over(
                  Window.partitionBy("file_name").orderBy("block")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("file_name", "block", "_first", "_offset"))
    numbered = raw.join(F.broadcast(splits), ["file_name", "block"])
    line_no = (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def tokenized(lines: DataFrame, byte_order_mark_rule: bool = True) -> DataFrame:
    """Add ``_tokens`` (array) and ``_n`` (token count) to a lines table."""
    toks = line_tokens(F.col("line"), F.col("line_no") if byte_order_mark_rule else None)
    return lines.withColumn("_tokens", toks).withColumn("_n", F.size("_tokens"))


def parse_request_lines(lines: DataFrame, byte_order_mark_rule: bool = True) -> DataFrame:
    """``file_name, line_no, person, item`` for every line that parses."""
    t = tokenized(lines, byte_order_mark_rule)
    return t.where(F.col("_n") == 2).select(
        "file_name", "line_no",
        strip_edge_controls(F.get("_tokens", 0)).alias("person"),
        strip_edge_controls(F.get("_tokens", 1)).alias("item"))


def dropped_request_lines(lines: DataFrame, byte_order_mark_rule: bool = True) -> DataFrame:
    """The quarantine: lines that do not parse, with token count and reason."""
    t = tokenized(lines, byte_order_mark_rule)
    return t.where(F.col("_n") != 2).select(
        "file_name", "line_no", "line", F.col("_n").cast("bigint").alias("tokens"),
        token_reason(F.col("_n")).alias("reason"))


def arrival_key() -> F.Column:
    """The arrival order of a parsed line, usable as ``seq``."""
    return F.struct(F.col("file_name"), F.col("line_no"))
