"""The text job: wish files in, allocation and report out.

Lines come from the ``wish_lines`` table (one row per physical line of a
wish file, keyed by ``file_name`` and ``line_no``); files on disk can be
turned into the same table with
:func:`cellarmatch.sources.wish_text.read_wish_files`. Arrival order is
file name, then line number, and serves as the request identity, so no
global numbering is needed before allocating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmatch.functions.ordering import number_rows
from cellarmatch.functions.text import BYTE_ORDER_MARK
from cellarmatch.operators.allocate import allocate
from cellarmatch.operators.matching import maximize_evenly
from cellarmatch.plans.allocation import AWARD_CHAIN_SQL, CAP, one_row, run_summary
from cellarmatch.plans.common import REQUESTS_SQL, output_path, requests
from cellarmatch.session import materialize
from cellarmatch.sources.sinks import report_lines, write_report, write_table
from cellarmatch.sources.tables import read_table
from cellarmatch.sources.wish_text import (arrival_key, dropped_request_lines,
                                           parse_request_lines, read_wish_files, tokenized)

# ---------------------------------------------------------------- SQL
TOKENS_SQL = r"""
bodies AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 AND starts_with(regexp_replace(line, '\r$', ''), chr(65279))
              THEN substr(regexp_replace(line, '\r$', ''), 2)
              ELSE regexp_replace(line, '\r$', '') END AS body
  FROM wish_lines),
tokens AS (
  SELECT file_name, line_no, line, list_filter(string_split(body, chr(9)), lambda x: x <> '') AS toks
  FROM bodies),
parsed AS (
  SELECT file_name, line_no,
         regexp_replace(toks[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS person,
         regexp_replace(toks[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
  FROM tokens WHERE len(toks) = 2)"""

TEXT_REQUESTS_SQL = f"""{TOKENS_SQL},
requests AS (SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq,
                    file_name, line_no, person, item FROM parsed)"""

INGEST_REQUEST_LINES_SQL = f"WITH {TOKENS_SQL} SELECT file_name, line_no, person, item FROM parsed"

DROPPED_LINES_SQL = f"""WITH {TOKENS_SQL}
SELECT file_name, line_no, line, len(toks) AS tokens,
       CASE WHEN len(toks) = 0 THEN 'blank' WHEN len(toks) = 1 THEN 'too_few' ELSE 'too_many' END
         AS reason
FROM tokens WHERE len(toks) <> 2"""

ARRIVAL_ORDER_SQL = f"""WITH {TEXT_REQUESTS_SQL}
SELECT seq AS arrival, file_name, line_no, person, item FROM requests"""

LINE_QUALITY_BY_FILE_SQL = f"""WITH {TOKENS_SQL},
per_file AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE len(toks) = 2) AS parsed,
         count(*) FILTER (WHERE len(toks) = 0) AS blank,
         count(*) FILTER (WHERE len(toks) = 1) AS too_few,
         count(*) FILTER (WHERE len(toks) >= 3) AS too_many,
         coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS starts_with_bom
  FROM tokens GROUP BY file_name),
reps AS (SELECT file_name, count(*) - count(DISTINCT (person, item)) AS repeats
         FROM parsed GROUP BY file_name)
SELECT p.file_name, p.lines, p.parsed, p.blank, p.too_few, p.too_many,
       coalesce(r.repeats, 0) AS repeats, p.starts_with_bom
FROM per_file p LEFT JOIN reps r USING (file_name)"""

TEXT_ALLOCATION_TABLE_SQL = f"""WITH {TEXT_REQUESTS_SQL},{AWARD_CHAIN_SQL}
SELECT r.file_name, r.line_no, a.person, a.item FROM allocation a JOIN requests r ON r.seq = a.seq"""

ALLOCATE_TEXT_TO_REPORT_SQL = f"""WITH {TEXT_REQUESTS_SQL},{AWARD_CHAIN_SQL}
SELECT 1 AS line_no, CAST(count(*) AS VARCHAR) AS line FROM allocation
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY person, item), person || chr(9) || item FROM allocation"""

TEXT_RUN_SUMMARY_SQL = f"""WITH {TEXT_REQUESTS_SQL},{AWARD_CHAIN_SQL}
SELECT
  (SELECT count(*) FROM wish_lines) AS lines,
  (SELECT count(*) FROM tokens WHERE len(toks) <> 2) AS dropped,
  (SELECT count(*) FROM requests) AS loaded,
  (SELECT count(DISTINCT person) FROM requests) AS persons,
  (SELECT count(DISTINCT item) FROM requests) AS items,
  (SELECT count(*) FROM (SELECT item FROM requests GROUP BY item HAVING count(*) > 1)) AS contested_items,
  (SELECT count(*) FROM awards) AS awarded,
  (SELECT count(*) FROM requests) - (SELECT count(*) FROM awards) AS lost_in_award,
  (SELECT count(*) FROM (SELECT person FROM awards GROUP BY person HAVING count(*) > {CAP})) AS over_cap_persons,
  (SELECT count(*) FROM awards) - (SELECT count(*) FROM allocation) AS cut_by_cap,
  (SELECT count(*) FROM allocation) AS sold"""

EMPTY_ID_REQUESTS_SQL = f"""WITH {REQUESTS_SQL}, {TOKENS_SQL}
SELECT 'table' AS source, CAST(seq AS VARCHAR) AS ref, person, item FROM requests
WHERE person = '' OR item = ''
UNION ALL
SELECT 'text', file_name || ':' || CAST(line_no AS VARCHAR), person, item FROM parsed
WHERE person = '' OR item = ''"""


# ---------------------------------------------------------------- helpers
def wish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wish_lines")


def text_requests(lines: DataFrame, byte_order_mark_rule: bool = True) -> DataFrame:
    """Parsed lines as requests, ``seq`` being the arrival key."""
    return parse_request_lines(lines, byte_order_mark_rule).withColumn("seq", arrival_key())


def numbered_text_requests(lines: DataFrame) -> DataFrame:
    """Parsed lines as requests whose ``seq`` is a short number in arrival order: the
    file's place among all file names, then the line."""
    names = number_rows(lines.select("file_name").distinct(), [F.col("file_name").asc()], "file_no")
    seq = F.struct(F.col("file_no"), F.col("line_no"))
    return parse_request_lines(lines).join(names, "file_name").select(seq.alias("seq"), "person", "item")


def text_allocation(lines: DataFrame, cap: int = CAP, byte_order_mark_rule: bool = True) -> DataFrame:
    """``file_name, line_no, person, item`` of every sold item."""
    return allocate(text_requests(lines, byte_order_mark_rule), cap).select(
        F.col("seq.file_name").alias("file_name"), F.col("seq.line_no").alias("line_no"),
        "person", "item")


# ---------------------------------------------------------------- jobs
def ingest_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load wish lines into the request table and the quarantine of
    dropped lines; a rerun replaces both."""
    lines = wish_lines(spark, data_dir)
    write_table(dropped_request_lines(lines), output_path(spark, "dropped_lines", data_dir))
    return write_table(parse_request_lines(lines), output_path(spark, "text_requests", data_dir))


def dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that does not yield one person and one item, with why."""
    return dropped_request_lines(wish_lines(spark, data_dir))


def line_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, parsed, dropped by reason, repeats and the BOM flag."""
    lines = wish_lines(spark, data_dir)
    t = tokenized(lines)
    per_file = t.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_n") == 2).alias("parsed"),
        F.count_if(F.col("_n") == 0).alias("blank"),
        F.count_if(F.col("_n") == 1).alias("too_few"),
        F.count_if(F.col("_n") >= 3).alias("too_many"),
        F.coalesce(F.max((F.col("line_no") == 1) & F.col("line").startswith(BYTE_ORDER_MARK)),
                   F.lit(False)).alias("starts_with_bom"))
    repeats = (parse_request_lines(lines).groupBy("file_name", "person", "item")
               .agg(F.count(F.lit(1)).alias("n"))
               .groupBy("file_name").agg(F.sum(F.col("n") - 1).cast("bigint").alias("repeats")))
    return (per_file.join(repeats, "file_name", "left")
            .select("file_name", "lines", "parsed", "blank", "too_few", "too_many",
                    F.coalesce("repeats", F.lit(0)).alias("repeats"), "starts_with_bom"))


def arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines numbered 1..n in file-name, then line order."""
    parsed = parse_request_lines(wish_lines(spark, data_dir))
    return number_rows(parsed, [F.col("file_name").asc(), F.col("line_no").asc()], "arrival").select(
        "arrival", "file_name", "line_no", "person", "item")


def text_allocation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate from the wish lines into a table keeping each sale's line."""
    alloc = text_allocation(wish_lines(spark, data_dir))
    return write_table(alloc, output_path(spark, "text_allocation", data_dir))


def allocate_text_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole text job: parse, allocate with cap 3 and write the report."""
    alloc = materialize(text_allocation(wish_lines(spark, data_dir)))
    return write_report(report_lines(alloc), output_path(spark, "text_report", data_dir))


def allocate_files_to_report(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """Whole job from raw files: read the wish files in ``folder``, allocate with
    cap 3 and write the report to ``report``. A missing folder raises an error."""
    lines = read_wish_files(spark, folder)
    alloc = materialize(text_allocation(lines, byte_order_mark_rule=False))
    return write_report(report_lines(alloc), report)


def allocate_files_evenly(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """``person, item``: sell as much as can be sold of the wish files in ``folder``, to
    as many people as possible, and write the report to ``report``. Nothing is written
    unless the result is proven to be best."""
    lines = read_wish_files(spark, folder)
    best = maximize_evenly(text_requests(lines, byte_order_mark_rule=False), CAP, with_seq=False)
    write_report(report_lines(best), report)
    return best


def text_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of stage counts for the text job."""
    lines = wish_lines(spark, data_dir)
    t = tokenized(lines)
    line_counts = t.agg(F.count(F.lit(1)).alias("lines"),
                        F.count_if(F.col("_n") != 2).alias("dropped"))
    summary = run_summary(numbered_text_requests(lines), CAP).drop("persons_served")
    row = one_row([line_counts, summary])
    return row.select("lines", "dropped", "loaded", "persons", "items", "contested_items",
                      "awarded", "lost_in_award", "over_cap_persons", "cut_by_cap", "sold")


def empty_id_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose person or item is the empty string, from both inputs."""
    empty = (F.col("person") == "") | (F.col("item") == "")
    table_rows = requests(spark, data_dir).where(empty).select(
        F.lit("table").alias("source"), F.col("seq").cast("string").alias("ref"), "person", "item")
    text_rows = parse_request_lines(wish_lines(spark, data_dir)).where(empty).select(
        F.lit("text").alias("source"),
        F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")).alias("ref"),
        "person", "item")
    return table_rows.unionByName(text_rows)

