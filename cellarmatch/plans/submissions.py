"""Jobs over submitted reports (``report_lines``) checked against R."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmatch.functions.ordering import number_rows
from cellarmatch.operators import submissions as scoring
from cellarmatch.operators.allocate import allocate
from cellarmatch.plans.allocation import AWARD_CHAIN_SQL, CAP
from cellarmatch.plans.common import REQUESTS_SQL, requests
from cellarmatch.sources import reports
from cellarmatch.sources.tables import read_table

REPORT_TOKENS_SQL = r"""
later AS (
  SELECT submission_id, line_no, line,
         list_filter(string_split(regexp_replace(line, '\r$', ''), chr(9)), lambda x: x <> '') AS toks
  FROM report_lines WHERE line_no > 1),
rows AS (
  SELECT submission_id, line_no,
         regexp_replace(toks[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS person,
         regexp_replace(toks[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
  FROM later WHERE len(toks) = 2),
totals AS (
  SELECT submission_id, line AS total_line,
         CASE WHEN regexp_matches(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT)
         END AS claimed_total
  FROM report_lines WHERE line_no = 1)"""

VERDICTS_SQL = f"""{REQUESTS_SQL},{REPORT_TOKENS_SQL},
pairs AS (SELECT DISTINCT person, item FROM requests),
ids AS (SELECT DISTINCT submission_id FROM report_lines),
sold AS (SELECT submission_id, count(*) AS sold FROM rows GROUP BY submission_id),
bad AS (SELECT submission_id, count(*) AS malformed_lines FROM later WHERE len(toks) <> 2
        GROUP BY submission_id),
twice AS (SELECT submission_id, count(*) AS items_sold_twice FROM
          (SELECT submission_id, item FROM rows GROUP BY submission_id, item HAVING count(*) >= 2)
          GROUP BY submission_id),
over AS (SELECT submission_id, count(*) AS persons_over_cap FROM
         (SELECT submission_id, person FROM rows GROUP BY submission_id, person HAVING count(*) > {CAP})
         GROUP BY submission_id),
unreq AS (SELECT submission_id, count(*) AS unrequested_rows FROM rows r
          WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.person = r.person AND p.item = r.item)
          GROUP BY submission_id),
v AS (
  SELECT i.submission_id, t.claimed_total, coalesce(s.sold, 0) AS sold,
         coalesce(b.malformed_lines, 0) AS malformed_lines,
         coalesce(tw.items_sold_twice, 0) AS items_sold_twice,
         coalesce(o.persons_over_cap, 0) AS persons_over_cap,
         coalesce(u.unrequested_rows, 0) AS unrequested_rows
  FROM ids i LEFT JOIN totals t USING (submission_id) LEFT JOIN sold s USING (submission_id)
  LEFT JOIN bad b USING (submission_id) LEFT JOIN twice tw USING (submission_id)
  LEFT JOIN over o USING (submission_id) LEFT JOIN unreq u USING (submission_id)),
verdicts AS (
  SELECT *, coalesce(claimed_total = sold, false) AS total_ok,
         coalesce(claimed_total = sold, false) AND malformed_lines = 0 AND items_sold_twice = 0
           AND persons_over_cap = 0 AND unrequested_rows = 0 AS valid
  FROM v)"""

SUBMISSION_ROWS_SQL = f"WITH {REPORT_TOKENS_SQL} SELECT submission_id, line_no, person, item FROM rows"

VALIDATE_SUBMISSIONS_SQL = f"WITH {VERDICTS_SQL} SELECT * FROM verdicts"

SUBMISSION_LEADERBOARD_SQL = f"""WITH {VERDICTS_SQL},{AWARD_CHAIN_SQL},
ref AS (SELECT count(*) AS n FROM allocation)
SELECT row_number() OVER (ORDER BY sold DESC, submission_id) AS rank, submission_id, sold,
       CASE WHEN (SELECT n FROM ref) = 0 THEN NULL
            ELSE CAST(sold AS DOUBLE) / (SELECT n FROM ref) END AS share
FROM verdicts WHERE valid"""

SUBMISSION_VIOLATION_ROWS_SQL = f"""WITH {REQUESTS_SQL},{REPORT_TOKENS_SQL},
pairs AS (SELECT DISTINCT person, item FROM requests),
counted AS (SELECT r.*, count(*) OVER (PARTITION BY submission_id, item) AS on_item,
                   count(*) OVER (PARTITION BY submission_id, person) AS on_person FROM rows r),
sold AS (SELECT submission_id, count(*) AS sold FROM rows GROUP BY submission_id)
SELECT submission_id, line_no, 'malformed' AS violation, line FROM later WHERE len(toks) <> 2
UNION ALL
SELECT c.submission_id, c.line_no, 'sold_twice', l.line FROM counted c
  JOIN report_lines l USING (submission_id, line_no) WHERE c.on_item >= 2
UNION ALL
SELECT c.submission_id, c.line_no, 'over_cap', l.line FROM counted c
  JOIN report_lines l USING (submission_id, line_no) WHERE c.on_person > {CAP}
UNION ALL
SELECT c.submission_id, c.line_no, 'unrequested', l.line FROM counted c
  JOIN report_lines l USING (submission_id, line_no)
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.person = c.person AND p.item = c.item)
UNION ALL
SELECT t.submission_id, 1, 'bad_total', t.total_line FROM totals t LEFT JOIN sold s USING (submission_id)
  WHERE t.claimed_total IS NULL OR t.claimed_total <> coalesce(s.sold, 0)"""


def report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def submission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed sales: one row per well-formed person-item line."""
    return reports.submission_rows(report_table(spark, data_dir))


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per submitted report."""
    return scoring.validate_submissions(report_table(spark, data_dir), requests(spark, data_dir), CAP)


def submission_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offending line of every submission, with the rule it breaks."""
    return scoring.violation_rows(report_table(spark, data_dir), requests(spark, data_dir), CAP)


def submission_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submissions ranked by items sold, with their share of the
    items the two-pass allocation sells."""
    r = requests(spark, data_dir)
    verdicts = scoring.validate_submissions(report_table(spark, data_dir), r, CAP)
    two_pass_sold = allocate(r, CAP).count()
    share = (F.col("sold").cast("double") / F.lit(two_pass_sold)) if two_pass_sold else F.lit(None)
    valid = verdicts.where("valid").select("submission_id", "sold")
    ranked = number_rows(valid, [F.col("sold").desc(), F.col("submission_id").asc()], "rank")
    return ranked.select("rank", "submission_id", "sold", share.cast("double").alias("share"))


def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submissions against the most that could be sold to the people they cover."""
    return scoring.score_submissions(report_table(spark, data_dir), requests(spark, data_dir), CAP)
