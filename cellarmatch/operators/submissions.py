"""Check submitted solutions against the request table.

A submission is valid when its claimed total equals its number of parsed
rows, no item is sold twice, nobody is over the cap, every pair was
requested, and no line is malformed. All counts are per-submission
aggregations put together by ``submission_id``; the only join against the
requests is one anti join on the exact (person, item) pair.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmatch.operators.cap import DEFAULT_CAP
from cellarmatch.operators.matching import maximize
from cellarmatch.session import Stages
from cellarmatch.sources.reports import claimed_totals, malformed_lines, submission_rows

VERDICT_COLUMNS = ["submission_id", "claimed_total", "sold", "malformed_lines",
                   "items_sold_twice", "persons_over_cap", "unrequested_rows",
                   "total_ok", "valid"]


def requested_pairs(requests: DataFrame) -> DataFrame:
    """To look pairs up in; repeats do no harm there."""
    return requests.select("person", "item")


def _count_or_zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def validate_submissions(report_lines: DataFrame, requests: DataFrame,
                         cap: int = DEFAULT_CAP) -> DataFrame:
    """One verdict row per submission."""
    rows = submission_rows(report_lines)
    one = F.lit(1).cast("bigint")

    def groups(key: str, broken, name: str) -> DataFrame:
        sizes = rows.groupBy("submission_id", key).agg(F.count(F.lit(1)).alias("n"))
        return sizes.select("submission_id", broken(F.col("n")).cast("bigint").alias(name))

    # One aggregation over all parts: a chain of joins would sort every part in one task.
    parts = (
        report_lines.select("submission_id"),
        claimed_totals(report_lines).select("submission_id", "claimed_total"),
        rows.select("submission_id", one.alias("sold")),
        malformed_lines(report_lines).select("submission_id", one.alias("malformed_lines")),
        groups("item", lambda n: n >= 2, "items_sold_twice"),
        groups("person", lambda n: n > cap, "persons_over_cap"),
        rows.join(requested_pairs(requests), ["person", "item"], "left_anti")
        .select("submission_id", one.alias("unrequested_rows")),
    )
    found = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    out = found.groupBy("submission_id").agg(
        F.max("claimed_total").alias("claimed_total"),
        *[F.sum(c).alias(c) for c in found.columns if c not in ("submission_id", "claimed_total")])
    z = _count_or_zero
    out = out.select("submission_id", "claimed_total", z("sold"), z("malformed_lines"),
                     z("items_sold_twice"), z("persons_over_cap"), z("unrequested_rows"))
    total_ok = F.coalesce(F.col("claimed_total") == F.col("sold"), F.lit(False))
    clean = ((F.col("malformed_lines") == 0) & (F.col("items_sold_twice") == 0)
             & (F.col("persons_over_cap") == 0) & (F.col("unrequested_rows") == 0))
    return (out.withColumn("total_ok", total_ok)
            .withColumn("valid", F.col("total_ok") & clean)
            .select(*VERDICT_COLUMNS))


def violation_rows(report_lines: DataFrame, requests: DataFrame,
                   cap: int = DEFAULT_CAP) -> DataFrame:
    """``submission_id, line_no, violation, line``: every offending line."""
    rows = submission_rows(report_lines)
    raw = report_lines.select("submission_id", "line_no", "line")
    malformed = malformed_lines(report_lines).select(
        "submission_id", "line_no", F.lit("malformed").alias("violation"), "line")
    twice_items = (rows.groupBy("submission_id", "item").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= 2).select("submission_id", "item"))
    over_people = (rows.groupBy("submission_id", "person").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > cap).select("submission_id", "person"))
    sold_twice = rows.join(twice_items, ["submission_id", "item"], "left_semi").select(
        "submission_id", "line_no", F.lit("sold_twice").alias("violation"))
    over_cap = rows.join(over_people, ["submission_id", "person"], "left_semi").select(
        "submission_id", "line_no", F.lit("over_cap").alias("violation"))
    unrequested = rows.join(requested_pairs(requests), ["person", "item"], "left_anti").select(
        "submission_id", "line_no", F.lit("unrequested").alias("violation"))
    flagged = sold_twice.unionByName(over_cap).unionByName(unrequested).join(
        raw, ["submission_id", "line_no"]).select("submission_id", "line_no", "violation", "line")
    sold = rows.groupBy("submission_id").agg(F.count(F.lit(1)).alias("sold"))
    totals = claimed_totals(report_lines).join(sold, "submission_id", "left")
    bad_total = totals.where(
        F.col("claimed_total").isNull()
        | (F.col("claimed_total") != F.coalesce(F.col("sold"), F.lit(0)))).select(
        "submission_id", F.lit(1).cast("bigint").alias("line_no"),
        F.lit("bad_total").alias("violation"), F.col("total_line").alias("line"))
    return malformed.unionByName(flagged).unionByName(bad_total)


def score_submissions(report_lines: DataFrame, requests: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """``submission_id, persons, sold, possible, share`` of every valid submission.

    ``possible`` is the most that could be sold to the people it covers. All
    submissions are solved as one allocation, in which each has people and items of
    its own: what one submission sells takes nothing from another.
    """
    with Stages(requests.sparkSession) as stages:
        valid = stages.write(validate_submissions(report_lines, requests, cap).where("valid").select("submission_id", "sold"))
        people = stages.write(submission_rows(report_lines).join(valid, "submission_id", "left_semi")
                              .select("submission_id", "person").distinct())
        own = [F.concat(F.col("submission_id").cast("string"), F.lit(":"), F.col(c)).alias(c) for c in ("person", "item")]
        best = maximize(requests.join(people, "person").select("seq", *own), cap=cap).allocation
        possible = (best.groupBy(F.substring_index("item", ":", 1).cast("bigint").alias("submission_id"))
                    .agg(F.count("*").alias("possible")))
        persons = people.groupBy("submission_id").agg(F.count("*").alias("persons"))
        scored = (valid.join(persons, "submission_id", "left").join(possible, "submission_id", "left")
                  .select("submission_id", _count_or_zero("persons"), "sold", _count_or_zero("possible")))
        return stages.result(scored.withColumn("share", F.try_divide(F.col("sold").cast("double"), "possible")))
