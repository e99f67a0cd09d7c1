"""Submitted reports: parse ``report_lines`` into claimed totals and sales.

Line 1 of a submission is its claimed total: after trimming U+0000..U+0020
at both ends it must be ASCII digits only, else the claim is null. Every
later line is parsed like a wish line (without the byte-order-mark rule):
exactly two non-empty tab-separated tokens, each trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmatch.functions.text import is_ascii_digits, strip_edge_controls
from cellarmatch.sources.wish_text import tokenized


def claimed_totals(report_lines: DataFrame) -> DataFrame:
    """``submission_id, claimed_total, total_line``: the parsed line 1."""
    first = report_lines.where(F.col("line_no") == 1)
    trimmed = strip_edge_controls(F.col("line"))
    claim = F.when(is_ascii_digits(trimmed), trimmed.try_cast("bigint"))
    return first.select("submission_id", claim.alias("claimed_total"),
                        F.col("line").alias("total_line"))


def _later_lines(report_lines: DataFrame) -> DataFrame:
    return tokenized(report_lines.where(F.col("line_no") > 1), byte_order_mark_rule=False)


def submission_rows(report_lines: DataFrame) -> DataFrame:
    """``submission_id, line_no, person, item`` for every well-formed line."""
    return _later_lines(report_lines).where(F.col("_n") == 2).select(
        "submission_id", "line_no",
        strip_edge_controls(F.get("_tokens", 0)).alias("person"),
        strip_edge_controls(F.get("_tokens", 1)).alias("item"))


def malformed_lines(report_lines: DataFrame) -> DataFrame:
    """``submission_id, line_no, line`` for later lines that do not parse."""
    return _later_lines(report_lines).where(F.col("_n") != 2).select(
        "submission_id", "line_no", "line")
