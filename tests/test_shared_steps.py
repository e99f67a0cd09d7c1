"""Queries that use requests and awards several times decide them once."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cellarmatch.operators import matching, waiting
from cellarmatch.operators.counts import pairs_of_persons
from cellarmatch.operators.matching import request_edges
from cellarmatch.plans import allocation, improve, profile, text_job
from cellarmatch.plans.common import requests
from tests.helpers import requests_df


@pytest.mark.parametrize("query", [
    "rejected_requests",
    "explain_lost_items",
    "person_outcomes",
    "allocation_run_summary",
])
def test_the_feed_is_not_read_again_for_every_use(spark, scratch, query):
    rows = [(1, "ann", "x"), (2, "bob", "x"), (3, "bob", "y"), (3, "bob", "y")]
    spark.createDataFrame(rows, "seq long, person string, item string").write.parquet(f"{scratch}/wishes.parquet")
    result = getattr(allocation, query)(spark, scratch)
    assert not any("wishes.parquet" in file for file in result.inputFiles())
    assert result.count() == (2 if query == "person_outcomes" else 1)


def shuffles(df) -> int:
    """How many shuffles Spark plans for ``df``."""
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain()
    return len(re.findall(r"(?<!Reused)Exchange (?:hash|range)partitioning", plan.getvalue()))


def feed(spark, scratch):
    rows = [(1, "ann", "x"), (2, "bob", "x"), (3, "bob", "y"), (3, "bob", "y"), (4, "bob", "y")]
    spark.createDataFrame(rows, "seq long, person string, item string").write.parquet(f"{scratch}/wishes.parquet")
    return scratch


def test_one_shuffle_finds_repeated_pairs(spark, scratch):
    result = profile.repeated_pairs(spark, feed(spark, scratch))
    assert shuffles(result) == 1
    assert [tuple(r) for r in result.collect()] == [("bob", "y", 2, 3, 4)]


def test_one_shuffle_lists_the_pairs_that_can_be_sold(spark, scratch):
    edges = request_edges(pairs_of_persons(requests(spark, feed(spark, scratch))))
    assert shuffles(edges) == 1
    assert sorted(map(tuple, edges.collect())) == [("ann", "x", 1, 1), ("bob", "x", 2, 2), ("bob", "y", 3, 2)]


def test_pairs_are_counted_once_for_all_limits(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(matching, "pairs_of_persons", lambda r: calls.append(r) or pairs_of_persons(r))
    assert matching.maximize_evenly(requests_df(spark, "a:x a:y b:x")).count() == 2
    assert len(calls) == 1


def test_refill_gets_only_what_can_still_be_met(spark, scratch, monkeypatch):
    rows = [(i, "ann", f"w{i}") for i in range(4)] + [(4, "bob", "w0"), (5, "bob", "w1")]
    spark.createDataFrame(rows, "seq long, person string, item string").write.parquet(f"{scratch}/wishes.parquet")
    offered, refill = [], improve.refill_ops.refill

    def watched(wanted, sold, cap):
        offered.append(wanted.select("item").intersect(sold.select("item")).count())
        return refill(wanted, sold, cap)

    monkeypatch.setattr(improve.refill_ops, "refill", watched)
    assert tuple(improve.sales_gap_report(spark, scratch).first()) == (4, 4, 4, 4, 1, 4, 0)
    assert offered == [0]


def test_a_waiting_list_looks_at_requests_by_person_once(spark, scratch, monkeypatch):
    lines, number = [], waiting.number_rows
    monkeypatch.setattr(waiting, "number_rows", lambda df, *args: lines.append(shuffles(df)) or number(df, *args))
    r = requests(spark, feed(spark, scratch))
    sold = spark.createDataFrame([(1, "ann", "x"), (3, "bob", "y")], "seq long, person string, item string")
    assert [tuple(x) for x in waiting.waiting_lists(r, sold).collect()] == [("x", 1, "bob", True)]
    assert lines[0] <= 8


def test_text_requests_are_counted_under_short_numbers(spark):
    rows = [("b", 1, "ann\tx"), ("a", 2, "bob\tx"), ("a", 1, "cy\tx")]
    numbered = text_job.numbered_text_requests(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert "string" not in dict(numbered.dtypes)["seq"]
    assert [r.person for r in numbered.orderBy("seq").collect()] == ["cy", "bob", "ann"]
