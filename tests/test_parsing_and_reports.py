"""Line parsing, the quarantine, the report format and allocation checks."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from cellarmatch.operators.audit import validate_allocation
from cellarmatch.operators.submissions import validate_submissions
from cellarmatch.sources.reports import claimed_totals, submission_rows
from cellarmatch.sources.publish import current
from cellarmatch.sources.sinks import report_lines, write_report
from cellarmatch.sources.wish_text import (dropped_request_lines, parse_request_lines,
                                           read_wish_files)
from tests.helpers import requests_df

LINES = [
    ("A\tw1", ("A", "w1")),
    ("B\t\tw2", ("B", "w2")),
    ("\tC\tw3\t", ("C", "w3")),
    (" D \t w4\x0b", ("D", "w4")),
    ("G\t ", ("G", "")),
    ('"H"\tw,6', ('"H"', "w,6")),
    ("K\tw9\xa0", ("K", "w9\xa0")),
    ("L\tw10\t\r", ("L", "w10")),
    ("E", None),
    ("I w7", None),
    ("", None),
    ("\t\t", None),
    ("F\tw5\tx", None),
    ("J\tw8\t ", None),
]


def lines_df(spark, lines, file_name="f.tsv", first_line=2):
    rows = [(file_name, first_line + i, line) for i, (line, _) in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_parse_keeps_exactly_two_token_lines(spark):
    df = lines_df(spark, LINES)
    parsed = {r.line_no: (r.person, r.item) for r in parse_request_lines(df).collect()}
    for i, (_, want) in enumerate(LINES):
        assert parsed.get(2 + i) == want, LINES[i]


def test_dropped_lines_reasons_cover_the_rest(spark):
    df = lines_df(spark, LINES)
    dropped = {r.line_no: (r.tokens, r.reason) for r in dropped_request_lines(df).collect()}
    assert dropped[2 + 8] == (1, "too_few")
    assert dropped[2 + 9] == (1, "too_few")
    assert dropped[2 + 10] == (0, "blank")
    assert dropped[2 + 11] == (0, "blank")
    assert dropped[2 + 12] == (3, "too_many")
    assert dropped[2 + 13] == (3, "too_many")
    assert len(dropped) + parse_request_lines(df).count() == len(LINES)


def test_byte_order_mark_only_on_line_one(spark):
    rows = [("f", 1, "﻿A\tx"), ("f", 2, "﻿B\ty")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r.person for r in parse_request_lines(df).collect()}
    assert got == {1: "A", 2: "﻿B"}


def test_read_wish_files_numbers_lines_across_splits(spark, scratch):
    folder = os.path.join(scratch, "intake")
    os.makedirs(folder)
    expected = []
    for f, n in (("b.tsv", 4000), ("a.tsv", 30), ("c.tsv", 1)):
        lines = [f"p{i % 97}\tw{i}" for i in range(n)]
        with open(os.path.join(folder, f), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        expected += [(f, i + 1, line) for i, line in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_wish_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in got) == sorted(expected)


def test_report_lines_sorted_by_person_in_binary_order(spark, scratch):
    alloc = requests_df(spark, "p2:a p10:c p10:b")
    lines = report_lines(alloc).orderBy("line_no").collect()
    assert [x.line for x in lines] == ["3", "p10\tb", "p10\tc", "p2\ta"]
    path = os.path.join(scratch, "report")
    write_report(report_lines(alloc), path)
    path = current(spark, path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    text = "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in parts)
    assert text == "3\np10\tb\np10\tc\np2\ta\n"


def test_empty_report_is_a_single_zero(spark):
    empty = spark.createDataFrame([], "seq long, person string, item string")
    assert [(x.line_no, x.line) for x in report_lines(empty).collect()] == [(1, "0")]


def violations_of(spark, alloc_spec, claimed=None):
    r = requests_df(spark, "A:a A:b A:c A:d B:a")
    alloc = requests_df(spark, alloc_spec)
    claim = None if claimed is None else spark.createDataFrame([(claimed,)], "n long")
    return {x.check: x.violations for x in validate_allocation(alloc, r, 3, claim).collect()}


def test_each_planted_violation_is_found(spark):
    assert violations_of(spark, "A:a B:a")["sold_twice"] == 1
    assert violations_of(spark, "A:a A:b A:c A:d")["over_cap"] == 1
    assert violations_of(spark, "B:b")["unrequested"] == 1
    assert violations_of(spark, "A:a", claimed=2)["total"] == 1
    assert violations_of(spark, "A:a A:b", claimed=2) == {
        "sold_twice": 0, "over_cap": 0, "unrequested": 0, "total": 0}


def test_submission_total_line_parsing(spark):
    rows = [(1, 1, " 12\r"), (2, 1, "total: 749"), (3, 1, "2235.0"), (4, 1, "n/a"), (5, 1, ""),
            (6, 1, "007"), (1, 2, "A\tx"), (1, 3, "A x"), (1, 4, "\tB\ty\t\r")]
    df = spark.createDataFrame(rows, "submission_id long, line_no long, line string")
    totals = {r.submission_id: r.claimed_total for r in claimed_totals(df).collect()}
    assert totals == {1: 12, 2: None, 3: None, 4: None, 5: None, 6: 7}
    parsed = sorted((r.line_no, r.person, r.item) for r in submission_rows(df).collect())
    assert parsed == [(2, "A", "x"), (4, "B", "y")]
    assert df.where(F.col("line_no") > 1).count() == 3


def test_verdicts_are_put_together_without_a_chain_of_joins(spark, capsys):
    lines = spark.createDataFrame([(1, 1, "2"), (1, 2, "ann\tx"), (1, 3, "bob\ty"), (2, 1, "none")],
                                  "submission_id long, line_no long, line string")
    verdicts = validate_submissions(lines, requests_df(spark, "ann:x ann:x bob:z"))
    verdicts.explain()
    assert len(re.findall("Join", capsys.readouterr().out)) == 1  # with the requested pairs
    assert sorted(map(tuple, verdicts.collect())) == [(1, 2, 2, 0, 0, 0, 1, True, False), (2, None, 0, 0, 0, 0, 0, False, False)]
