"""Raw files to report, tables of several files as streams, and crowds that share a list."""

from __future__ import annotations

import os

import pytest

from cellarmatch.operators.allocate import allocate
from cellarmatch.operators.matching import maximize
from cellarmatch.operators.refill import refill
from cellarmatch.plans.text_job import allocate_files_to_report
from cellarmatch.session import Stages, is_folder
from cellarmatch.sources.publish import current
from cellarmatch.sources.wish_text import read_wish_files
from cellarmatch.streaming import jobs
from tests import model


def test_raw_files_of_all_line_ends_give_one_report(spark, scratch):
    # Made-up wishes: a byte-order mark, CRLF, a lone CR, U+2028 in an id, no final line end.
    files = {
        "b/wishes-2.tsv": "﻿ann\tw1\r\nbob\tw1\rbad line\r\ncy\tw 2",
        "b/wishes-10.tsv": "ann\tw3\n\nann\tw4\n",
        "a/empty.tsv": "",
    }
    for name, text in files.items():
        path = os.path.join(scratch, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as file:
            file.write(text)
    requests = [("ann", "w3"), ("ann", "w4"), ("ann", "w1"), ("bob", "w1"), ("cy", "w 2")]
    sold = sorted(r[1:] for r in model.allocate([(i, *r) for i, r in enumerate(requests)]))
    report = os.path.join(scratch, "report")
    for _ in range(2):  # a rerun replaces the report
        got = allocate_files_to_report(spark, os.path.join(scratch, "in"), report).orderBy("line_no").collect()
        assert [r.line for r in got] == [str(len(sold)), *("\t".join(s) for s in sold)]
        newest = current(spark, report)
        written = [line for part in sorted(os.listdir(newest)) if part.startswith("part-")
                   for line in open(os.path.join(newest, part), encoding="utf-8", newline="\n").read().split("\n")[:-1]]
        assert written == [r.line for r in got]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        allocate_files_to_report(spark, os.path.join(scratch, "nothing"), report)


def test_files_go_by_their_own_names(spark, scratch):
    names = ["a b.tsv", "a!b.tsv", "a%20b.tsv", "a+b.tsv", "ä/ö.tsv", "z=1/#?.tsv"]
    for name in names:
        path = os.path.join(scratch, "in +%", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(f"{name}\tw\n")
    lines = read_wish_files(spark, os.path.join(scratch, "in +%"))
    assert sorted((r.file_name, r.line) for r in lines.collect()) == sorted((n, f"{n}\tw") for n in names)
    with open(os.path.join(scratch, "in +%", "ä", "_late.tsv"), "w", encoding="utf-8") as file:
        file.write("ann\tw1\n")
    with pytest.raises(ValueError, match="_late.tsv"):
        read_wish_files(spark, os.path.join(scratch, "in +%"))


def test_stream_reads_a_table_of_part_files(spark, scratch):
    rows = [(i, f"p{i % 5}", f"w{i}", None) for i in range(40)]
    table = os.path.join(scratch, "wishes.parquet")
    feed = spark.createDataFrame(rows, "seq long, person string, item string, received_at timestamp")
    feed.repartition(3).write.parquet(table)
    assert jobs.stream_ingest_wishes(spark, scratch).count() == 40
    feed.limit(1).selectExpr("seq + 1000 as seq", "person", "item", "received_at").write.mode("append").parquet(table)
    assert jobs.stream_ingest_wishes(spark, scratch).count() == 41


def test_many_stranded_items_of_one_crowd_sell_in_few_searches(spark):
    items = 32
    rows = [(p * items + i, f"p{p:03d}", f"w{i:02d}") for p in range(items) for i in range(items)]
    requests = spark.createDataFrame(rows, "seq long, person string, item string")
    best = maximize(requests, requests.limit(0), cap=1)
    assert best.sold == items and best.searches <= 10


def test_identical_lists_refill_one_person_a_round(spark):
    rows = [(p * 24 + i, f"p{p}", f"w{i:02d}") for p in range(8) for i in range(24)]
    requests = spark.createDataFrame(rows, "seq long, person string, item string")
    got = refill(requests, allocate(requests)).collect()
    assert sorted((r.seq, r.person, r.item, r.round) for r in got) == sorted(model.refill(rows))


def test_stage_tables_are_removed(spark):
    with Stages(spark) as stages:
        kept = stages.result(stages.write(spark.range(10)))
        assert is_folder(spark, stages.root)
    assert not is_folder(spark, stages.root)
    assert kept.count() == 10
