"""Small operators: semi and anti joins on requests, ranked counts, and the
text reader checked by writing the lines table out as files."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from cellarmatch.operators import counts
from cellarmatch.operators.allocate import allocate, rejected_requests
from cellarmatch.operators.award import award_items
from cellarmatch.operators.cap import cap_per_person, over_cap_persons
from cellarmatch.plans.common import requests
from cellarmatch.session import Stages
from cellarmatch.sources.wish_text import parse_request_lines, read_wish_files
from tests.helpers import requests_df


def test_removing_rejected_rows_leaves_the_allocation(spark, odd_dir):
    r = requests(spark, odd_dir)
    awards = award_items(r)
    alloc = cap_per_person(awards)
    left = counts.remove_requests(r, rejected_requests(r, awards, alloc))
    assert sorted(map(tuple, left.collect())) == sorted(map(tuple, allocate(r).collect()))


def test_requests_for_selects_rows_of_keys(spark):
    r = requests_df(spark, "A:x B:x C:y A:z A:w A:v A:u")
    contested = counts.contested_items(r)
    assert sorted(x.seq for x in counts.requests_for(r, contested, "item").collect()) == [1, 2]
    over = over_cap_persons(award_items(r))
    assert sorted(x.person for x in counts.requests_for(r, over, "person").collect()) == ["A"] * 5


def test_count_by_orders_largest_first_then_key(spark):
    r = requests_df(spark, "b:x a:x c:y a:y b:z")
    got = [(x.person, x.n) for x in counts.count_by(r, "person").collect()]
    assert got == [("a", 2), ("b", 2), ("c", 1)]


def test_with_list_length_and_demand(spark):
    r = requests_df(spark, "A:x A:x B:x")
    ll = {x.seq: x.list_len for x in counts.with_list_length(r).collect()}
    assert ll == {1: 2, 2: 2, 3: 1}
    d = {x.seq: x.demand for x in counts.with_demand(r, counts.item_demand(r)).collect()}
    assert d == {1: 3, 2: 3, 3: 3}


def test_wish_files_round_trip(spark, scratch, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "wish_lines.parquet"))
    by_file = {}
    for row in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(row.file_name, []).append(row.line)
    root = os.path.join(scratch, "files")
    for name, rows in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        read = read_wish_files(spark, os.path.join(root, "*", "*", "*"))
        prefix = "file:" + root + "/"
        read = read.withColumn("file_name", F.expr(f"substring(file_name, {len(prefix) + 1})"))
        got = sorted(map(tuple, parse_request_lines(read).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted(map(tuple, parse_request_lines(lines).collect()))
    assert got == want


def test_stage_tables_free_their_shuffles(spark):
    def shuffle_files() -> int:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))

    before = shuffle_files()
    with Stages(spark) as stages:
        table = stages.write(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
        deadline = time.monotonic() + 20  # files are removed in the background
        while shuffle_files() > before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert shuffle_files() <= before
        assert table.count() == 7
