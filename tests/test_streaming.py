"""Streaming jobs fed in several batches, stopped and resumed, end where the
batch jobs end."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cellarmatch.operators.allocate import allocate
from cellarmatch.operators.counts import item_demand
from cellarmatch.operators.submissions import validate_submissions
from cellarmatch.sources.feeds import clean_requests, null_id_rows
from cellarmatch.sources.publish import current
from cellarmatch.sources.wish_text import dropped_request_lines, parse_request_lines, read_wish_files
from cellarmatch.streaming import jobs, pipelines
from tests.oracle import rows_of


def split_table(src: str, folder: str, stem: str, parts: int, shuffle_seed: int = 3):
    """Write the rows of ``src`` as ``parts`` files in a shuffled order; a
    redelivered seq may land in different files."""
    table = pq.read_table(src)
    import numpy as np
    order = np.random.default_rng(shuffle_seed).permutation(table.num_rows)
    table = table.take(order)
    step = -(-table.num_rows // parts)
    names = []
    for k in range(parts):
        name = os.path.join(folder, f"{stem}-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), name)
        names.append(name)
    return names


def same(a, b):
    assert sorted(rows_of(a)) == sorted(rows_of(b))


@pytest.fixture()
def feed(scratch, small_dir):
    """The wishes feed split into 4 files; the source folder gets 2 of them
    first and the rest after the first run."""
    staged = os.path.join(scratch, "staged")
    source = os.path.join(scratch, "source")
    os.makedirs(staged)
    os.makedirs(source)
    names = split_table(os.path.join(small_dir, "wishes.parquet"), staged, "wishes", 4)
    return staged, source, names


def deliver(names, source, which):
    for n in which:
        os.link(names[n], os.path.join(source, os.path.basename(names[n])))


def test_ingest_wishes_resumes_without_loss_or_duplicates(spark, scratch, feed, small_dir):
    staged, source, names = feed
    out, bad, ckpt = (os.path.join(scratch, x) for x in ("requests", "quarantine", "ckpt"))
    deliver(names, source, [0, 1])
    pipelines.ingest_wishes(spark, source, "wishes-*.parquet", out, bad, ckpt, max_files_per_trigger=1)
    deliver(names, source, [2, 3])
    pipelines.ingest_wishes(spark, source, "wishes-*.parquet", out, bad, ckpt, max_files_per_trigger=1)
    pipelines.ingest_wishes(spark, source, "wishes-*.parquet", out, bad, ckpt)
    wishes = spark.read.parquet(os.path.join(small_dir, "wishes.parquet"))
    same(spark.read.parquet(out), clean_requests(wishes))
    same(spark.read.parquet(bad), null_id_rows(wishes))


def test_item_demand_counts_each_seq_once(spark, scratch, feed, small_dir):
    staged, source, names = feed
    table, ckpt = os.path.join(scratch, "demand"), os.path.join(scratch, "ckpt")
    deliver(names, source, [0])
    pipelines.item_demand(spark, source, "wishes-*.parquet", table, ckpt)
    deliver(names, source, [1, 2, 3])
    pipelines.item_demand(spark, source, "wishes-*.parquet", table, ckpt, max_files_per_trigger=1)
    wishes = spark.read.parquet(os.path.join(small_dir, "wishes.parquet"))
    same(spark.read.parquet(current(spark, table)), item_demand(clean_requests(wishes)))


def test_streaming_allocation_equals_batch_allocation(spark, scratch, feed, small_dir):
    staged, source, names = feed
    pub, ckpt = (os.path.join(scratch, x) for x in ("published", "ckpt"))
    deliver(names, source, [0, 1])
    pipelines.allocation(spark, source, "wishes-*.parquet", pub, ckpt, max_files_per_trigger=1)
    deliver(names, source, [2, 3])
    pipelines.allocation(spark, source, "wishes-*.parquet", pub, ckpt, max_files_per_trigger=1)
    wishes = spark.read.parquet(os.path.join(small_dir, "wishes.parquet"))
    same(pipelines.current_allocation(spark, pub), allocate(clean_requests(wishes)))


def test_only_changed_items_are_decided_again(spark, scratch):
    """A batch changes the items it requests and the others on its people's lists."""
    source = os.path.join(scratch, "source")
    pub, ckpt = (os.path.join(scratch, x) for x in ("published", "ckpt"))
    everything = []
    for spec, changed in (("A:a A:b B:b C:c D:d", "abcd"), ("B:e", "be"), ("C:c", "c")):
        new = [(len(everything) + i, *pair.split(":")) for i, pair in enumerate(spec.split())]
        everything += new
        spark.createDataFrame(new, "seq long, person string, item string").coalesce(1).write.mode("append").parquet(source)
        pipelines.allocation(spark, source, "*.parquet", pub, ckpt)
        same(pipelines.current_allocation(spark, pub), allocate(spark.createDataFrame(everything, "seq long, person string, item string")))
        decided = spark.read.parquet(f"{current(spark, pub)}/changed")
        assert sorted(r.item for r in decided.collect()) == list(changed)


def test_wish_files_stream_like_the_batch_read(spark, scratch):
    # Made-up wishes: mixed line ends, blank and broken lines, a byte-order mark, an empty file.
    files = {"b 0/wishes-2.tsv": "\ufeffann\tw1\r\n\r\nbob\tw1\rbad line\r\ncy\tw2", "b 0/wishes-10.tsv": "ann\tw3\n" * 900,
             "a+/late.tsv": "\n\tdee\t\tw9\n", "a+/empty.tsv": ""}
    staged, source, output, ckpt = (os.path.join(scratch, x) for x in ("staged", "source", "out", "ckpt"))
    for name, text in files.items():
        for folder in (staged, source):
            os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(staged, name), "w", newline="", encoding="utf-8") as file:
            file.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        for batch in (["a+/late.tsv", "b 0/wishes-10.tsv"], [], ["b 0/wishes-2.tsv", "a+/empty.tsv"]):
            for name in batch:
                os.link(os.path.join(staged, name), os.path.join(source, name))
            pipelines.ingest_wish_files(spark, source, output, ckpt, max_files_per_trigger=1)
        lines = read_wish_files(spark, staged)
        same(pipelines.wish_file_rows(spark, output), parse_request_lines(lines, byte_order_mark_rule=False))
        same(pipelines.wish_file_rows(spark, output, "dropped"), dropped_request_lines(lines, byte_order_mark_rule=False))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {(r.file_name, r.line_no): r.person for r in pipelines.wish_file_rows(spark, output).collect()}
    assert len(found) == 904 and found["b 0/wishes-2.tsv", 5] == "cy" and found["a+/late.tsv", 2] == "dee"


def test_wish_lines_stream_in_any_order(spark, scratch, small_dir):
    staged, source = os.path.join(scratch, "staged"), os.path.join(scratch, "source")
    os.makedirs(staged)
    os.makedirs(source)
    names = split_table(os.path.join(small_dir, "wish_lines.parquet"), staged, "lines", 3)
    out, bad, ckpt = (os.path.join(scratch, x) for x in ("parsed", "dropped", "ckpt"))
    deliver(names, source, [2])
    pipelines.ingest_wish_lines(spark, source, "lines-*.parquet", out, bad, ckpt)
    deliver(names, source, [0, 1])
    pipelines.ingest_wish_lines(spark, source, "lines-*.parquet", out, bad, ckpt)
    lines = spark.read.parquet(os.path.join(small_dir, "wish_lines.parquet"))
    same(spark.read.parquet(out), parse_request_lines(lines))
    same(spark.read.parquet(bad), dropped_request_lines(lines))


def test_submission_verdicts_follow_late_lines(spark, scratch, mid_dir):
    staged, source = os.path.join(scratch, "staged"), os.path.join(scratch, "source")
    os.makedirs(staged)
    os.makedirs(source)
    names = split_table(os.path.join(mid_dir, "report_lines.parquet"), staged, "report", 3)
    lines_table, verdicts, ckpt = (os.path.join(scratch, x) for x in ("lines", "verdicts", "ckpt"))
    r = clean_requests(spark.read.parquet(os.path.join(mid_dir, "wishes.parquet")))
    deliver(names, source, [1])
    pipelines.validate_stream(spark, source, "report-*.parquet", r, lines_table, verdicts, ckpt)
    deliver(names, source, [0, 2])
    pipelines.validate_stream(spark, source, "report-*.parquet", r, lines_table, verdicts, ckpt,
                              max_files_per_trigger=1)
    report = spark.read.parquet(os.path.join(mid_dir, "report_lines.parquet"))
    same(pipelines.current_verdicts(spark, verdicts), validate_submissions(report, r))


def test_a_replaced_table_is_read_anew(spark, scratch, small_dir):
    wishes = spark.read.parquet(os.path.join(small_dir, "wishes.parquet"))
    for rows in (wishes.where("seq % 2 = 0"), wishes.where("seq % 2 = 1")):
        rows.repartition(2).write.mode("overwrite").parquet(os.path.join(scratch, "wishes.parquet"))
        for _ in range(2):  # the second run finds nothing new
            same(jobs.stream_ingest_wishes(spark, scratch), clean_requests(rows))
