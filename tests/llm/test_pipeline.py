"""All stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES


def test_stages_keep_other_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    # Columns named like the stages' own, and one with a dot.
    docs = docs.withColumns({name: F.lit("x") for name in ("_body", "_first", "row", "id", "body", "found")}).withColumn("a.b", F.lit(1))
    columns, before = docs.columns, docs.count()
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
        before = docs.count()
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(ids) == before
    packed = STAGES[-1][1](spark, docs, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_stages_take_empty_tables(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    for _, stage in STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.collect() == []
