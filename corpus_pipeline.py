"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir), works on all rows that the stage before
kept, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmatch.llm.leaks import find_leaks
from cellarmatch.llm.near_documents import one_of_each_group
from cellarmatch.llm.near_lines import drop_near_lines
from cellarmatch.llm.packing import pack_documents, word_tokenizer
from cellarmatch.llm.quality import is_clean, score_quality
from cellarmatch.session import materialize
from cellarmatch.sources.tables import read_table


def keep_clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are neither noise nor abuse."""
    return score_quality(docs, read_table(spark, data_dir, "labels")).where(is_clean()).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has. Those that lose all their
    words with them go."""
    cut = drop_near_lines(docs).where((F.col("found.n_removed") == 0) | F.col("found.text").rlike(r"\S"))
    row = F.col("row").withField("text", F.col("found.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("found.text").cast(docs.schema["n_chars"].dataType))
    return cut.select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).where("found.n_hit = 0").select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in pieces, and each piece's place in a sequence."""
    packed = pack_documents(docs, word_tokenizer(), carry=["doc_id"])
    return packed.select("row.doc_id", *[c for c in packed.columns if c != "row"])


STAGES = [
    ("quality", keep_clean_documents),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaked_documents),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result before the next."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
