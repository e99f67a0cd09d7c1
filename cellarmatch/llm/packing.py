"""Tokenize documents and pack them into training sequences of fixed size.

A document becomes its token ids and a closing id 0. Documents longer than a
sequence are cut into full pieces and a last shorter one; nothing else is cut.
Pieces are then placed so that few sequences are needed.

Only the histogram of piece lengths, one number for each length up to the
capacity, reaches the driver. There ``configurations.pack`` decides which lengths
share a sequence and how often. The pieces are placed in parallel: the k-th piece
of a length takes the k-th place that the plan has for this length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from tokenizers import Tokenizer

from cellarmatch.llm.configurations import Configuration, pack
from cellarmatch.llm.rows import slices
from cellarmatch.session import Stages, materialize
from cellarmatch.sources.tables import read_table

CAPACITY = 2048
CLOSING = bytes(4)  # id 0 ends a document
CACHED_WORDS = 400_000  # per Python worker; about 200 bytes each
COMMON_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:;=?@]*)")
# str.split() also parts at these four control characters, which have token ids of their own.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# The vocabulary spells bytes as characters: those that do not print, in order, as U+0100 on.
SPELLING = dict(zip([*range(33), *range(127, 161), 173], range(256, 324)))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encode text word by word, remembering the ids of words seen before.

    The tokenizer drops white space and never joins across it, so the ids of a
    text are those of its words in order. Most words of a corpus are repeats.
    It also folds case and parts letters from punctuation, so a new word of Latin
    letters goes to the vocabulary's merges at once, without those two steps.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text and the closing one; a null text has only that."""
        split = [split_words(t or "") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        other = []
        for word in {w for words in split for w in words if w not in self.known}:
            if parts := COMMON_WORD.fullmatch(word.lower()):
                self.known[word] = self._merged(parts[1]) + self._merged(parts[2])
            else:
                other.append(word)
        for word, got in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = _packed(got.ids)
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)) + CLOSING, dtype="<u4")

    def _merged(self, part: str) -> bytes:
        """The ids of a run of small letters or of punctuation."""
        if part not in self.known:
            spelled = part if part.isascii() else part.encode().decode("latin-1").translate(SPELLING)
            self.known[part] = _packed([t.id for t in self.merges(spelled)])
        return self.known[part]


def split_words(text: str) -> list[str]:
    """The words of a text, parted where the tokenizer sees white space."""
    return WORD.findall(text) if any(c in text for c in NOT_SPACE) else text.split()


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary."""
    return WordEncoder(path)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, text: str = "text",
               carry: list[str] | None = None, ids: bool = True) -> DataFrame:
    """One row per piece: the document's ``carry`` columns in ``row``, and piece,
    start, length, ids_crc32 and, if asked for, ids.

    ``part`` and ``nth`` number the pieces of each length: ``nth`` counts them
    within the task ``part``. They hold for one run of the task, so the result
    has to be written before it is used twice.
    """
    carry = docs.columns if carry is None else carry
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
                         F.col(text).alias("value"))
    schema = StructType([source.schema["row"]])
    for name, kind in (("piece", IntegerType()), ("start", LongType()), ("length", LongType()),
                       ("ids_crc32", LongType()), ("part", IntegerType()), ("nth", LongType())):
        schema = schema.add(name, kind)
    if ids:
        schema = schema.add("ids", ArrayType(IntegerType()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            row, value = batch.column("row"), batch.column("value")
            for lo, hi in slices(value):
                of, places, crcs, nth, kept = [], [], [], [], []
                for i, got in enumerate(encode(value.slice(lo, hi - lo).to_pylist()), lo):
                    for k, start in enumerate(range(0, len(got), capacity)):
                        piece = got[start:start + capacity]
                        of.append(i)
                        places.append((k, start, len(piece)))
                        crcs.append(zlib.crc32(piece))
                        nth.append(seen[len(piece)])
                        seen[len(piece)] += 1
                        if ids:
                            kept.append(piece)
                k, start, length = np.array(places, dtype=np.int64).reshape(-1, 3).T
                columns = [row.take(pa.array(of, pa.int64())), pa.array(k.astype(np.int32)), pa.array(start),
                           pa.array(length), pa.array(crcs, pa.int64()),
                           pa.array(np.full(len(of), part, dtype=np.int32)), pa.array(nth, pa.int64())]
                if ids:
                    flat = np.concatenate(kept).astype(np.int32)
                    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return source.mapInArrow(run, schema)


def _places(plan: dict[Configuration, int]) -> dict[str, np.ndarray]:
    """The plan by length: from the ``first``-th piece of ``length`` on, ``each``
    pieces go to every sequence from ``sequence`` on, the first at ``offset``.

    It has a row for each configuration and distinct length in it.
    """
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in plan.items():
        offset = 0
        for length in sorted(set(filling), reverse=True):
            each = filling.count(length)
            rows.append((length, taken.get(length, 0), each, sequence, offset))
            taken[length] = taken.get(length, 0) + each * times
            offset += each * length
        sequence += times
    rows.sort()
    table = np.array(rows, dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "first", "each", "sequence", "offset"), table))


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces from ``cut_pieces``."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # capacity rows at most
        histogram[row["length"]] = row["n"]
    # The plan's size depends on the capacity, not on the number of documents.
    places = spark.sparkContext.broadcast(_places(pack(histogram, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        p, length, nth = places.value, length.to_numpy(), nth.to_numpy()
        # Rows are sorted by length, then by first piece: one key orders both.
        wide = int(p["first"].max(initial=0)) + int(nth.max(initial=0)) + 1
        at = np.searchsorted(p["length"] * wide + p["first"], length * wide + nth, side="right") - 1
        over, slot = np.divmod(nth - p["first"][at], p["each"][at])
        return pd.DataFrame({"sequence_id": p["sequence"][at] + over,
                             "offset": p["offset"][at] + slot * length})

    return (pieces.join(counts.select("part", "length", "before"), ["part", "length"])
            .withColumn("at", place("length", F.col("nth") + F.col("before")))
            .select("row", "piece", "start", "length", "ids_crc32",
                    *(["ids"] if "ids" in pieces.columns else []), "at.sequence_id", "at.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, write: Callable[[DataFrame], DataFrame] = materialize, capacity: int = CAPACITY,
                   text: str = "text", carry: list[str] | None = None, ids: bool = True) -> DataFrame:
    """Pack every row of ``docs``; an empty table gives no pieces.

    Returns a row per piece with its place: sequence_id and offset. Null and
    empty texts are pieces of one token. Repeated rows are packed once each. ``write``
    stores the pieces as a table, which the result reads.
    """
    return place_pieces(write(cut_pieces(docs, tokenizer, capacity, text, carry, ids)), capacity)


def word_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with Stages(spark) as stages:
        packed = pack_documents(docs, word_tokenizer(), stages.write, carry=["doc_id"], ids=False)
        return stages.result(packed.select("row.doc_id", "piece", "start", "length", "ids_crc32",
                                           "sequence_id", "offset"))
