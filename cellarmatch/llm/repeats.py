"""Cut passages that occur more than once in a corpus out of its documents.

A passage repeats if a window of ``size`` consecutive words starts in two places,
of one document or of two. Windows are found and located in three steps:

1. Among the short word runs inside a window, the one with the smallest hash is the
   window's *anchor*. Equal windows have equal anchors, and neighbouring windows
   mostly share theirs, so counting anchors costs a fraction of counting windows.
   Only *stretches* of text whose anchor recurs can repeat.
2. The windows of these stretches are counted by hash, which confirms the passages.
3. Stretches and confirmed windows are sharded by anchor. Each shard compiles the
   passages into Aho-Corasick automata, which find all their occurrences in the
   stretches. So no document has to pass through automata of passages it lacks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cellarmatch.llm.words import Words, split_words
from cellarmatch.session import Stages
from cellarmatch.sources.tables import read_table

ANCHOR = 8         # words in an anchor
SHARD = 2000       # stretches with one anchor in one group
AUTOMATON = 1000   # stretches searched with one automaton


def stretches(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor, in all texts: the text, the first
    window's word, the number of windows, the anchor, and whether a window of the run
    is seen again in these texts."""
    start, text = words.run_starts(size)
    if not len(start):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    anchor = min(ANCHOR, size)
    lowest, span = words.runs(anchor), 1
    while span < size - anchor + 1:  # smallest of 1, 2, 4, ... runs from each word on
        step = min(span, size - anchor + 1 - span)
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
        span += step
    value = lowest[start]
    begins = np.ones(len(start), dtype=bool)
    begins[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    first = np.flatnonzero(begins)

    whole = words.runs(size)[start]
    order = np.argsort(whole, kind="stable")
    same = whole[order][1:] == whole[order][:-1]
    again = np.zeros(len(start), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return (text[first], start[first], np.diff(np.append(first, len(start))), value[first],
            np.logical_or.reduceat(again, first))


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    """A row per stretch: its document, anchor and place among the document's stretches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc")
            for lo, words in split_words(batch.column("text")):
                text, first, _, anchor, again = stretches(words, size)
                yield pa.RecordBatch.from_arrays(
                    [doc.take(pa.array(text + lo)), pa.array(anchor.view(np.int64)),
                     pa.array((first - words.first[text]).astype(np.int32)), pa.array(1 + again.astype(np.int32))],
                    ["doc", "anchor", "first", "seen"])

    return docs.select("doc", "text").mapInArrow(run, "doc long, anchor long, first int, seen int")


def _suspects(docs: DataFrame, doubtful: DataFrame, keep_text: bool) -> DataFrame:
    """All documents with their number of words and a digest of them. The text stays
    with those that have doubtful stretches, or with all if asked for."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, number, digests, kept = batch.column("places"), [], [], []
            for text, place in zip(batch.column("text"), places):
                text = text.as_py()
                words = (text or "").encode("utf-8", "replace").split()
                number.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                kept.append(text if keep_text or place.is_valid else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("id"), pa.array(kept, pa.string()), places,
                 pa.array(number, pa.int64()), pa.array(digests, pa.string())], schema.names)

    source = docs.join(doubtful, "doc", "left").select("doc", "id", "text", "places")
    schema = StructType([*source.schema, StructField("n_words", LongType()), StructField("sha256", StringType())])
    return source.mapInArrow(run, schema)


def _chosen(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, Words, list[tuple[int, int, int, int, int]]]]:
    """Stretches of a batch of suspects that are in their list of places, as (text,
    first word, windows, anchor, groups)."""
    wanted = [{p["first"]: p["groups"] for p in places} for places in batch.column("places").to_pylist()]
    for lo, words in split_words(batch.column("text")):
        text, first, number, anchor, _ = stretches(words, size)
        place = first - words.first[text]
        yield lo, words, [(t, f, n, a, wanted[lo + t][p]) for t, f, n, a, p in zip(
            text.tolist(), first.tolist(), number.tolist(), anchor.view(np.int64).tolist(), place.tolist())
            if p in wanted[lo + t]]


def _windows(suspects: DataFrame, size: int) -> DataFrame:
    """Anchor, groups of the anchor and hash of each window that two places share.

    Hashes travel as one array for a stretch, which takes half the space of rows.
    Those of an anchor with several groups are dealt out by the hash itself.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, chosen in _chosen(batch, size):
                whole = words.runs(size).view(np.int64)
                rows = []
                for _, first, number, anchor, groups in chosen:
                    some = whole[first:first + number]
                    part = some % groups
                    rows += [(anchor, groups, p, some[part == p]) for p in (np.unique(part) if groups > 1 else (0,))]
                ends = np.cumsum([0] + [len(r[3]) for r in rows]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([whole[:0]] + [r[3] for r in rows])))],
                    ["anchor", "groups", "part", "windows"])

    stretch = suspects.select("text", "places").mapInArrow(run, "anchor long, groups long, part long, windows array<long>")
    return (stretch.repartition("anchor", "part").select("anchor", "part", "groups", F.explode("windows").alias("window"))
            .groupBy("anchor", "part", "groups", "window").agg(F.count("*").alias("n")).where("n > 1"))


def _texts(suspects: DataFrame, size: int) -> DataFrame:
    """The words of every doubtful stretch, joined by one space."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc")
            for lo, words, chosen in _chosen(batch, size):
                data = words.data.tobytes()
                said = [b" ".join(data[words.start[f]:words.end[f + n + size - 2]].split()) for _, f, n, _, _ in chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c[3] for c in chosen], pa.int64()), pa.array([c[4] for c in chosen], pa.int64()),
                     doc.take(pa.array([lo + c[0] for c in chosen], pa.int64())),
                     pa.array([c[1] - int(words.first[c[0]]) for c in chosen], pa.int32()),
                     pa.array(said, pa.binary()).cast(pa.string())], ["anchor", "groups", "doc", "first", "words"])

    return suspects.select("doc", "text", "places").mapInArrow(run, "anchor long, groups long, doc long, first int, words string")


def locate(texts: list[bytes], passages: set[bytes]) -> list[list[tuple[int, int]]]:
    """Word ranges in each text that the passages cover, by one automaton."""
    automaton = ahocorasick.Automaton()
    for passage in passages:
        automaton.add_word(f" {passage.decode('latin-1')} ", passage.count(b" ") + 1)
    if not passages:
        return [[] for _ in texts]
    automaton.make_automaton()
    found = []
    for text in texts:
        spaced = b" %b " % text
        ends = list(automaton.iter(spaced.decode("latin-1")))
        ranges: list[tuple[int, int]] = []
        if ends:
            spaces = np.cumsum(np.frombuffer(spaced, np.uint8) == 0x20)
            for low, high in sorted((int(spaces[e]) - 1 - n, int(spaces[e]) - 1) for e, n in ends):
                if ranges and low <= ranges[-1][1]:
                    ranges[-1] = ranges[-1][0], max(high, ranges[-1][1])
                else:
                    ranges.append((low, high))
        found.append(ranges)
    return found


def _search(texts: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Word ranges of documents that confirmed windows cover."""
    groups = F.pmod(F.xxhash64("doc"), "groups")
    shards = (windows.select("anchor", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "window",
                             F.lit(None).cast("long").alias("doc"), F.lit(0).alias("first"), F.lit("").alias("words"))
              .unionAll(texts.select("anchor", groups.alias("group"), F.lit(None).cast("long"), "doc", "first", "words"))
              .repartition("anchor", "group")
              .sortWithinPartitions("anchor", "group", F.col("doc").asc_nulls_first()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        confirmed, last = np.zeros(0, np.int64), None
        for batch in batches:
            anchors, groups = (np.asarray(batch.column(c)) for c in ("anchor", "group"))
            if last != (anchors[0], groups[0]):
                confirmed = confirmed[:0]
            window = batch.column("window")
            known = np.concatenate([confirmed, np.asarray(window.drop_null())])
            last = anchors[-1], groups[-1]
            # The last group may go on in the next batch and needs its windows there.
            tail = np.flatnonzero((anchors == last[0]) & (groups == last[1]))[0]
            going_on = np.asarray(window.slice(tail).drop_null())
            confirmed = np.concatenate([confirmed, going_on]) if tail == 0 else going_on
            some = batch.filter(batch.column("doc").is_valid())
            for at in range(0, some.num_rows, AUTOMATON):
                yield _located(some.slice(at, AUTOMATON), known, size)

    return shards.mapInArrow(run, "doc long, low int, high int")


def _located(batch: pa.RecordBatch, confirmed: np.ndarray, size: int) -> pa.RecordBatch:
    texts, passages = [], set()
    for _, words in split_words(batch.column("words")):
        start, text = words.run_starts(size)
        good = np.isin(words.runs(size)[start].view(np.int64), confirmed)
        data = words.data.tobytes()
        texts += [data[a:b] for a, b in zip(words.offset[:-1], words.offset[1:])]
        start, text = start[good], text[good]
        breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(text) != 0)) + 1
        for run in np.split(start, breaks) if len(start) else ():
            passages.add(data[words.start[run[0]]:words.end[run[-1] + size - 1]])
    docs, firsts = batch.column("doc").to_pylist(), batch.column("first").to_pylist()
    rows = [(d, f + low, f + high) for d, f, ranges in zip(docs, firsts, locate(texts, passages)) for low, high in ranges]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
        (pa.int64(), pa.int32(), pa.int32()))], ["doc", "low", "high"])


def _cut(suspects: DataFrame, ranges: DataFrame, keep_text: bool) -> DataFrame:
    """Number of words, of those removed, and a digest and if asked for the text of the rest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests, texts = [], [], []
            for row in zip(*(batch.column(c) for c in ("text", "cuts", "sha256"))):
                text, cuts, digest = (value.as_py() for value in row)
                count = 0
                if cuts or keep_text:
                    words = np.array((text or "").encode("utf-8", "replace").split(), dtype=object)
                    keep = np.ones(len(words), dtype=bool)
                    for cut in cuts or ():
                        keep[cut["low"]:cut["high"]] = False
                    left = b" ".join(words[keep])
                    count, digest = int((~keep).sum()), hashlib.sha256(left).hexdigest()
                    text = left.decode() if text is not None else None
                removed.append(count)
                digests.append(digest)
                texts.append(text if keep_text else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array(removed, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(texts, pa.string())], schema.names)

    source = suspects.join(ranges.groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("cuts")), "doc", "left")
    schema = StructType([source.schema["id"], StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept_sha256", StringType()), StructField("text", StringType())])
    return source.select("id", "text", "n_words", "sha256", "cuts").mapInArrow(run, schema)


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 50,
                keep_text: bool = True) -> DataFrame:
    """Remove every word inside a window of ``size`` words that starts elsewhere too.

    Windows are judged on the input, so all copies of a passage go. Returns a row for
    every row of ``docs``: id, n_words, n_removed, kept_sha256 and text, the words
    left joined by one space (null without ``keep_text``, and for a null text).
    Words are what white space separates. Repeated rows repeat each other's text.
    """
    docs = docs.select(F.xxhash64(doc_id, text).alias("doc"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    with Stages(docs.sparkSession) as stages:
        anchors = _anchors(docs, size)
        recurring = (anchors.groupBy("anchor").agg(F.sum("seen").alias("seen")).where("seen > 1")
                     .select("anchor", F.ceil(F.col("seen") / SHARD).alias("groups")))
        doubtful = (anchors.join(recurring, "anchor").groupBy("doc")
                    .agg(F.collect_set(F.struct("first", "groups")).alias("places")))
        suspects = stages.write(_suspects(docs, doubtful, keep_text))
        some = suspects.where("places is not null")
        ranges = _search(_texts(some, size), _windows(some, size), size)
        return stages.result(_cut(suspects, ranges, keep_text))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words that occur twice are gone."""
    cut = cut_repeats(read_table(spark, data_dir, "documents"), size=35, keep_text=False)
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
