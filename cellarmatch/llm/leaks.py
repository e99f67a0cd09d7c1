"""Find benchmark passages in documents.

Documents and benchmark items are normalised alike: A-Z lower-cased, everything
but ASCII letters, digits and non-ASCII characters taken as a gap between words.
Every 10 consecutive words of an item are a window; a shorter item is one window.
All windows go into one Aho-Corasick automaton, and each document is scanned once.

A benchmark is a list that people curate, so its windows are sent to every worker
whole. Should it outgrow ``PART_CHARS``, it is scanned for in parts, one pass over
the documents each, and the findings are merged.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from cellarmatch.llm.rows import annotate, struct_of
from cellarmatch.sources.tables import read_table

WINDOW = 10
PART_CHARS = 8_000_000  # of windows in one automaton; it takes about 100 bytes for each

FOUND = (StructType().add("n_words", LongType()).add("n_hit", LongType())
         .add("items", ArrayType(StringType()))
         .add("word_ranges", ArrayType(LongType())))

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # in the original, with A-Z
_NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                for b in range(256))


def normalise(text: str | None) -> bytes:
    """Words with one space before, between and after them; a single space if none."""
    words = (text or "").encode("utf-8", "replace").translate(_NORMAL).split()
    return b" %b " % b" ".join(words) if words else b" "


def windows(text: str | None, length: int = WINDOW) -> set[bytes]:
    """Each run of ``length`` words, or all words of a shorter text."""
    words = normalise(text).split()
    return {b" %b " % b" ".join(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


@lru_cache(maxsize=1)
def _automaton(key: str, patterns: Broadcast) -> ahocorasick.Automaton:
    """Built once per Python worker; ``key`` names the benchmark part."""
    found = ahocorasick.Automaton()
    for window, items in patterns.value.items():
        found.add_word(window.decode("latin-1"), (window.count(b" ") - 1, items))
    if len(found):
        found.make_automaton()
    return found


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, which of them are inside a window, and the items found."""
    normal = normalise(text)
    n_words = normal.count(b" ") - 1
    # One character for each byte, so positions in the two agree.
    found = list(automaton.iter(normal.decode("latin-1"))) if len(automaton) and n_words else []
    hit = np.zeros(max(n_words, 0) + 1, dtype=np.int64)
    if found:
        spaces = np.cumsum(np.frombuffer(normal, np.uint8) == 0x20)
        past = spaces[[end for end, _ in found]] - 1
        np.add.at(hit, past - [size for _, (size, _) in found], 1)
        np.add.at(hit, past, -1)
    return max(n_words, 0), np.cumsum(hit)[:-1] > 0, {i for _, (_, items) in found for i in items}


def _ranges(hit: np.ndarray) -> list[int]:
    """Starts and ends of the runs of true values, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).tolist()


def char_spans(text: str, word_ranges: list[int]) -> list[tuple[int, int]]:
    """Code-point spans in the original text for ranges of word numbers."""
    words = [m.span() for m in WORD.finditer(text)]
    return [(words[a][0], words[b - 1][1]) for a, b in zip(word_ranges[::2], word_ranges[1::2])]


def _parts(items: DataFrame, item_id: str, text: str) -> Iterator[dict[bytes, list[str]]]:
    part: dict[bytes, list[str]] = {}
    size = 0
    for item, value in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        for window in windows(value):
            part.setdefault(window, []).append(item)
            size += len(window)
        if size > PART_CHARS:
            yield part
            part, size = {}, 0
    yield part


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", carry: list[str] | None = None,
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every row of ``docs``: its ``carry`` columns in ``row``, and in ``found``
    the number of words, of words inside an item's window, the ids of the items
    found (sorted as strings) and the hit words as ranges of word numbers.

    Null texts have no words. An item with a null id is found as ``null``. Without
    items nothing is hit.
    """
    carry = docs.columns if carry is None else carry
    context = docs.sparkSession.sparkContext
    parts = [(uuid.uuid4().hex, context.broadcast(p)) for p in _parts(items, item_id, item_text)]
    state = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(text).alias("value"))
    for n, (key, patterns) in enumerate(parts):

        def work(texts: pa.Array, key: str = key, patterns: Broadcast = patterns) -> pa.StructArray:
            columns = {f.name: [] for f in FOUND}
            for value in texts.to_pylist():
                n_words, hit, ids = scan(value, _automaton(key, patterns))
                columns["n_words"].append(n_words)
                columns["n_hit"].append(int(hit.sum()))
                columns["items"].append(sorted("null" if i is None else i for i in ids))
                columns["word_ranges"].append(_ranges(hit))
            return struct_of(columns, FOUND)

        kept = [c for c in state.columns if c != "value" or n + 1 < len(parts)]
        both = annotate(state, "value", work, FOUND, kept)
        found = merge(F.col("row.found"), F.col("found")) if n else F.col("found")
        state = both.select(*[f"row.{c}" for c in kept if c != "found"], found.alias("found"))
    return state


@F.udf(FOUND)
def merge(one, other):
    """Findings of two benchmark parts in the same text."""
    hit = np.zeros(one.n_words, dtype=bool)
    for ranges in (one.word_ranges, other.word_ranges):
        for a, b in zip(ranges[::2], ranges[1::2]):
            hit[a:b] = True
    return {"n_words": one.n_words, "n_hit": int(hit.sum()), "items": sorted({*one.items, *other.items}),
            "word_ranges": _ranges(hit)}


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"), carry=["doc_id"])
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))
