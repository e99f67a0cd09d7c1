"""Group the spelling variants of words in a corpus by K-d trees over letter counts.

One inserted, deleted or replaced letter changes few letter counts: a replaced one makes
one count larger and one smaller by 1, an inserted or deleted one changes a single count.
So all words one edit away from a word lie in a small box around its vector of letter
counts, and range searches in a K-d tree find them.

1. The words of the corpus are counted, and the frequent ones kept.
2. A small sample fixes the upper levels of one tree, which cut the space into boxes of a
   bounded number of words. Every word is stored in its own box, and looked up among
   words of its length and among those one letter shorter, in each box that it can reach.
3. In each box a task builds the rest of the tree over the words of one length and
   searches it with all its queries at once. Queries leave a branch as soon as more
   counts lie outside its box than one edit explains. At the leaves, the order of the
   letters decides.
4. A word's form is its most frequent near word, if that is much more frequent than the
   word. Following forms leads to the root that stands for the group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmatch.llm.rows import slices
from cellarmatch.session import Stages

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")  # one byte each in Latin-1
AXES = 32            # letters are counted by the low five bits of their codes
LEAF = 48            # words compared one by one
BOX = 20_000         # words of all lengths that a box should hold
SAMPLE = 20_000      # words that fix the boxes
DISTINCT = 200_000   # distinct words that a task counts before it passes them on
CELLS = 1 << 17      # pairs compared at a time


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: the runs of letters in all texts, with A-Z lower-cased."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            column = batch.column(0)
            for lo, hi in slices(column):
                for value in column.slice(lo, hi - lo).to_pylist():
                    # Lower-casing bytes leaves all but A-Z as they are.
                    seen.update(LETTERS.findall((value or "").encode().lower().decode()))
                    if len(seen) > DISTINCT:
                        yield _counts(seen)
                        seen = Counter()
        yield _counts(seen)

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])


def codes(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """One row of ``AXES`` counts for each word."""
    cells = (np.arange(len(letters))[:, None] * AXES + (letters & (AXES - 1))).ravel()
    return np.bincount(cells, minlength=len(letters) * AXES).reshape(len(letters), AXES).astype(np.int32)


def best_cut(counts: np.ndarray) -> tuple[int, int]:
    """The axis, and the count at or above which closest to half of the words lie. The
    axis is -1 if all have the same counts."""
    best, gap = (-1, 0), len(counts)
    mean = counts.sum(axis=0) // len(counts)
    for cuts in (mean, mean + 1):  # if an axis can be cut at all, the second does it
        above = (counts >= cuts).sum(axis=0)
        gaps = np.where((above > 0) & (above < len(counts)), np.abs(2 * above - len(counts)), len(counts))
        axis = int(gaps.argmin())
        if gaps[axis] < gap:
            best, gap = (axis, int(cuts[axis])), gaps[axis]
    return best


@dataclass(frozen=True)
class Cut:
    """An inner node of the upper tree; a side is another cut or a box's number."""
    axis: int
    at: int
    below: Cut | int
    above: Cut | int


def upper_tree(counts: np.ndarray, boxes: int) -> Cut | int:
    """Cut the space into up to ``boxes`` boxes with about as many of the sample each."""
    numbers = iter(range(boxes))

    def grow(some: np.ndarray, left: int) -> Cut | int:
        axis, at = best_cut(some) if left > 1 and len(some) > 1 else (-1, 0)
        if axis < 0:
            return next(numbers)
        above = some[:, axis] >= at
        return Cut(axis, at, grow(some[~above], left // 2), grow(some[above], left - left // 2))

    return grow(counts, boxes)


class Reach:
    """The queries that still reach a branch: their rows, and the axes on which they have
    a letter more and a letter less than any word in it (-1: none yet)."""

    def __init__(self, rows: np.ndarray, more: np.ndarray, less: np.ndarray):
        self.rows, self.more, self.less = rows, more, less

    @classmethod
    def all(cls, n: int) -> Reach:
        return cls(np.arange(n), np.full(n, -1, np.int8), np.full(n, -1, np.int8))

    def below(self, counts: np.ndarray, axis: int, at: int) -> Reach:
        """Those that reach words with fewer than ``at`` on ``axis``."""
        more = counts[self.rows, axis] - (at - 1)
        left = (more <= 0) | ((more == 1) & ((self.more == -1) | (self.more == axis)))
        return Reach(self.rows[left], np.where(more > 0, axis, self.more)[left].astype(np.int8), self.less[left])

    def above(self, counts: np.ndarray, axis: int, at: int, replaced: bool) -> Reach:
        """Those that reach words with ``at`` or more on ``axis``. Only where a letter is
        ``replaced`` may a query have one less."""
        less = at - counts[self.rows, axis]
        left = (less <= 0) | ((less == 1) & ((self.less == -1) | (self.less == axis)) if replaced else False)
        return Reach(self.rows[left], self.more[left], np.where(less > 0, axis, self.less)[left].astype(np.int8))


def _edits(query: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """Which of the queries (rows) and stored words (columns) differ by one edit. Queries
    have as many letters as stored words, or one more."""
    length = stored.shape[1]
    stored = np.ascontiguousarray(stored.T)
    size = np.uint8 if length < 128 else np.int32
    if query.shape[1] == length:
        differ = np.zeros((len(query), stored.shape[1]), size)
        for k in range(length):
            differ += query[:, k, None] != stored[k]
        return differ == 1
    # All letters before some place agree, and all after it once the query's is skipped.
    agree = np.zeros((len(query), stored.shape[1]), size)
    for places, skipped in ((range(length), 0), (range(length - 1, -1, -1), 1)):
        still = np.ones(agree.shape, bool)
        for k in places:
            still &= query[:, k + skipped, None] == stored[k]
            agree += still
    return agree >= length


def near_pairs(stored: np.ndarray, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, stored) one edit apart, as row numbers of the two letter matrices."""
    if not len(stored) or not len(query):
        return
    replaced = query.shape[1] == stored.shape[1]
    stored_counts, query_counts = letter_counts(stored), letter_counts(query)
    open_branches = [(np.arange(len(stored)), Reach.all(len(query)))]
    while open_branches:
        some, reach = open_branches.pop()
        if not len(reach.rows):
            continue
        axis, at = best_cut(stored_counts[some]) if len(some) > LEAF else (-1, 0)
        if axis >= 0:
            above = stored_counts[some, axis] >= at
            open_branches.append((some[~above], reach.below(query_counts, axis, at)))
            open_branches.append((some[above], reach.above(query_counts, axis, at, replaced)))
            continue
        for first in range(0, len(some), CELLS):
            held = some[first:first + CELLS]
            step = max(1, CELLS // len(held))
            for lo in range(0, len(reach.rows), step):
                rows = reach.rows[lo:lo + step]
                i, j = np.nonzero(_edits(query[rows], stored[held]))
                yield rows[i], held[j]


def _best(word: np.ndarray, near: np.ndarray, n: np.ndarray, rank: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``size`` words its number of near words and the best of them (-1: none)."""
    order = np.lexsort((rank[near], -n[near], word))
    found, first = np.unique(word[order], return_index=True)
    best = np.full(size, -1)
    best[found] = near[order][first]
    return np.bincount(word, minlength=size), best


def _search(group: pa.Table) -> pa.Table:
    """Near words in one box: a row for each word that has some there."""
    words, n, stored = (group.column(c) for c in ("word", "n", "stored"))
    words, n, stored = words.to_pylist(), n.to_numpy(), stored.to_numpy()
    length = group.column("length")[0].as_py()
    size = np.array([len(w) for w in words])
    rank = np.empty(len(words), dtype=np.int64)
    rank[np.array(sorted(range(len(words)), key=words.__getitem__))] = np.arange(len(words))
    held = np.flatnonzero(stored)
    letters = codes([words[i] for i in held]) if len(held) else np.zeros((0, length), np.uint8)
    one, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for queries in (np.flatnonzero(~stored & (size == length)), np.flatnonzero(~stored & (size > length))):
        if len(queries):
            for a, b in near_pairs(letters, codes([words[i] for i in queries])):
                one.append(queries[a])
                other.append(held[b])
                if size[queries[0]] > length:  # shorter words are not looked up among longer ones
                    one.append(held[b])
                    other.append(queries[a])
    near, best = _best(np.concatenate(one), np.concatenate(other), n, rank, len(words))
    some = np.flatnonzero(near)
    return pa.table({"word": pa.array([words[i] for i in some], pa.string()), "near": pa.array(near[some], pa.int64()),
                     "best": pa.array([words[i] for i in best[some]], pa.string()), "best_n": pa.array(n[best[some]], pa.int64())})


def _place(words: DataFrame, tree: Cut | int) -> DataFrame:
    """A row for each box and length among which a word is stored or looked up."""

    def reached(counts: np.ndarray, replaced: bool) -> Iterator[tuple[int, np.ndarray]]:
        open_branches = [(tree, Reach.all(len(counts)))]
        while open_branches:
            node, reach = open_branches.pop()
            if isinstance(node, int):
                yield node, reach.rows
            else:
                open_branches.append((node.below, reach.below(counts, node.axis, node.at)))
                open_branches.append((node.above, reach.above(counts, node.axis, node.at, replaced)))

    def home(counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        open_branches = [(tree, np.arange(len(counts)))]
        while open_branches:
            node, rows = open_branches.pop()
            if isinstance(node, int):
                yield node, rows
            else:
                above = counts[rows, node.axis] >= node.at
                open_branches += [(node.below, rows[~above]), (node.above, rows[above])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), dtype=object)
            sizes = np.array([len(w) for w in words])
            for size in np.unique(sizes):
                some = np.flatnonzero(sizes == size)
                counts = letter_counts(codes(list(words[some])))
                for length, stored, found in ((size, True, home(counts)), (size, False, reached(counts, True)),
                                              (size - 1, False, reached(counts, False))):
                    for box, rows in found:
                        if len(rows):
                            here = batch.take(pa.array(some[rows]))
                            yield pa.RecordBatch.from_arrays(
                                [*here.columns, *[pa.array([value] * len(rows), t) for value, t in
                                                  ((int(length), pa.int32()), (box, pa.int32()), (stored, pa.bool_()))]],
                                ["word", "n", "length", "box", "stored"])

    return words.mapInArrow(run, "word string, n long, length int, box int, stored boolean")


def _roots(forms: DataFrame, stages: Stages) -> DataFrame:
    """``word, root`` for each of the ``forms`` (word, form). Forms are ever more
    frequent, so the paths end; each round doubles the steps taken."""
    paths = stages.write(forms.select("word", F.col("form").alias("root")))
    while True:
        further = paths.join(paths.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        if further.where("next is not null").isEmpty():
            return paths
        paths = stages.write(further.select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, fewest: int = 2,
                      times: int = 10, box: int = BOX) -> DataFrame:
    """Words of ``docs`` with at least ``shortest`` letters and ``fewest`` occurrences.

    Returns word, n (its occurrences), form (its most frequent near word, if ``times`` as
    frequent or more; the first in code-point order of several), root (where following
    forms ends; the word itself without a form), n_near (words one edit away) and form_n.
    Words are runs of letters up to U+00FF, with A-Z lower-cased. Null and empty texts
    have none, repeated rows count again, and other columns are ignored.
    """
    with Stages(docs.sparkSession) as stages:
        words = stages.write(count_words(docs, text).where((F.length("word") >= shortest) & (F.col("n") >= fewest)))
        total = words.count()
        sample = [r.word for r in words.sample(min(1.0, SAMPLE / max(total, 1)), seed=1).select("word").limit(2 * SAMPLE).collect()]
        counts = np.concatenate([letter_counts(codes([w])) for w in sample] or [np.zeros((0, AXES), np.int32)])
        tree = upper_tree(counts, 1 + total // box)
        found = _place(words, tree).groupBy("length", "box").applyInArrow(
            _search, "word string, near long, best string, best_n long")
        # The first of the most frequent: the least by falling frequency, then by word.
        best = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("b")
        near = found.groupBy("word").agg(F.sum("near").alias("n_near"), best)
        enough = -F.col("b.less") >= F.col("n") * times
        known = stages.write(words.join(near, "word", "left").select(
            "word", "n", F.when(enough, F.col("b.best")).alias("form"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, -F.col("b.less")).alias("form_n")))
        roots = _roots(known.where("form is not null").select("word", "form"), stages)
        return stages.result(known.join(roots, "word", "left").select(
            "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n"))
