"""Near lines against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellarmatch.llm.crowds import LETTERS, weight
from cellarmatch.llm.near_lines import PERCENT, SHINGLE, SKETCH, drop_near_lines, inner_shingles, shingles, sketch

rng = random.Random(21)
WORDS = ["".join(rng.choice("abcdeginorstu") for _ in range(rng.choice([2, 4, 6, 9, 14]))) for _ in range(400)]


def sets(line):
    """Runs that begin at a word, and runs within long words."""
    line = line.lower()
    starts = {line[i:i + SHINGLE] for i, c in enumerate(line) if not c.isspace() and (i == 0 or line[i - 1].isspace())}
    return starts, {w[i:i + SHINGLE] for w in line.split() if len(w) > SHINGLE for i in range(len(w))}


def alike(one, other):
    shared = LETTERS * len(one[0] & other[0]) + len(one[1] & other[1])
    return 100 * shared >= PERCENT * (LETTERS * len(one[0] | other[0]) + len(one[1] | other[1]))


def edited(line, edits):
    words = line.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def test_edited_copies_are_grouped_as_all_pairs_are(spark):
    """Copies drift from a line until many are like some others but not like the first,
    and a branch of them shares its edits."""
    first = " ".join(rng.choice(WORDS) for _ in range(40))
    lines = [first]
    for i in range(300):
        lines.append(edited(rng.choice(lines), rng.choice([1, 2, 4, 8])))
    branch = edited(first, 9)
    lines += [edited(branch, rng.choice([1, 3, 5])) for _ in range(150)]
    lines += [" ".join(rng.choice(WORDS) for _ in range(30)) for _ in range(200)]
    shingled = [sets(line) for line in lines]
    root = list(range(len(lines)))
    pairs = [(a, b) for a in range(len(lines)) for b in range(a) if alike(shingled[a], shingled[b])]
    for a, b in pairs:
        x, y = sorted((root[a], root[b]))
        root = [x if r == y else r for r in root]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(4)
    kept = {r.row.doc_id for r in drop_near_lines(docs).collect() if r.found.n_removed == 0}
    wanted = set(root)
    # Banding may miss a pair, but rarely all the pairs that hold a group together.
    assert len(wanted) > 210 and wanted <= kept and len(kept - wanted) <= 0.02 * len(lines)


def test_sketches_count_the_shingles_of_a_line(spark):
    """Characters of several bytes count as one, and a run ends with its line."""
    lines = ["a", "\t été à la mer  ", "one two one two one two", "漢字かな交じり文の長い一行です 漢字", "x" * 40, "abcdefghijk lm", " "]
    line = F.col("line")
    table = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i long, line string").coalesce(1)
    sketched = table.select("i", weight(shingles(line), inner_shingles(line)).alias("size"), sketch(line).alias("s")).select("i", "size", "s.*")
    found = [r.asDict() for r in sketched.orderBy("i").collect()]
    assert len(found) == len(lines)
    for line, got in zip(lines, found):
        starts, inner = sets(line)
        assert got["size"] == LETTERS * len(starts) + len(inner)
        assert min(len(starts), SKETCH) <= len(got["lowest"]) == len(got["highest"]) <= SKETCH
        assert got["lowest"] == sorted(set(got["lowest"]))
        assert got["highest"] == sorted(set(got["highest"]), reverse=True)
    # The place in the batch does not matter.
    assert [r.asDict() for r in sketched.orderBy(F.desc("i")).collect()] == found[::-1]


def test_no_line_is_sent_to_python(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three"), (2, "one two three\nfour")], "doc_id long, text string")
    monkeypatch.delattr(type(docs), "mapInArrow")
    assert [r.found.text for r in drop_near_lines(docs).orderBy("row.doc_id").collect()] == ["one two three", "four"]


def test_long_bands_of_unrelated_lines_lose_no_copy(spark):
    """All lines share frequent words, so that their bands are long."""
    common = " ".join(rng.choice(WORDS) for _ in range(12))
    lines = [f"{common} " + " ".join(rng.choice(WORDS) for _ in range(25)) for _ in range(300)]
    copies = [line.rsplit(" ", 1)[0] for line in lines[:100]]
    docs = spark.createDataFrame(list(enumerate(lines + copies)), "doc_id long, text string")
    removed = {r.row.doc_id for r in drop_near_lines(docs).collect() if r.found.n_removed}
    assert removed <= set(range(300, 400)) and len(removed) >= 98
