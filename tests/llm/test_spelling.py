"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cellarmatch.llm.spelling import codes, letter_counts, near_pairs, spelling_variants, upper_tree

rng = random.Random(3)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def mutated(word: str) -> str:
    at, letter = rng.randrange(len(word) + 1), rng.choice("abcñü")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]])


def wanted(counts: Counter, shortest: int, fewest: int, times: int) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, found in near.items():
        if found:
            best = min(found, key=lambda x: (-words[x], x))
            if words[best] >= times * words[w]:
                form[w] = best
    rows = set()
    for w in words:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, words[w], form.get(w), root, len(near[w]), words.get(form.get(w))))
    return rows


@pytest.mark.parametrize("box", [20_000, 40])
def test_all_pairs_of_words_are_compared(spark, box):
    base = ["".join(rng.choice("abcdeñü") for _ in range(rng.randint(4, 12))) for _ in range(60)]
    counts: Counter = Counter({w: rng.randint(1, 300) for w in base})
    for _ in range(400):
        counts[mutated(rng.choice(list(counts)))] += rng.choice([1, 2, 3, 30])
    counts["x" * 700] = 2
    counts["x" * 701] = 40
    counts.pop("", None)
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 500]) for i in range(0, len(words), 500)]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None, "", "12 -- 34"]], "text string, word string").repartition(3)
    got = spelling_variants(docs, shortest=4, fewest=2, times=10, box=box)
    assert {tuple(r) for r in got.collect()} == wanted(counts, 4, 2, 10)


def test_only_latin_capitals_are_lowered(spark):
    docs = spark.createDataFrame([("Ärgerlich ärgerlich ÄRGERLICH",), ("Ärgerlich",)], "text string")
    got = {r.word: r.n for r in spelling_variants(docs, fewest=1).collect()}
    assert got == {"Ärgerlich": 3, "ärgerlich": 1}


def test_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(docs).collect() == []


def test_anagrams_share_a_leaf():
    words = sorted({"".join(rng.sample("abcdefg", 7)) for _ in range(300)})
    letters = codes(words)
    assert len(np.unique(letter_counts(letters), axis=0)) == 1
    assert isinstance(upper_tree(letter_counts(letters), 8), int)
    assert sum(len(a) for a, _ in near_pairs(letters, letters)) == 0
