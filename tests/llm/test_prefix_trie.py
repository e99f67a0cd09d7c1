"""The prefix tree of conversations against a plain one. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cellarmatch.llm.ordered import in_order, running
from cellarmatch.llm.prefix_trie import prefix_trie
from cellarmatch.session import Stages

rng = random.Random(11)
ROLES, TEXTS = ["user", "assistant", None, ""], ["a", "bcd", "ß中", None, ""]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Let small rows spread over several partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def plain_trie(said: dict) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = Counter()
    for node, here in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows[(min(here), len(node), min(members[node[:-1]]) if node else None, len(here),
              sum(len(n) == len(node) + 1 for n in below),
              sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below),
              sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
              hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())] += 1
    return rows


@pytest.mark.parametrize("short", [1 << 15, 4])  # walk the list in one task, or absorb nearly all of it
def test_trie(spark, short):
    said = {c: [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.choice([1, 1, 2, 3, 5]))] for c in range(60)}
    said |= {c: said[3] + [("user", "more")] * (c % 4) for c in range(60, 90)}
    said[200] = [("user", "again")] * 300
    rows = [(c, turn - 1 if turn else None, r, t, "x") for c, turns in said.items() for turn, (r, t) in enumerate(turns)]
    rows.append((None, 0, "user", "nobody's", "x"))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    silent = spark.createDataFrame([(7,), (500,), (501,), (None,)], "conv_id long")
    got = Counter(tuple(r) for r in prefix_trie(turns, silent, short=short).drop("node").collect())
    plain = {c: [(r or "", t or "") for r, t in turns] for c, turns in said.items()} | {500: [], 501: []}
    assert got == plain_trie(plain)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).collect() == []


def test_running_totals_cross_partitions(spark):
    rows = [(None if i % 10 == 3 else 1 if i % 3 else i, i) for i in range(4000)]
    with Stages(spark) as stages:
        placed = in_order(spark.createDataFrame(rows, "g long, v long").repartition(6), "g", ["v"], stages)
        assert placed.selectExpr("shiftright(at, 33) part").distinct().count() > 1
        got = running(placed, "g", {"total": placed["v"]}).collect()
        mixed = running(placed, "g", {"total": placed["v"]}, xor=True).collect()
    total, xor = Counter(), Counter()
    want, want_mixed = {}, {}
    for g, v in sorted(rows, key=lambda r: r[1]):
        total[g] += v
        xor[g] ^= v
        want[v], want_mixed[v] = total[g], xor[g]
    assert {r.v: r.total for r in got} == want
    assert {r.v: r.total for r in mixed} == want_mixed
