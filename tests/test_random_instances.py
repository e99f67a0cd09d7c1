"""Many small random request sets, solved in one Spark run and compared with
the plain-Python statement of the rules.

Instances use disjoint id prefixes, so they never interact: each item and
each person belongs to one instance, and results split back by prefix.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from cellarmatch.operators.allocate import allocate, rejected_requests
from cellarmatch.operators.award import award_items
from cellarmatch.operators.cap import cap_ranks
from cellarmatch.operators.matching import maximize
from cellarmatch.operators.refill import refill
from tests import model

INSTANCES = 120


def make_instances(seed: int):
    rng = random.Random(seed)
    rows, per_instance = [], {}
    seq = 0
    for k in range(INSTANCES):
        n_people, n_items = rng.randint(1, 6), rng.randint(1, 8)
        reqs = []
        for _ in range(rng.randint(1, 25)):
            seq += rng.randint(1, 5)
            reqs.append((seq, f"{k}/p{rng.randint(0, n_people - 1)}",
                         f"{k}/i{rng.randint(0, n_items - 1)}"))
        rng.shuffle(reqs)
        per_instance[k] = reqs
        rows += reqs
    return rows, per_instance


def split(rows):
    out = defaultdict(list)
    for r in rows:
        out[int(r[1].split("/")[0])].append(tuple(r))
    return out


@pytest.fixture(scope="module")
def instances(spark):
    rows, per_instance = make_instances(7)
    df = spark.createDataFrame(rows, "seq long, person string, item string").repartition(5)
    return df, per_instance


@pytest.mark.parametrize("rule", ["compat", "fewest"])
def test_award_and_allocation_match_model(instances, rule):
    df, per_instance = instances
    awards = split(award_items(df, rule).select("seq", "person", "item", "demand").collect())
    alloc = split(allocate(df, 3, rule).select("seq", "person", "item").collect())
    for k, reqs in per_instance.items():
        assert sorted(awards[k]) == sorted(model.award(reqs, rule)), k
        assert sorted(alloc[k]) == sorted(model.allocate(reqs, 3, rule)), k


def test_allocation_laws_and_partition(instances):
    df, _ = instances
    awards = award_items(df)
    alloc_rows = allocate(df).collect()
    items = Counter(r.item for r in alloc_rows)
    people = Counter(r.person for r in alloc_rows)
    assert max(items.values()) == 1 and max(people.values()) <= 3
    requested = {(r.seq, r.person, r.item) for r in df.collect()}
    assert {(r.seq, r.person, r.item) for r in alloc_rows} <= requested
    rejected = {r.seq for r in rejected_requests(df, awards, allocate(df)).collect()}
    kept = {r.seq for r in alloc_rows}
    assert kept.isdisjoint(rejected) and kept | rejected == {s for s, _, _ in requested}


def test_partitioning_does_not_change_the_result(instances):
    df, _ = instances
    a = sorted(tuple(r) for r in allocate(df).collect())
    b = sorted(tuple(r) for r in allocate(df.repartition(13, "seq")).collect())
    assert a == b


def test_refill_and_maximum_match_model(instances):
    df, per_instance = instances
    filled = refill(df, allocate(df))
    got = split(filled.select("seq", "person", "item", "round").collect())
    for k, reqs in per_instance.items():
        assert sorted(got[k]) == sorted(model.refill(reqs)), k
    for start in (filled, None):  # by searches alone, and after settling what needs none
        best = maximize(df, start)
        assert best.sold == sum(model.max_matching(reqs) for reqs in per_instance.values())
        rows = best.allocation.collect()
        assert max(Counter(r.item for r in rows).values()) == 1
        assert max(Counter(r.person for r in rows).values()) <= 3
        assert {tuple(r) for r in rows} <= {tuple(r) for r in df.collect()}
        cover = {(c.kind, c.id) for c in best.cover.collect()}
        for r in df.collect():
            assert ("person", r.person) in cover or ("item", r.item) in cover


@pytest.mark.parametrize("cap", [1, 2])
def test_maximum_of_crowded_lists(spark, cap):
    """Everybody wants much, so that little can be settled without a search."""
    rng = random.Random(cap)
    per_instance = {k: [(1000 * k + i, f"{k}/p{rng.randrange(5)}", f"{k}/i{rng.randrange(9)}") for i in range(30)] for k in range(60)}
    df = spark.createDataFrame([r for reqs in per_instance.values() for r in reqs], "seq long, person string, item string")
    best = maximize(df, cap=cap)
    assert best.sold == sum(model.max_matching(reqs, cap) for reqs in per_instance.values())


def test_hot_item_and_long_list_match_model(spark):
    rng = random.Random(11)
    reqs, seq = [], 0
    for _ in range(900):
        seq += rng.randint(1, 3)
        roll = rng.random()
        if roll < 0.34:
            reqs.append((seq, f"h/p{rng.randint(0, 199)}", "h/hot"))
        elif roll < 0.5:
            reqs.append((seq, "h/collector", f"h/i{rng.randint(0, 299)}"))
        else:
            reqs.append((seq, f"h/p{rng.randint(0, 199)}", f"h/i{rng.randint(0, 299)}"))
    df = spark.createDataFrame(reqs, "seq long, person string, item string").repartition(7)
    assert sorted(map(tuple, allocate(df).collect())) == sorted(model.allocate(reqs))
    ranks = cap_ranks(award_items(df)).collect()
    by_person = defaultdict(list)
    for a in model.award(reqs):
        by_person[a[1]].append(a)
    want = {}
    for person, rows in by_person.items():
        for k, a in enumerate(sorted(rows, key=lambda a: (a[3], -a[0])), 1):
            want[a[2]] = k
    assert {r.item: r.cap_rank for r in ranks} == want
    assert model.max_matching(reqs) == maximize(df, refill(df, allocate(df))).sold
