"""Waiting lists, allocations that serve many people, and scores of submissions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from cellarmatch.operators.matching import _give_back, maximize_evenly
from cellarmatch.operators.submissions import score_submissions
from cellarmatch.operators.waiting import waiting_lists
from cellarmatch.session import Stages
from tests import model

REQUESTS = "seq long, person string, item string"


def plain_line(rows, length, buyer):
    """Ask the award rule again and again, each time without those already named."""
    line, left = [], [r for r in sorted(rows) if r[1] != buyer]
    while left:
        shorter = [p for _, p, _ in left if length[p] < length[left[0][1]]]
        line.append(shorter[-1] if shorter else left[0][1])
        left = [r for r in left if r[1] != line[-1]]
    return line


def test_waiting_lists_repeat_the_award_rule(spark):
    rng = random.Random(5)
    people = [f"p{i}" for i in range(40)]
    rows = [(s, rng.choice(people[:rng.choice((5, 40))]), f"w{min(rng.randrange(30), rng.randrange(60))}")
            for s in rng.sample(range(5000), 700)]
    sold = model.allocate(rows)
    length, held = Counter(p for _, p, _ in rows), Counter(p for _, p, _ in sold)
    buyer = {i: p for _, p, i in sold}
    want = {(item, k, person, held[person] < 3) for item in {r[2] for r in rows}
            for k, person in enumerate(plain_line([r for r in rows if r[2] == item], length, buyer.get(item)), 1)}
    got = waiting_lists(spark.createDataFrame(rows, REQUESTS).repartition(5), spark.createDataFrame(sold, REQUESTS))
    assert got.columns == ["item", "position", "person", "has_room"]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def most_even(rows, cap=3):
    """Numbers of people with at least 1, 2, ... items, from trying every allocation."""
    wanted = defaultdict(set)
    for _, person, item in rows:
        wanted[item].add(person)
    states = {()}
    for people in wanted.values():
        states |= {tuple(sorted([*s, p])) for s in states for p in people if s.count(p) < cap}
    return max((len(s), *(sum(n >= k for n in Counter(s).values()) for k in range(1, cap + 1))) for s in states)


def test_even_allocations_serve_as_many_as_possible(spark):
    rng = random.Random(6)
    cases = {k: [(100 * k + i, f"{k}/p{rng.randrange(6) * rng.randrange(2)}", f"{k}/w{rng.randrange(7)}") for i in range(14)]
             for k in range(50)}
    rows = [r for case in cases.values() for r in case]
    got = [tuple(r) for r in maximize_evenly(spark.createDataFrame(rows + rows[:20], REQUESTS)).collect()]
    assert set(got) <= set(rows) and len({r[2] for r in got}) == len(got)
    for k, case in cases.items():
        held = Counter(p for _, p, _ in got if p.startswith(f"{k}/"))
        assert (held.total(), *(sum(n >= m for n in held.values()) for m in (1, 2, 3))) == most_even(case), k
    assert maximize_evenly(spark.createDataFrame([], REQUESTS)).collect() == []


def test_only_items_that_go_back_are_written_again(spark):
    """Each of eight people has the item that the one before them had. The rest keep theirs."""
    rows = []

    class Counted(Stages):
        def write(self, df):
            written = super().write(df)
            rows.append(written.count())
            return written

    others = [(1, 100 + k, f"other{k}") for k in range(200)]
    before = [(1, k, f"w{k}") for k in range(8)] + others
    now = [(2, k + 1, f"w{k}") for k in range(8)] + others
    schema = "seq long, person long, item string"
    with Counted(spark) as stages:
        got = _give_back(spark.createDataFrame(now, schema), spark.createDataFrame(before, schema), stages).collect()
    assert sorted(map(tuple, got)) == sorted(before)
    assert sum(rows) < 2 * len(before)


def test_people_keep_what_makes_up_for_a_loss(spark):
    """ann has a new item for the one she lost to bob, so nothing has to go back for her."""
    schema = "seq long, person string, item string"
    before = spark.createDataFrame([(1, "ann", "x"), (1, "cy", "z")], schema)
    now = [(1, "bob", "x"), (2, "ann", "y"), (2, "bob", "z"), (3, "bob", "v")]
    with Stages(spark) as stages:
        got = sorted(map(tuple, _give_back(spark.createDataFrame(now, schema), before, stages).collect()))
    assert got == [(1, "bob", "x"), (1, "cy", "z"), (2, "ann", "y"), (3, "bob", "v")]


def test_scores_compare_with_the_most_that_could_be_sold(spark):
    rng = random.Random(7)
    rows = [(s, rng.choice(["ann", "bob", "Ann", "", "c:1", "dan", "eve"]), f"w:{rng.randrange(14)}") for s in range(60)]
    lines, want = [], {}
    for submission in range(12):
        people = set(rng.sample(sorted({r[1] for r in rows} - {""}), rng.randrange(1, 6)))
        own = [r for r in rows if r[1] in people]
        sold = rng.sample(sales := model.allocate(own), rng.randrange(1, len(sales) + 1))
        total = len(sold) + (submission == 3)  # one report is wrong
        lines += [(submission, k, line) for k, line in enumerate([str(total), *(f"{p}\t{i}" for _, p, i in sold)], 1)]
        covered = {p for _, p, _ in sold}
        possible = model.max_matching([r for r in rows if r[1] in covered])
        if submission != 3:
            want[submission] = len(covered), len(sold), possible, len(sold) / possible
    lines.append((99, 1, "0"))
    want[99] = 0, 0, 0, None
    got = score_submissions(spark.createDataFrame(lines, "submission_id long, line_no long, line string"),
                            spark.createDataFrame(rows, REQUESTS))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
