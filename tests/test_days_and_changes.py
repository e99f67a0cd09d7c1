"""Sales settled day by day, and the changes between published runs."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from cellarmatch.operators.changes import allocation_changes
from cellarmatch.operators.daily import settle_days
from cellarmatch.plans.published import ALLOCATION_DIFF_BETWEEN_RUNS_SQL, allocation_diff_between_runs
from cellarmatch.sources.publish import committed
from tests import model
from tests.oracle import assert_same

FIRST = dt.date(2026, 5, 1)
COLUMNS = "seq long, person string, item string, day date"


def plain_days(rows, cap=3):
    """The rule as stated: each day offers what is open on all requests up to then."""
    sales = []
    for day in sorted({r[3] for r in rows}, key=lambda d: d or dt.date.max):
        sold, held = {s[2] for s in sales}, Counter(s[1] for s in sales)
        seen = [r[:3] for r in rows if day is None or (r[3] and r[3] <= day)]
        awards = model.award([r for r in seen if r[2] not in sold and held[r[1]] < cap])
        for person in {a[1] for a in awards}:
            own = sorted((a for a in awards if a[1] == person), key=lambda a: (a[3], -a[0]))
            sales += [(*a[:3], day) for a in own[:cap - held[person]]]
    return sorted(sales, key=lambda s: s[0])


def test_days_are_final_and_a_stopped_run_goes_on(spark, scratch, monkeypatch):
    rng = random.Random(4)
    days = [FIRST + dt.timedelta(d) for d in (0, 1, 3, 4)] + [None]
    rows = [(i, f"p{rng.randrange(9)}", f"w{rng.randrange(60)}", rng.choice(days)) for i in range(300)]
    requests = spark.createDataFrame(rows, COLUMNS).repartition(3)
    path = os.path.join(scratch, "sales")

    # The third day fails while it is written.
    from cellarmatch.operators import daily
    commit, calls = daily.commit, []

    def failing(*args):
        calls.append(args[2])
        if len(calls) == 3:
            raise OSError("disk full")
        return commit(*args)

    monkeypatch.setattr(daily, "commit", failing)
    with pytest.raises(OSError):
        settle_days(requests, path)
    before = committed(spark, path)
    assert list(before) == [d.isoformat() for d in days[:2]]
    got = settle_days(requests, path).collect()
    assert calls == [*(d.isoformat() for d in days[:3]), days[2].isoformat(), days[3].isoformat(), "undated"]
    assert before.items() <= committed(spark, path).items()
    assert sorted((tuple(r) for r in got), key=lambda s: s[0]) == plain_days(rows)
    assert settle_days(requests, path).count() == len(got)


def test_no_days(spark, scratch):
    assert settle_days(spark.createDataFrame([], COLUMNS), os.path.join(scratch, "sales")).collect() == []


def test_changes_lead_from_run_to_run(spark):
    rng = random.Random(8)
    runs = {(t, n): {f"w{i}": rng.choice(["ann", "Ann", "bob "]) for i in rng.sample(range(8), rng.randrange(1, 7))}
            for t in range(6) for n in rng.sample(range(3, 12), 4)}
    runs[(0, 20)] = dict(runs[(0, 21)]) if (0, 21) in runs else {"w1": "ann"}
    runs[(0, 21)] = dict(runs[(0, 20)])  # nothing changes
    rows = [(t, n, person, item) for (t, n), sold in runs.items() for item, person in sold.items()]
    rng.shuffle(rows)
    got = allocation_changes(spark.createDataFrame(rows, "tasting_id long, run_no long, person string, item string")).collect()
    assert {(r.tasting_id, r.run_no) for r in got} <= set(runs)
    for t in range(6):
        numbers = sorted(n for tasting, n in runs if tasting == t)
        for before, after in zip(numbers, numbers[1:]):
            state = dict(runs[t, before])
            for r in (r for r in got if (r.tasting_id, r.run_no) == (t, after)):
                assert r.previous_run_no == before and state.get(r.item) == r.before_person != r.after_person
                assert r.change == ("sold" if r.before_person is None else "withdrawn" if r.after_person is None else "moved")
                state.pop(r.item, None)
                if r.after_person is not None:
                    state[r.item] = r.after_person
            assert state == runs[t, after]
        assert not any((r.tasting_id, r.run_no) == (t, numbers[0]) for r in got)


def test_changes_match_sql(spark, small_dir, odd_dir):
    assert_same(allocation_diff_between_runs(spark, small_dir), small_dir, ALLOCATION_DIFF_BETWEEN_RUNS_SQL)
    allocation_diff_between_runs(spark, odd_dir).collect()


def test_a_day_looks_only_at_its_own_requests_and_those_still_open(spark, scratch, monkeypatch):
    from cellarmatch.operators import daily
    rows = [(i, f"p{i}", f"w{i % 5}", FIRST + dt.timedelta(i // 10)) for i in range(40)]
    looked, opened = [], daily.open_requests
    monkeypatch.setattr(daily, "open_requests", lambda seen, *args: looked.append(seen.count()) or opened(seen, *args))
    settle_days(spark.createDataFrame(rows, COLUMNS), os.path.join(scratch, "sales"))
    assert looked == [10] * 4
