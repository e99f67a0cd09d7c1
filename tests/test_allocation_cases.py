"""Hand-sized allocation cases: the award rule, repeats, cap ties, refill
and the maximum. Requests are ``person:item`` in arrival order and cap is 3."""

from __future__ import annotations

import pytest

from cellarmatch.operators.allocate import allocate, rejected_requests
from cellarmatch.operators.award import award_items
from cellarmatch.operators.cap import cap_per_person, cap_ranks
from cellarmatch.operators.matching import maximize
from cellarmatch.operators.refill import refill, refill_summary
from tests.helpers import pairs_of, requests_df

CASES = {
    # list lengths 4, 1, 2: the last row shorter than the first row's wins
    "first_row_baseline": ("A:x B:x C:x A:a A:b A:c C:d", "A:a A:b A:c C:d C:x", (5, 5, 5)),
    # nobody beats the first row
    "equal_lists": ("B:x A:x", "B:x", (1, 1, 1)),
    # B's repeat is the last beating row, and B keeps its earliest row
    "repeat_decides": ("A:x B:x C:x B:x A:a A:b", "A:a A:b B:x", (3, 3, 3)),
    # among equal demand the later request is kept
    "cap_tie": ("A:a A:b A:c A:d A:e", "A:c A:d A:e", (3, 3, 3)),
    # a repeat raises demand, so that item is cut first
    "repeat_raises_demand": ("A:a A:b A:c A:d A:d", "A:a A:b A:c", (3, 3, 3)),
    # the cap strands x; a refill sells it to B
    "stranded_item": ("A:x A:a A:b A:c B:x B:y B:y B:y", "A:a A:b A:c B:y", (4, 5, 5)),
    # only moving x to B lets A take w
    "needs_swap": ("A:w A:w A:x A:a A:b B:x B:y B:y B:y B:y", "A:a A:b A:x B:y", (4, 4, 5)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_two_pass_allocation(spark, name):
    spec, expected, _ = CASES[name]
    assert pairs_of(allocate(requests_df(spark, spec))) == sorted(expected.split())


@pytest.mark.parametrize("name", sorted(CASES))
def test_sold_by_refill_and_maximum(spark, name):
    spec, _, (two_pass, refilled, best) = CASES[name]
    r = requests_df(spark, spec)
    alloc = allocate(r)
    filled = refill(r, alloc)
    result = maximize(r, filled)
    assert (alloc.count(), filled.count(), result.sold) == (two_pass, refilled, best)
    cover = {(c.kind, c.id): c.weight for c in result.cover.collect()}
    assert sum(cover.values()) == best
    for row in r.collect():
        assert ("person", row.person) in cover or ("item", row.item) in cover


def test_fewest_rule_gives_item_to_shortest_list(spark):
    r = requests_df(spark, "A:x B:x C:x A:a A:b A:c C:d")
    awards = {row.item: (row.person, row.seq, row.demand) for row in award_items(r, "fewest").collect()}
    assert awards["x"] == ("B", 2, 3)


def test_award_keeps_winner_earliest_row_and_demand(spark):
    r = requests_df(spark, "A:x B:x C:x B:x A:a A:b")
    awards = {row.item: (row.person, row.seq, row.demand) for row in award_items(r).collect()}
    assert awards["x"] == ("B", 2, 4)


def test_unknown_rule_is_rejected(spark):
    with pytest.raises(ValueError):
        award_items(requests_df(spark, "A:x"), "largest")


def test_rejected_rows_and_allocation_partition_the_requests(spark):
    r = requests_df(spark, "A:x B:x C:x B:x A:a A:b A:c A:d A:d C:y C:z C:w C:v")
    awards = award_items(r)
    alloc = cap_per_person(awards)
    rejected = rejected_requests(r, awards, alloc).collect()
    kept = {row.seq for row in alloc.collect()}
    lost = {row.seq for row in rejected}
    assert kept.isdisjoint(lost)
    assert kept | lost == {row.seq for row in r.collect()}
    reasons = {row.seq: row.reason for row in rejected}
    assert reasons[4] == "repeat" and reasons[9] == "repeat"
    assert reasons[1] == "lost_item"


def test_cap_ranks_kept_rows_are_the_allocation(spark):
    r = requests_df(spark, "A:a A:b A:c A:d A:e B:a")
    ranks = cap_ranks(award_items(r)).where("kept")
    assert pairs_of(ranks) == pairs_of(allocate(r))


def test_refill_rounds_count_every_round(spark):
    r = requests_df(spark, "A:x A:a A:b A:c B:x B:y B:y B:y")
    rows = refill_summary(refill(r)).collect()
    assert [(x.round, x.added, x.sold) for x in rows] == [(1, 4, 4), (2, 1, 5)]


def test_empty_requests(spark):
    r = spark.createDataFrame([], "seq long, person string, item string")
    assert allocate(r).count() == 0
    filled = refill(r)
    assert filled.count() == 0
    assert [(x.round, x.added, x.sold) for x in refill_summary(filled).collect()] == [(1, 0, 0)]
    assert maximize(r, filled).sold == 0
