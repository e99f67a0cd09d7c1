"""Estimates within their stated error, and look-alike ids against a direct
computation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cellarmatch.functions.normalize import normal_form
from cellarmatch.plans import profile, sketches
from tests.oracle import duck


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_distinct_estimates_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    est = sketches.approx_distinct_ids(spark, d).first()
    _, exact = duck(d, """WITH r AS (SELECT DISTINCT seq, person, item FROM wishes
                          WHERE person IS NOT NULL AND item IS NOT NULL)
                          SELECT count(DISTINCT person), count(DISTINCT item),
                                 count(DISTINCT (person, item)) FROM r""")
    for got, want in zip((est.persons, est.items, est.pairs), exact[0]):
        assert abs(got - want) <= 0.05 * want


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_heavy_items_and_quantiles(spark, request, which):
    d = request.getfixturevalue(which)
    _, rows = duck(d, """WITH r AS (SELECT DISTINCT seq, person, item FROM wishes
                         WHERE person IS NOT NULL AND item IS NOT NULL)
                         SELECT item, count(*) FROM r GROUP BY item""")
    n = sum(c for _, c in rows)
    demand = dict(rows)
    heavy = {r.item: r.est_demand for r in sketches.approx_heavy_items(spark, d).collect()}
    for item, c in demand.items():
        if c >= 0.01 * n:
            assert item in heavy
        if c < 0.005 * n:
            assert item not in heavy
    for item, est in heavy.items():
        assert abs(est - demand[item]) <= 0.001 * n
    _, lens = duck(d, """WITH r AS (SELECT DISTINCT seq, person, item FROM wishes
                         WHERE person IS NOT NULL AND item IS NOT NULL)
                         SELECT count(*) AS l FROM r GROUP BY person ORDER BY l""")
    values = [x for (x,) in lens]
    got = {r.p: r.list_len for r in sketches.approx_list_length_quantiles(spark, d).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    m = len(values)
    for p, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, v
        assert min(abs(rk - p * m) for rk in ranks) <= 0.01 * m + 1


def test_normal_form_folds_width_padding_and_case():
    # made-up ids for the test
    assert normal_form("\tＰ００１２ ") == "p0012"
    assert normal_form("W000\xa0") == "w000"
    assert normal_form("zoë") == "zoë"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_suspect_id_variants_match_direct_grouping(spark, request, which):
    d = request.getfixturevalue(which)
    _, rows = duck(d, """SELECT DISTINCT seq, person, item FROM wishes
                         WHERE person IS NOT NULL AND item IS NOT NULL""")
    expected = set()
    for kind, col in (("person", 1), ("item", 2)):
        counts = Counter(r[col] for r in rows)
        groups = defaultdict(set)
        for v in counts:
            groups[normal_form(v)].add(v)
        for norm, vals in groups.items():
            if len(vals) > 1:
                expected |= {(kind, v, norm, counts[v], len(vals)) for v in vals}
    got = {tuple(r) for r in profile.suspect_id_variants(spark, d).collect()}
    assert got == expected
