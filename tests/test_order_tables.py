"""Sold counts on request tables derived from the order tables: a customer
ordering a part stands for a person requesting an item. The expected counts
come from an independent statement of the rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cellarmatch.operators.allocate import allocate
from cellarmatch.operators.award import award_items
from cellarmatch.operators.cap import over_cap_persons
from cellarmatch.operators.matching import maximize
from cellarmatch.operators.refill import refill, refill_summary
from cellarmatch.session import materialize
from tests.conftest import data_root


def order_requests(spark, sf: str, kind: str):
    d = os.path.join(data_root(), sf)
    li = spark.read.parquet(os.path.join(d, "lineitem.parquet"))
    od = spark.read.parquet(os.path.join(d, "orders.parquet"))
    j = li.join(od, li.l_orderkey == od.o_orderkey)
    person_key = F.col("o_custkey")
    if kind == "tight":
        person_key = F.col("o_custkey") - F.col("o_custkey") % 2
        j = j.where(F.col("l_quantity") <= 3)
    elif kind == "sparse":
        j = j.where(F.col("l_quantity") <= 4)
    seq = (F.col("l_orderkey") * 8 + F.col("l_linenumber")) * 1000000 + F.col("l_partkey")
    return j.select(seq.alias("seq"),
                    F.concat(F.lit("p"), person_key.cast("string")).alias("person"),
                    F.concat(F.lit("i"), F.col("l_partkey").cast("string")).alias("item")).distinct()


# sf, kind: over cap after pass 1, sold (default rule), sold (shortest list),
# sold after each refill round, maximum
EXPECTED = {
    ("sf0.001", "tight"): (9, 165, 164, [165, 174], 174),
    ("sf0.001", "dense"): (15, 162, 86, [162, 196, 200], 200),
    ("sf0.001", "sparse"): (2, 180, 182, [180, 182], 182),
    ("sf0.01", "tight"): (94, 1572, 1580, [1572, 1649], 1665),
}


@pytest.mark.parametrize("sf,kind", sorted(EXPECTED))
def test_sold_counts(spark, sf, kind):
    over, compat, fewest, rounds, best = EXPECTED[(sf, kind)]
    r = materialize(order_requests(spark, sf, kind))
    assert over_cap_persons(award_items(r)).count() == over
    alloc = materialize(allocate(r))
    assert alloc.count() == compat
    assert allocate(r, rule="fewest").count() == fewest
    filled = refill(r, alloc)
    assert [x.sold for x in refill_summary(filled).orderBy("round").collect()] == rounds
    assert maximize(r, filled).sold == best
    assert maximize(r).sold == best
