"""Published results change as a whole or not at all."""

from __future__ import annotations

import os

import pytest

from cellarmatch.operators.allocate import allocate
from cellarmatch.plans.allocation import publish_verified
from cellarmatch.sources.publish import commit, committed, current, publish
from cellarmatch.sources.sinks import write_table
from tests.helpers import pairs_of, requests_df


def test_a_violation_keeps_the_version_before(spark, scratch):
    requests = requests_df(spark, "A:a A:b A:c A:d B:a")
    path = os.path.join(scratch, "out")
    checks = publish_verified(allocate(requests), requests, path)
    assert {r.check: r.violations for r in checks.collect()} == {"sold_twice": 0, "over_cap": 0, "unrequested": 0, "total": 0}
    before = current(spark, path)
    for planted in ("A:a B:a", "A:a A:b A:c A:d", "B:b"):
        with pytest.raises(RuntimeError, match="not published"):
            publish_verified(requests_df(spark, planted), requests, path)
    assert current(spark, path) == before
    assert pairs_of(spark.read.parquet(f"{before}/allocation")) == pairs_of(allocate(requests))
    assert len(os.listdir(os.path.join(path, "parts"))) == 1


def test_an_unfinished_write_is_never_read(spark, scratch):
    path = os.path.join(scratch, "out")
    with pytest.raises(FileNotFoundError):
        current(spark, path)
    assert write_table(spark.range(3), path).count() == 3

    def killed(folder):
        spark.range(9).write.parquet(folder)
        raise KeyboardInterrupt  # as a kill would, this leaves the files behind

    with pytest.raises(KeyboardInterrupt):
        publish(spark, path, killed)
    assert spark.read.parquet(current(spark, path)).count() == 3
    assert write_table(spark.range(5), path).count() == 5
    assert spark.read.parquet(current(spark, path)).count() == 5


def test_parts_add_up(spark, scratch):
    for name in ("b", "a"):
        commit(spark, scratch, name, spark.range(2).write.parquet)
    assert list(committed(spark, scratch)) == ["a", "b"]
