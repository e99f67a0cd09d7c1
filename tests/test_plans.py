"""The physical plans stay on the JVM and keep their shuffles bounded."""

from __future__ import annotations

from cellarmatch.operators.allocate import allocate
from cellarmatch.operators.cap import cap_per_person
from cellarmatch.plans.common import requests


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_allocation_has_no_python_and_no_single_partition(spark, small_dir):
    plan = plan_text(allocate(requests(spark, small_dir)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan


def test_cap_uses_per_person_top_k_before_the_shuffle(spark, small_dir):
    r = requests(spark, small_dir)
    plan = plan_text(cap_per_person(r.withColumn("demand", r.seq)))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns_and_push_filters(spark, small_dir):
    df = requests(spark, small_dir)
    plan = plan_text(allocate(df))
    assert "received_at" not in plan
    assert "IsNotNull(person)" in plan and "IsNotNull(item)" in plan


def test_allocation_shuffle_count_is_bounded(spark, small_dir):
    plan = plan_text(allocate(requests(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") <= 8
