"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadlens.operators import approx
from leadlens.sources.tables import read_activity


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_daily_distinct_users_within_five_percent(spark, request, which):
    activity = read_activity(spark, request.getfixturevalue(which))
    est = {r["activity_day"]: r for r in approx.approx_active_leads_daily(activity).collect()}
    exact = activity.groupBy(F.to_date("timestamp").alias("d")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    for r in exact.collect():
        e = est[r["d"]]
        assert e["events"] == r["events"]
        assert abs(e["active_users_estimate"] - r["users"]) <= 0.05 * r["users"]
        assert e["active_users_estimate"] <= 1.05 * r["events"]


def test_top_actions_within_bounds(spark, sf01):
    activity = read_activity(spark, sf01).repartition(7)
    got = approx.approx_top_actions(activity, k=10, counters=20).collect()
    true = {r["action_type"]: r["count"] for r in activity.groupBy("action_type").count().collect()}
    total = sum(true.values())
    kth = sorted(true.values(), reverse=True)[9]
    assert len(got) <= 10
    listed = {r["action_type"] for r in got}
    for r in got:
        assert abs(r["estimated_count"] - true[r["action_type"]]) <= 0.001 * total + total / 21
    for t, n in true.items():
        if n > kth + 0.002 * total + total / 21 * 2:
            assert t in listed


def test_top_actions_exact_when_counters_suffice(spark, sf001):
    activity = read_activity(spark, sf001)
    got = [(r["action_type"], r["estimated_count"]) for r in approx.approx_top_actions(activity).collect()]
    exact = (
        activity.groupBy("action_type").count().orderBy(F.col("count").desc(), "action_type").limit(10).collect()
    )
    assert got == [(r["action_type"], float(r["count"])) for r in exact]
