"""Activity views against DuckDB, plus laws that hold for any log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlens.operators import activity as act
from leadlens.sources.tables import ACTIVITY_SCHEMA, LEADS_SCHEMA, read_activity, read_leads
from tests.helpers import assert_same, duck, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sql_matches(spark, request, which):
    base = request.getfixturevalue(which)
    leads, activity = read_leads(spark, base), read_activity(spark, base)
    con = duck(base)
    assert_same(act.top_action_types(activity), con, act.TOP_ACTION_TYPES_SQL)
    assert_same(act.action_gaps(activity), con, act.ACTION_GAPS_SQL, rel=1e-12)
    assert_same(act.event_days_since_signup(activity, leads), con, act.EVENT_DAYS_SINCE_SIGNUP_SQL)
    assert_same(act.high_value_activity_score(leads, activity), con, act.HIGH_VALUE_ACTIVITY_SCORE_SQL)
    assert_same(act.activity_mix_report(activity), con, act.ACTIVITY_MIX_REPORT_SQL)
    assert_same(act.value_counts(activity, "action_type"), con, act.VALUE_COUNTS_SQL)
    cutoff = act.latest_timestamp(activity)
    assert_same(
        act.activity_features_as_of(leads, activity, cutoff), con, act.ACTIVITY_FEATURES_AS_OF_SQL, rel=1e-9
    )


def _edge(spark):
    """Small hand-built leads and events covering the awkward cases."""
    t = dt.datetime
    leads = spark.createDataFrame(
        [
            ("a", t(2024, 1, 1, 10), "web", "api, sso", True, t(2024, 1, 11)),
            ("b", t(2024, 1, 2), "web", "api,api", False, None),
            ("c", t(2024, 3, 1), "fair", "sso plus", True, None),
            ("d", t(2024, 3, 15), None, None, False, None),
        ],
        "user_id string, signup_date timestamp_ntz, lead_source string, required_features string, "
        "converted boolean, conversion_date timestamp_ntz",
    )
    activity = spark.createDataFrame(
        [
            (t(2024, 1, 1, 9), "a", "explore", "view_features", 100),
            (t(2024, 1, 2, 18), "a", "support", "contact_sales", 300),
            (t(2024, 1, 1, 17, 30), "a", "explore", "view_features", 200),
            (t(2024, 1, 2, 8, 59, 59), "b", "assess", "create_quiz", 50),
            (t(2024, 1, 5, 12), "z", "support", "open_ticket", 40),
            (t(2024, 1, 5, 12), "z", "support", "open_ticket", 60),
            (t(2024, 3, 20, 12), "d", "explore", "view_features", 70),
        ],
        ACTIVITY_SCHEMA,
    )
    return leads, activity


def test_edge_features(spark):
    leads, activity = _edge(spark)
    cutoff = act.latest_timestamp(activity)
    rows = {r["user_id"]: r for r in act.activity_features_as_of(leads, activity, cutoff).collect()}
    assert set(rows) == {"a", "b", "z"}
    a, b, z = rows["a"], rows["b"], rows["z"]
    assert (a.total_actions, a.active_days, a.total_duration) == (3, 3, 600)
    assert (a.avg_duration, a.std_duration, a.business_hours_ratio) == (200.0, 100.0, 0.67)
    assert (a.days_to_first_action, a.days_to_last_action) == (-1, 1)
    assert (a.avg_hours_between_actions, a.std_hours_between_actions, a.feature_views) == (16.5, 11.31, 2)
    assert (b.total_actions, b.std_duration, b.business_hours_ratio, b.avg_hours_between_actions) == (1, 0.0, 0.0, 0.0)
    assert (z.active_days, z.std_duration, z.business_hours_ratio, z.days_to_first_action) == (1, 14.14, 1.0, 0)
    assert dict(z.category_counts) == {"explore": 0, "support": 2, "assess": 0}
    assert sum(dict(a.category_counts).values()) == a.total_actions
    # k=1: open_ticket ties with view_features and wins by name
    assert act.top_action_list(activity, 1, cutoff) == ["open_ticket"]


def test_events_at_or_after_cutoff_change_nothing(spark, sf001):
    leads, activity = read_leads(spark, sf001), read_activity(spark, sf001)
    cutoff = dt.datetime(2024, 2, 1)
    base = act.activity_features_as_of(leads, activity, cutoff)
    later = activity.where(F.col("timestamp") >= F.lit(cutoff)).withColumn("duration_seconds", F.lit(7))
    more = act.activity_features_as_of(leads, activity.unionByName(later), cutoff)
    assert sorted(spark_rows(base)) == sorted(spark_rows(more))


def test_gaps_sum_to_span(spark, sf001):
    activity = read_activity(spark, sf001)
    gaps = act.action_gaps(activity)
    assert gaps.count() == activity.count()
    bad = (
        gaps.groupBy("user_id")
        .agg(
            F.sum(F.coalesce("gap_hours", F.lit(0.0))).alias("s"),
            F.min("timestamp").alias("f"),
            F.max("timestamp").alias("l"),
            F.min("gap_hours").alias("g"),
        )
        .where(
            (F.abs(F.col("s") - F.timestamp_diff("MICROSECOND", F.col("f"), F.col("l")) / 3.6e9) > 1e-6)
            | (F.col("g") < 0)
        )
    )
    assert bad.count() == 0


@pytest.mark.parametrize("heavy_rows", [0, 50])
def test_gaps_with_split_heavy_users_match_sql(spark, sf001, heavy_rows):
    activity = read_activity(spark, sf001)
    gaps = act.with_previous_event(activity, heavy_rows=heavy_rows).select(
        "user_id", "timestamp", "action_category", "action_type", "duration_seconds", "prev_timestamp", "gap_hours"
    )
    assert_same(gaps, duck(sf001), act.ACTION_GAPS_SQL, rel=1e-12)
