"""The training table, splits, tags and class weights against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadlens.operators import activity as act
from leadlens.plans import training_set as ts
from leadlens.sources.tables import read_activity, read_leads
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_training_table_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    leads, activity = read_leads(spark, base), read_activity(spark, base)
    con = duck(base)
    table = ts.build_training_set(leads, activity)
    assert_same(table, con, ts.BUILD_TRAINING_SET_SQL)
    assert_same(ts.lead_feature_coverage(table), con, ts.LEAD_FEATURE_COVERAGE_SQL)
    assert_same(act.activity_features_as_of(leads, activity, act.latest_timestamp(activity)), con,
                act.ACTIVITY_FEATURES_AS_OF_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_small_tables_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    leads = read_leads(spark, base)
    con = duck(base)
    assert_same(ts.temporal_split(leads), con, ts.TEMPORAL_SPLIT_SQL)
    assert_same(ts.required_feature_tags(leads), con, ts.REQUIRED_FEATURE_TAGS_SQL)
    assert_same(ts.lead_class_weights(leads), con, ts.BALANCED_CLASS_WEIGHTS_SQL)


def test_splits_are_disjoint_and_weights_balance(spark, sf001):
    leads = read_leads(spark, sf001)
    split = ts.temporal_split(leads)
    assert split.groupBy("user_id").count().where(F.col("count") > 1).count() == 0
    w = ts.lead_class_weights(leads).collect()
    n = sum(r["rows"] for r in w)
    assert abs(sum(r["rows"] * r["weight"] for r in w) - n) < 1e-9


def test_each_event_is_counted_once_for_all_cutoffs(spark, sf001):
    """The log is aggregated by one set of expressions, not by one per cutoff."""
    table = ts.build_training_set(read_leads(spark, sf001), read_activity(spark, sf001))
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count(f"= {act.FEATURE_VIEW_ACTION})") == 1
