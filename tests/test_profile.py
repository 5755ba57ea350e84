"""Profiling queries against DuckDB and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadlens.operators import profile as pf
from leadlens.sources.tables import read_table
from tests.helpers import assert_same, duck, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    leads, activity = read_table(spark, base, "leads"), read_table(spark, base, "activity")
    con = duck(base)
    assert_same(pf.profile_boolean_columns(leads), con, pf.PROFILE_BOOLEAN_COLUMNS_SQL)
    assert_same(pf.profile_numeric_columns(activity), con, pf.PROFILE_NUMERIC_COLUMNS_SQL, rel=1e-9)
    assert_same(pf.profile_date_columns(leads), con, pf.PROFILE_DATE_COLUMNS_SQL)


def test_column_kinds(spark, sf001):
    leads = read_table(spark, sf001, "leads")
    kinds = {r["column_name"]: r["kind"] for r in pf.profile_column_kinds(leads).collect()}
    assert kinds["converted"] == "boolean"
    assert kinds["signup_date"] == "date" and kinds["conversion_date"] == "date"
    assert kinds["lead_source"] == "categorical" and kinds["user_id"] == "categorical"
    new = read_table(spark, sf001, "new_leads")
    nk = {r["column_name"]: r["kind"] for r in pf.profile_column_kinds(new).collect()}
    assert nk["line_no"] == "numeric" and nk["landed_at"] == "date"


def test_text_dates_and_empty_columns(spark):
    df = spark.createDataFrame(
        [("2024-01-02", None, "x", 1.0), ("2024-01-03 10:00:00", None, None, float("nan")), (None, None, "2024", None)],
        "d string, e string, c string, n double",
    )
    kinds = {r["column_name"]: r["kind"] for r in pf.profile_column_kinds(df).collect()}
    assert kinds == {"d": "date", "e": "empty", "c": "categorical", "n": "numeric"}
    num = pf.profile_numeric_columns(df).collect()[0]
    assert (num["nulls"], num["count"], num["std"]) == (2, 1, None)
    cat = pf.profile_categorical_columns(df).collect()[0]
    assert cat["distinct_values"] == 2 and cat["nulls"] == 1
    assert [(v["value"], v["count"]) for v in cat["top_values"]] == [("2024", 1), ("x", 1)]


def test_approx_percentiles_are_values_near_their_rank(spark, sf001):
    activity = read_table(spark, sf001, "activity")
    approx = pf.profile_numeric_columns_approx(activity).collect()[0]
    vals = sorted(r[0] for r in activity.where(F.col("duration_seconds").isNotNull()).select("duration_seconds").collect())
    n = len(vals)
    prev = None
    for name, q in zip(["p1", "p5", "p25", "p50", "p75", "p95", "p99"], [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]):
        v = approx[name]
        ranks = [i for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(r - (n - 1) * q) for r in ranks) <= 0.01 * n + 1
        assert prev is None or v >= prev
        prev = v


def test_exact_quantiles_across_many_partitions(spark):
    import numpy as np

    from leadlens.functions.quantiles import exact_quantiles

    rng = np.random.RandomState(7)
    rows = [("a", float(v)) for v in rng.randint(0, 50, 500)] + [("b", float(v)) for v in rng.normal(size=301)]
    df = spark.createDataFrame(rows, "column_name string, value double").repartition(13)
    hist = df.groupBy("column_name", "value").count()
    qs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    got = {
        (r["column_name"], r["q"]): r["lo"] + (r["hi"] - r["lo"]) * r["frac"]
        for r in exact_quantiles(hist, qs).collect()
    }
    for col in ("a", "b"):
        vals = np.array([v for c, v in rows if c == col])
        for i, q in enumerate(qs):
            assert got[(col, i)] == pytest.approx(np.quantile(vals, q), abs=1e-12)
