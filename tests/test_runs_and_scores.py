"""Run-store and score-history queries against DuckDB."""

from __future__ import annotations

import pytest

from leadlens.operators import runstore as rs
from leadlens.operators import score_history as sh
from leadlens.sources.tables import read_leads, read_table
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_run_store_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    runs, params, metrics, aliases = (
        read_table(spark, base, t) for t in ("runs", "run_params", "run_metrics", "model_aliases")
    )
    con = duck(base)
    assert_same(rs.record_model_runs(runs, params, metrics), con, rs.RECORD_MODEL_RUNS_SQL)
    assert_same(rs.trial_leaderboard(runs, metrics), con, rs.TRIAL_LEADERBOARD_SQL)
    assert_same(rs.best_boosting_round(runs, metrics), con, rs.BEST_BOOSTING_ROUND_SQL)
    assert_same(rs.model_family_comparison(runs, metrics), con, rs.MODEL_FAMILY_COMPARISON_SQL)
    assert_same(rs.parameter_correlation(runs, params, metrics), con, rs.PARAMETER_CORRELATION_SQL, rel=1e-9, abs_=1e-12)
    assert_same(rs.resolve_model_alias(aliases, runs), con, rs.RESOLVE_MODEL_ALIAS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_score_history_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    hist, leads = read_table(spark, base, "score_history"), read_leads(spark, base)
    con = duck(base)
    assert_same(sh.effective_score_snapshots(hist), con, sh.EFFECTIVE_SCORE_SNAPSHOTS_SQL)
    assert_same(sh.score_auc_by_run(hist, leads), con, sh.SCORE_AUC_BY_RUN_SQL)
    assert_same(sh.score_classification_metrics(hist, leads), con, sh.SCORE_CLASSIFICATION_METRICS_SQL)
    assert_same(sh.score_batch_summary(hist), con, sh.SCORE_BATCH_SUMMARY_SQL)


def test_score_lift_by_decile_matches_brute_force(spark, sf001):
    import numpy as np

    hist, leads = read_table(spark, sf001, "score_history"), read_leads(spark, sf001)
    got = {
        (r["score_date"], r["scored_at"], r["version"], r["decile"]): (r["leads"], r["conversions"])
        for r in sh.score_lift_by_decile(hist, leads).collect()
    }
    matched = sh._matched(hist, leads).select("score_date", "scored_at", "version", "conversion_probability", "converted").toPandas()
    expected = {}
    for key, grp in matched.groupby(["score_date", "scored_at", "version"]):
        p = grp["conversion_probability"].to_numpy()
        cuts = [np.quantile(p, 1.0 - j / 10) for j in range(1, 10)]
        dec = 1 + np.array([sum(x < c for c in cuts) for x in p])
        for d in np.unique(dec):
            sel = dec == d
            expected[(key[0], key[1].to_pydatetime(), key[2], int(d))] = (int(sel.sum()), int(grp["converted"].to_numpy()[sel].sum()))
    assert got == expected
