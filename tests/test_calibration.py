"""Calibrated scores against the closed form of the rising least-squares fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from leadlens.operators import score_history


def test_rising_fit_equals_its_closed_form():
    rng = np.random.default_rng(3)
    n = rng.integers(1, 6, 40)
    frame = pd.DataFrame({"conversion_probability": rng.permutation(40) / 40, "n": n, "converted": rng.integers(0, n + 1)})
    got = score_history._rising_fit(frame)
    c, n = got["converted"].to_numpy(), got["n"].to_numpy()
    mean = lambda a, b: c[a : b + 1].sum() / n[a : b + 1].sum()
    expected = [max(min(mean(a, b) for b in range(i, 40)) for a in range(i + 1)) for i in range(40)]
    assert got["calibrated_probability"].to_numpy() == pytest.approx(np.array(expected))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_calibration_keeps_each_versions_total(spark, request, which):
    found = score_history.run_calibrate_scores(spark, request.getfixturevalue(which)).toPandas()
    assert len(found) and found["calibrated_probability"].between(0, 1).all()
    for _, rows in found.sort_values("conversion_probability").groupby("version"):
        assert rows["calibrated_probability"].is_monotonic_increasing
        assert (rows["calibrated_probability"] * rows["n"]).sum() == pytest.approx(rows["converted"].sum())
