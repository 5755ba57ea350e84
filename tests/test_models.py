"""Model fits, explanations and searches: laws that hold for any data."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from leadlens.plans import models
from leadlens.plans.encoding import encode_features_long, fit_feature_vocabulary
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return models.FittedRows(spark, sf001)


def test_vocabulary_is_sorted_and_long_form_matches(spark, rows):
    vocab = fit_feature_vocabulary(rows.rows).orderBy("index").collect()
    names = [r["feature"] for r in vocab]
    assert names == sorted(names) and [r["index"] for r in vocab] == list(range(len(names)))
    long = encode_features_long(rows.rows, fit_feature_vocabulary(rows.rows))
    assert long.where(F.col("value") == 0).count() == 0
    # the long form and the model's vectors hold the same non-zero values
    dense = {
        (r["user_id"], i): v
        for r in rows.encoded.collect()
        for i, v in zip(r["features"].indices if hasattr(r["features"], "indices") else range(len(r["features"])),
                        r["features"].values if hasattr(r["features"], "indices") else r["features"].toArray())
        if v != 0
    }
    assert {(r["user_id"], r["index"]): r["value"] for r in long.collect()} == dense


def test_fits_give_probabilities_for_every_lead(spark, rows):
    n = rows.rows.count()
    for fit in (models.fit_logistic, models.fit_decision_tree, models.fit_random_forest, models.fit_boosted_trees):
        p = models.positive_probability(fit(rows), rows.encoded).collect()
        assert len(p) == n
        assert all(0.0 <= r["probability"] <= 1.0 for r in p)


def test_tree_fits_repeat(spark, rows):
    a = models.positive_probability(models.fit_random_forest(rows), rows.encoded)
    b = models.positive_probability(models.fit_random_forest(rows), rows.encoded)
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


def _design(rows):
    import numpy as np

    data = rows.part("train").select("features", "label").collect()
    x = np.array([r["features"].toArray() for r in data])
    y = np.array([r["label"] for r in data])
    return x, y


@pytest.mark.parametrize("C", [0.01, 1.0])
def test_l1_logistic_is_at_its_optimum(spark, rows, C):
    import numpy as np

    model = models.fit_logistic(rows, C, "l1")
    x, y = _design(rows)
    w, b = model.coefficients.toArray(), model.intercept
    slope = x.T @ (1.0 / (1.0 + np.exp(-(x @ w + b))) - y)
    fault = np.where(w != 0, np.abs(slope + np.sign(w) / C), np.maximum(np.abs(slope) - 1.0 / C, 0.0))
    assert (fault / np.maximum(1.0, np.abs(x).max(axis=0))).max() < 1e-3


def test_l1_logistic_is_sparser_with_a_stronger_penalty(spark, rows):
    weak = models.fit_logistic(rows, C=10.0, penalty="l1").coefficients.toArray()
    strong = models.fit_logistic(rows, C=0.01, penalty="l1").coefficients.toArray()
    assert (strong != 0).sum() <= (weak != 0).sum()
    p = models.positive_probability(models.fit_logistic(rows, C=1.0, penalty="l1"), rows.encoded).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in p)
