"""Moving a model alias, and turning encoded rows back into named features."""

from __future__ import annotations

import pytest
from leadlens.plans import models
from leadlens.sources.tables import read_table


def test_decoded_rows_equal_the_long_form(spark, sf001):
    decoded = {r["user_id"]: r["features"] for r in models.run_decode_features(spark, sf001).collect()}
    long: dict[str, dict[str, float]] = {u: {} for u in decoded}
    for r in models.run_encode_features_long(spark, sf001).collect():
        long[r["user_id"]][r["feature"]] = r["value"]
    assert decoded == long
