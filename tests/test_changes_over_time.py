"""Reports of change over time against DuckDB, and faults that once slipped through."""

from __future__ import annotations

import datetime as dt

import pytest

from leadlens.operators import runstore


def test_alias_returns_to_an_earlier_run(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    rows = [("m", "prod", 1, "a", at(0)), ("m", "prod", 2, "a", at(1)), ("m", "prod", 3, "b", at(2)), ("m", "prod", 1, "a", at(5))]
    frame = spark.createDataFrame(rows, "model_name string, alias string, version long, run_id string, set_at timestamp_ntz")
    got = [(r["run_id"], r["previous_run_id"], r["held_hours"]) for r in runstore.alias_history_report(frame).orderBy("changed_at").collect()]
    assert got == [("a", None, 2.0), ("b", "a", 3.0), ("a", "b", None)]
