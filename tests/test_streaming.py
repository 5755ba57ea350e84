"""Streams equal their batch counterparts, across restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from leadlens.sources.tables import read_activity, read_table
from leadlens.streaming import activity_counts as ac
from tests.helpers import spark_rows


def _split_into_files(df, folder, parts):
    """Write a table as several files landing one after another."""
    os.makedirs(folder, exist_ok=True)
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    files = []
    for k in range(parts):
        lo, hi = n * k // parts, n * (k + 1) // parts
        piece = ordered.where((F.col("_i") >= 0)).orderBy("_i").limit(hi).subtract(ordered.orderBy("_i").limit(lo))
        path = os.path.join(folder, f"part-{k:03d}")
        piece.drop("_i").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def test_activity_counts_restart_equals_batch(spark, sf001):
    activity = read_activity(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(landing)
    pieces = _split_into_files(activity, staging, 3)
    files = []
    for p in pieces:
        files += [os.path.join(p, f) for f in os.listdir(p) if f.endswith(".parquet")]
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    # two files land, the stream runs and stops; the third lands and the stream restarts
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(landing, f"f{i}.parquet"))
    ac.stream_activity_counts(spark, landing, out, ck)
    os.link(files[2], os.path.join(landing, "f2.parquet"))
    got = ac.stream_activity_counts(spark, landing, out, ck)
    # a replay of the last batch with nothing new changes nothing
    again = ac.stream_activity_counts(spark, landing, out, ck)
    expected = ac.activity_totals(activity)
    assert sorted(spark_rows(got)) == sorted(spark_rows(expected)) == sorted(spark_rows(again))


def test_waiting_files_are_read_together(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    activity = read_activity(spark, sf001)
    activity.repartition(5).write.parquet(f"{work}/landing")
    got = ac.stream_activity_counts(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint")
    assert sorted(spark_rows(got)) == sorted(spark_rows(ac.activity_totals(activity)))
    assert len([f for f in os.listdir(f"{work}/out") if f.startswith("batch_id=")]) == 1
