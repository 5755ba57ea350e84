"""Ingesting landed lead files and the activity log."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadlens.sources import activity_log as al
from leadlens.sources.tables import read_table
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_activity_log_report_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    activity, leads = read_table(spark, base, "activity"), read_table(spark, base, "leads")
    out = os.path.join(tempfile.mkdtemp(prefix="activity-"), "log")
    report = al.ingest_activity_log(activity, leads, out)
    sql = al.INGEST_ACTIVITY_LOG_SQL_TEMPLATE.format(activity=os.path.join(base, "activity.parquet"))
    assert_same(report, duck(base), sql)
    written = spark.read.parquet(out)
    assert written.count() == activity.count()
    # within each date folder, part files in name order hold rows in timestamp order
    import pyarrow.parquet as pq

    for folder in sorted(os.listdir(out)):
        if not folder.startswith("event_date="):
            continue
        files = sorted(f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".parquet"))
        ts = [t for f in files for t in pq.read_table(os.path.join(out, folder, f))["timestamp"].to_pylist()]
        assert ts == sorted(ts)


def test_late_rows_span_chunks(spark):
    import datetime as dt

    t = dt.datetime
    df = spark.createDataFrame(
        [("f", i, t(2024, 1, 1, h)) for i, h in enumerate([1, 5, 3, 6, 2, 7, 7, 4])],
        "_file string, _row long, timestamp timestamp_ntz",
    )
    late = {r["_row"]: r["late"] for r in al.flag_late_rows(df, chunk_rows=3).collect()}
    assert late == {0: False, 1: False, 2: True, 3: False, 4: True, 5: False, 6: False, 7: True}
