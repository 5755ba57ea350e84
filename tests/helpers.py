"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "leads",
    "activity",
    "new_leads",
    "runs",
    "run_params",
    "run_metrics",
    "model_aliases",
    "score_history",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9, sort: bool = True):
    expected_df = con.execute(sql)
    exp_cols = [d[0] for d in expected_df.description]
    expected = rows_of(expected_df.fetchall())
    assert spark_df.columns == exp_cols, (spark_df.columns, exp_cols)
    got = spark_rows(spark_df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if sort:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert _close(g, e, rel, abs_), f"\n got {g}\n exp {e}"
