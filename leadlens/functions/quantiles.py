"""Exact quantiles of many columns without holding a column in one task.

Input is a histogram: one row per (column_name, value) with its ``count``.  It
is range-partitioned and sorted on (column_name, value) and checkpointed, so
partition order is value order.  One small aggregate gives each partition's
count per column; from those, every task knows how many values of a column lie
in earlier partitions, walks its own sorted rows once and emits only the rows
holding the two ranks around each requested position ((n - 1) * q, linear
interpolation between them).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import ensure_checkpoint_dir


def exact_quantiles(hist: DataFrame, qs: Sequence[float], value_type: str = "double") -> DataFrame:
    """(column_name, q, lo, hi, frac) for every column and quantile: the values at
    ranks floor(pos) and floor(pos) + 1 (capped) and the fraction pos - floor(pos).
    ``hist`` holds non-null values only."""
    qs = [float(q) for q in qs]
    ensure_checkpoint_dir(hist.sparkSession)
    ordered = (
        hist.repartitionByRange("column_name", "value")
        .sortWithinPartitions("column_name", "value")
        .checkpoint(eager=True)
        .withColumn("_pid", F.spark_partition_id())
    )
    parts = ordered.groupBy("_pid", "column_name").agg(F.sum("count").alias("n")).collect()
    totals: dict[str, int] = {}
    offsets: dict[tuple[int, str], int] = {}
    for r in sorted(parts, key=lambda r: r["_pid"]):
        offsets[(r["_pid"], r["column_name"])] = totals.get(r["column_name"], 0)
        totals[r["column_name"]] = totals.get(r["column_name"], 0) + int(r["n"])
    wanted = {
        c: [(i, int(np.floor((n - 1) * q)), min(int(np.floor((n - 1) * q)) + 1, n - 1), (n - 1) * q - np.floor((n - 1) * q))
            for i, q in enumerate(qs)]
        for c, n in totals.items()
    }

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running: dict[str, int] = {}
        for pdf in batches:
            out = []
            for (pid, col), grp in pdf.groupby(["_pid", "column_name"], sort=False):
                start = running.get(col, offsets[(pid, col)])
                counts = grp["count"].to_numpy()
                before = start + np.concatenate([[0], np.cumsum(counts)[:-1]])
                values = grp["value"].to_numpy()
                for i, lo, hi, frac in wanted[col]:
                    for which, rank in (("lo", lo), ("hi", hi)):
                        hit = np.flatnonzero((before <= rank) & (rank < before + counts))
                        if len(hit):
                            out.append((col, i, which, values[hit[0]], frac))
                running[col] = start + int(counts.sum())
            if out:
                yield pd.DataFrame(out, columns=["column_name", "q", "which", "value", "frac"])

    found = ordered.select("_pid", "column_name", "value", "count").mapInPandas(
        locate, f"column_name string, q int, which string, value {value_type}, frac double"
    )
    return found.groupBy("column_name", "q").agg(
        F.max(F.when(F.col("which") == "lo", F.col("value"))).alias("lo"),
        F.max(F.when(F.col("which") == "hi", F.col("value"))).alias("hi"),
        F.max("frac").alias("frac"),
    )
