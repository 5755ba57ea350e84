"""Approximate activity summaries with bounded memory per task.

* Daily distinct users use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, so each estimate is well inside 5%.
* Top action types use mergeable Misra-Gries summaries: every partition keeps at
  most ``counters`` counts (pandas inside the task, one pass), the per-partition
  summaries are added up by a normal aggregation, and the top k are taken from
  the sums.  Each estimate undercounts by at most rows / (counters + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.tables import read_activity

HLL_RSD = 0.01
MG_COUNTERS = 2000


def approx_active_leads_daily(activity: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Per activity day: exact events and estimated distinct users."""
    return activity.groupBy(F.to_date("timestamp").alias("activity_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_estimate"),
    )


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        for pdf in batches:
            for key, n in pdf["action_type"].value_counts(dropna=True).items():
                counts[key] = counts.get(key, 0) + int(n)
            if len(counts) > counters:
                # Subtract the (counters + 1)-th largest count from all and drop
                # the non-positive ones: the mergeable Misra-Gries reduction.
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        if counts:
            yield pd.DataFrame({"action_type": list(counts), "n": list(counts.values())})

    return summarise


def approx_top_actions(activity: DataFrame, k: int = 10, counters: int = MG_COUNTERS) -> DataFrame:
    """At most k action types with estimated counts, commonest first."""
    summaries = activity.select("action_type").mapInPandas(_misra_gries(counters), "action_type string, n long")
    estimates = summaries.groupBy("action_type").agg(F.sum("n").cast("double").alias("estimated_count"))
    return estimates.orderBy(F.col("estimated_count").desc(), F.col("action_type").asc()).limit(k)


def run_approx_active_leads_daily(spark: SparkSession, base: str) -> DataFrame:
    return approx_active_leads_daily(read_activity(spark, base))


def run_approx_top_actions(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_actions(read_activity(spark, base))
