"""Ingesting the activity log into a date-partitioned table.

The log is kept exactly as read.  A daily report checks it against the leads:
events, distinct users, events of unknown users, null categories, bad
durations (null or negative) and late rows (rows preceded in their file by a
newer row).  Late rows need file order: it comes from the Parquet row index,
and the running maximum of earlier timestamps is computed in two levels (within
fixed-size chunks of a file, then across chunks) so no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.functions.ranking import salt
from leadlens.session import fresh_work_path
from leadlens.sources.tables import read_table

CHUNK_ROWS = 1_000_000


def with_file_order(activity: DataFrame) -> DataFrame:
    """Add the source file and row position of every row (Parquet sources)."""
    return activity.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def flag_late_rows(ordered: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``late`` is true when an earlier row of the same file has a later timestamp."""
    chunked = ordered.withColumn("_chunk", F.floor(F.col("_row") / F.lit(chunk_rows)))
    within = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    chunked = chunked.withColumn("_prior_in_chunk", F.max("timestamp").over(within))
    chunk_max = chunked.groupBy("_file", "_chunk").agg(F.max("timestamp").alias("_cmax"))
    across = Window.partitionBy("_file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prior = chunk_max.select("_file", "_chunk", F.max("_cmax").over(across).alias("_prior_chunks"))
    joined = chunked.join(chunk_prior, on=["_file", "_chunk"], how="inner")
    prior = F.greatest(F.col("_prior_in_chunk"), F.col("_prior_chunks"))
    return joined.withColumn("late", F.coalesce(prior > F.col("timestamp"), F.lit(False))).drop(
        "_chunk", "_prior_in_chunk", "_prior_chunks"
    )


def activity_log_report(activity: DataFrame, leads: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Per event date: events, users, unknown-user, null-category, bad-duration
    and late rows.  ``activity`` must carry ``_file`` and ``_row``."""
    known = leads.select("user_id").distinct().withColumn("_known", F.lit(True))
    rows = flag_late_rows(activity).join(known, on="user_id", how="left")
    first = rows.groupBy(
        F.to_date("timestamp").alias("event_date"), salt("user_id", salt_buckets).alias("_salt")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("_known").isNull()).alias("unknown_user_events"),
        F.count_if(F.col("action_category").isNull()).alias("null_category_events"),
        F.count_if(F.col("duration_seconds").isNull() | (F.col("duration_seconds") < 0)).alias("bad_duration_events"),
        F.count_if(F.col("late")).alias("late_events"),
    )
    cols = ["events", "users", "unknown_user_events", "null_category_events", "bad_duration_events", "late_events"]
    return first.groupBy("event_date").agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def write_activity_log(activity: DataFrame, path: str) -> None:
    """Write the log partitioned by event date, rows in timestamp order within a
    date, replacing only the dates present.  Range partitioning on the timestamp
    splits a busy date over several tasks (adaptive execution sizes them) while
    the part-file order keeps time order."""
    out = (
        activity.repartitionByRange("timestamp")
        .withColumn("event_date", F.to_date("timestamp"))
        .sortWithinPartitions("event_date", "timestamp")
    )
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)


def ingest_activity_log(activity: DataFrame, leads: DataFrame, path: str) -> DataFrame:
    """Write the log as a date-partitioned table and return the daily report."""
    write_activity_log(activity.select("timestamp", "user_id", "action_category", "action_type", "duration_seconds"), path)
    return activity_log_report(with_file_order(activity), leads)


# DuckDB over the Parquet file itself, since late rows need the file order.
INGEST_ACTIVITY_LOG_SQL_TEMPLATE = """
WITH a AS (SELECT *, max(timestamp) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       AS prior FROM read_parquet('{activity}', file_row_number = true)),
k AS (SELECT DISTINCT user_id FROM leads)
SELECT CAST(timestamp AS DATE) AS event_date, count(*)::BIGINT AS events, count(DISTINCT a.user_id)::BIGINT AS users,
       count(*) FILTER (WHERE k.user_id IS NULL)::BIGINT AS unknown_user_events,
       count(*) FILTER (WHERE action_category IS NULL)::BIGINT AS null_category_events,
       count(*) FILTER (WHERE duration_seconds IS NULL OR duration_seconds < 0)::BIGINT AS bad_duration_events,
       count(*) FILTER (WHERE prior > timestamp)::BIGINT AS late_events
FROM a LEFT JOIN k ON k.user_id = a.user_id GROUP BY 1
"""


def run_ingest_activity_log(spark: SparkSession, base: str) -> DataFrame:
    activity = read_table(spark, base, "activity")
    return ingest_activity_log(activity, read_table(spark, base, "leads"), fresh_work_path(spark, "activity_log"))
