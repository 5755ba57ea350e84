"""Running per-user activity totals over the event log read as a stream.

No watermark is set: late rows count whatever their delay, and the per-user
state lives in the checkpoint, so a restart neither loses nor double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.activity import FEATURE_VIEW_ACTION
from leadlens.session import fresh_work_path
from leadlens.sources.tables import ACTIVITY_SCHEMA
from leadlens.streaming import landed_files, single_file_glob
from leadlens.streaming.sinks import batch_writer, latest_by_key

COLUMNS = ["user_id", "events", "first_event", "last_event", "feature_views", "total_duration"]


def activity_totals(events: DataFrame) -> DataFrame:
    """Per-user totals; the same expression serves streams and tables."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count_if(F.col("action_type") == FEATURE_VIEW_ACTION).alias("feature_views"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("long").alias("total_duration"),
    )


def start_activity_counts(spark: SparkSession, source: str, out: str, checkpoint: str):
    """Start the stream (available files, then stop) and return the query."""
    events = landed_files(spark, ACTIVITY_SCHEMA, source)
    return (
        activity_totals(events)
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_activity_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_by_key(spark, out, ["user_id"]).select(*COLUMNS)


def stream_activity_counts(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    start_activity_counts(spark, source, out, checkpoint).awaitTermination()
    return current_activity_counts(spark, out)


def run_stream_activity_counts(spark: SparkSession, base: str) -> DataFrame:
    work = fresh_work_path(spark, "activity_counts")
    source = single_file_glob(f"{base.rstrip('/')}/activity.parquet")
    return stream_activity_counts(spark, source, f"{work}/out", f"{work}/checkpoint")
