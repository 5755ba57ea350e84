"""Daily sign-up counts of landed new leads, kept up to date as files land.

The stream validates lines exactly as the batch ingestion does and keeps, per
user id, the row ingestion would keep (greatest file name, landing time, line)
as streaming state.  A later submission that moves a lead's date therefore
moves its count, and a redelivered file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.session import fresh_work_path
from leadlens.sources.new_leads import validated
from leadlens.sources.tables import NEW_LEADS_SCHEMA
from leadlens.streaming import landed_files, single_file_glob
from leadlens.streaming.sinks import batch_writer, latest_by_key


def kept_signups(lines: DataFrame) -> DataFrame:
    """Per user id: the sign-up time of the row with the greatest
    (file_name, landed_at, line_no) among valid lines."""
    good = validated(lines).where(F.col("reason").isNull())
    return good.groupBy("user_id").agg(
        F.max_by(F.col("signup_ts"), F.struct("file_name", "landed_at", "line_no")).alias("signup_date"),
    )


def start_signups(spark: SparkSession, source: str, out: str, checkpoint: str):
    lines = landed_files(spark, NEW_LEADS_SCHEMA, source)
    return (
        kept_signups(lines)
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_signups_daily(spark: SparkSession, out: str) -> DataFrame:
    users = latest_by_key(spark, out, ["user_id"])
    return users.groupBy(F.to_date("signup_date").alias("signup_day")).agg(F.count(F.lit(1)).alias("leads"))


def stream_signups_daily(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    start_signups(spark, source, out, checkpoint).awaitTermination()
    return current_signups_daily(spark, out)


def run_stream_signups_daily(spark: SparkSession, base: str) -> DataFrame:
    work = fresh_work_path(spark, "signups_daily")
    source = single_file_glob(f"{base.rstrip('/')}/new_leads.parquet")
    return stream_signups_daily(spark, source, f"{work}/out", f"{work}/checkpoint")
