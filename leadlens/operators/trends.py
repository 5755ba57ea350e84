"""Sign-up trend reports.

All work on the distinct lead rows and a timestamp column (``signup_date`` by
default).  Days, months, weekdays and hours without sign-ups are absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.expressions import floor_days
from leadlens.sources.tables import distinct_leads, read_leads


def _dated(leads: DataFrame, column: str) -> DataFrame:
    return distinct_leads(leads).where(F.col(column).isNotNull()).select(F.col(column).alias("ts"))


def signup_span(leads: DataFrame, column: str = "signup_date") -> DataFrame:
    """Total leads, first and last sign-up, and the floored days between them."""
    return (
        distinct_leads(leads)
        .agg(
            F.count(F.lit(1)).alias("total_leads"),
            F.min(column).alias("first_signup"),
            F.max(column).alias("last_signup"),
        )
        .withColumn("span_days", floor_days("first_signup", "last_signup"))
    )


SIGNUP_SPAN_SQL = """
WITH l AS (SELECT DISTINCT * FROM leads)
SELECT count(*)::BIGINT AS total_leads, min(signup_date) AS first_signup, max(signup_date) AS last_signup,
       floor(date_diff('microsecond', min(signup_date), max(signup_date)) / 86400000000.0)::BIGINT AS span_days
FROM l
"""


def signups_daily(leads: DataFrame, column: str = "signup_date") -> DataFrame:
    """Sign-ups per calendar day."""
    return (
        _dated(leads, column)
        .groupBy(F.to_date("ts").alias("signup_day"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )


SIGNUPS_DAILY_SQL = """
SELECT CAST(signup_date AS DATE) AS signup_day, count(*)::BIGINT AS signups
FROM (SELECT DISTINCT * FROM leads) WHERE signup_date IS NOT NULL GROUP BY 1
"""


def signups_daily_stats(leads: DataFrame, column: str = "signup_date") -> DataFrame:
    """Mean, highest and lowest daily sign-ups with the best and worst day
    (the earliest day wins a tie)."""
    daily = signups_daily(leads, column)
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("signups").alias("mean_per_day"),
        F.max("signups").alias("max_per_day"),
        F.min("signups").alias("min_per_day"),
        F.min_by("signup_day", F.struct(-F.col("signups"), F.col("signup_day"))).alias("best_day"),
        F.min_by("signup_day", F.struct(F.col("signups"), F.col("signup_day"))).alias("worst_day"),
    )


SIGNUPS_DAILY_STATS_SQL = f"""
WITH d AS ({SIGNUPS_DAILY_SQL})
SELECT count(*)::BIGINT AS days, avg(signups) AS mean_per_day, max(signups) AS max_per_day,
       min(signups) AS min_per_day,
       arg_min(signup_day, (-signups, signup_day)) AS best_day,
       arg_min(signup_day, (signups, signup_day)) AS worst_day
FROM d
"""


def signups_monthly(leads: DataFrame, column: str = "signup_date") -> DataFrame:
    """Sign-ups per calendar year and month."""
    return (
        _dated(leads, column)
        .groupBy(F.year("ts").alias("year"), F.month("ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )


SIGNUPS_MONTHLY_SQL = """
SELECT year(signup_date)::INT AS year, month(signup_date)::INT AS month, count(*)::BIGINT AS signups
FROM (SELECT DISTINCT * FROM leads) WHERE signup_date IS NOT NULL GROUP BY 1, 2
"""


def signups_monthly_stats(leads: DataFrame, column: str = "signup_date") -> DataFrame:
    """Mean, highest and lowest monthly sign-ups."""
    return signups_monthly(leads, column).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("signups").alias("mean_per_month"),
        F.max("signups").alias("max_per_month"),
        F.min("signups").alias("min_per_month"),
    )


SIGNUPS_MONTHLY_STATS_SQL = f"""
WITH m AS ({SIGNUPS_MONTHLY_SQL})
SELECT count(*)::BIGINT AS months, avg(signups) AS mean_per_month, max(signups) AS max_per_month,
       min(signups) AS min_per_month FROM m
"""


def signups_by_weekday(leads: DataFrame, column: str = "signup_date") -> DataFrame:
    """Sign-ups per weekday, named in full (Monday .. Sunday)."""
    return (
        _dated(leads, column)
        .groupBy(F.date_format("ts", "EEEE").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )


SIGNUPS_BY_WEEKDAY_SQL = """
SELECT dayname(signup_date) AS weekday, count(*)::BIGINT AS signups
FROM (SELECT DISTINCT * FROM leads) WHERE signup_date IS NOT NULL GROUP BY 1
"""


def signups_by_hour(leads: DataFrame, column: str = "signup_date") -> DataFrame:
    """Sign-ups per hour of the day (0 to 23)."""
    return (
        _dated(leads, column)
        .groupBy(F.hour("ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )


SIGNUPS_BY_HOUR_SQL = """
SELECT hour(signup_date)::INT AS hour, count(*)::BIGINT AS signups
FROM (SELECT DISTINCT * FROM leads) WHERE signup_date IS NOT NULL GROUP BY 1
"""


def run_signup_span(spark: SparkSession, base: str) -> DataFrame:
    return signup_span(read_leads(spark, base))


def run_signups_daily(spark: SparkSession, base: str) -> DataFrame:
    return signups_daily(read_leads(spark, base))


def run_signups_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    return signups_daily_stats(read_leads(spark, base))


def run_signups_monthly(spark: SparkSession, base: str) -> DataFrame:
    return signups_monthly(read_leads(spark, base))


def run_signups_monthly_stats(spark: SparkSession, base: str) -> DataFrame:
    return signups_monthly_stats(read_leads(spark, base))


def run_signups_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    return signups_by_weekday(read_leads(spark, base))


def run_signups_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return signups_by_hour(read_leads(spark, base))
