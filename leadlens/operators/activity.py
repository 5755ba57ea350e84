"""Per-event and per-user views of the activity log.

The log is large and skewed: one demo account can hold a large share of all
events.  Per-user work is therefore either aggregated map-side first (partial
aggregation) or split by (user, time bucket) before any ordering step, so no
single task has to sort one user's whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import floor_days, hours_between, pct, round_half_even
from leadlens.functions.ranking import global_row_number, salt
from leadlens.sources.tables import distinct_leads, read_activity, read_leads, read_table

FEATURE_VIEW_ACTION = "view_features"
# Business hours: events whose hour of day lies in 9..17, both ends included.
BUSINESS_HOURS = (9, 17)
# High-value actions that drive the activity score.
HIGH_VALUE_ACTIONS = ("connect_api", "book_demo", "build_course", "send_invite")
TOP_ACTIONS = 10
# Guard on vocabularies that are collected to the driver to build feature maps.
MAX_VOCABULARY = 100_000


def before(activity: DataFrame, cutoff: dt.datetime | str | Column | None) -> DataFrame:
    """Rows strictly before ``cutoff`` (all rows when it is None)."""
    if cutoff is None:
        return activity
    c = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp_ntz")
    return activity.where(F.col("timestamp") < c)


def latest_timestamp(activity: DataFrame) -> dt.datetime | None:
    """The greatest event time of the log (one value reaches the driver)."""
    return activity.agg(F.max("timestamp").alias("m")).first()["m"]


# ---------------------------------------------------------------- top actions


def top_action_types(activity: DataFrame, k: int = TOP_ACTIONS, cutoff=None) -> DataFrame:
    """The k commonest action types before ``cutoff``; ties by code-point order."""
    counts = before(activity, cutoff).groupBy("action_type").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("action_type").asc()]
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "action_type",
        "events",
    )


def top_action_list(activity: DataFrame, k: int = TOP_ACTIONS, cutoff=None) -> list[str]:
    return [r["action_type"] for r in top_action_types(activity, k, cutoff).collect()]


TOP_ACTION_TYPES_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, action_type))::INT AS rank, action_type,
       count(*)::BIGINT AS events
FROM activity GROUP BY action_type QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- gaps


_EPOCH = dt.datetime(1970, 1, 1)
BUCKET_MICROS = {"hour": 3_600_000_000, "day": 86_400_000_000}


def _bucket(ts: Column, unit: str) -> Column:
    """A time bucket number that never decreases with time (no zone involved)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)
    return F.floor(micros / F.lit(BUCKET_MICROS[unit])).cast("long")


# A user with more events than this has its ordering window split by hour, so
# no task sorts more than about an hour of one user's events.
HEAVY_USER_ROWS = 2_000_000


def with_previous_event(
    events: DataFrame, bucket_unit: str = "hour", heavy_rows: int = HEAVY_USER_ROWS
) -> DataFrame:
    """Add ``prev_timestamp`` and ``gap_hours`` to every event.

    Within a user, rows are ordered by timestamp, then action_type, then
    action_category and duration_seconds with nulls first.  The ordering window
    runs per (user, bucket): users with more than ``heavy_rows`` events get one
    bucket per hour, all others a single bucket.  The first row of a bucket takes
    the latest time of the user's previous non-empty bucket from a small
    per-bucket table.  The heavy users are found by one partially aggregated
    count (a small job run first); there are at most rows / ``heavy_rows`` of
    them, so their id list is broadcast.  With no heavy user the window simply
    runs per user.
    """
    tie_order = [
        F.col("timestamp").asc(),
        F.col("action_type").asc(),
        F.col("action_category").asc_nulls_first(),
        F.col("duration_seconds").asc_nulls_first(),
    ]
    heavy = (
        events.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > heavy_rows)
        .select("user_id", F.lit(True).alias("_heavy"))
    )
    if heavy.limit(1).count() == 0:
        # No user is heavy: one ordering window per user, no bucket table.
        whole = Window.partitionBy("user_id").orderBy(*tie_order)
        prev = F.lag("timestamp").over(whole)
        return events.withColumn("prev_timestamp", prev).withColumn(
            "gap_hours", hours_between(F.col("prev_timestamp"), F.col("timestamp"))
        )
    b = events.join(F.broadcast(heavy), on="user_id", how="left")
    b = b.withColumn(
        "_bucket", F.when(F.col("_heavy"), _bucket(F.col("timestamp"), bucket_unit)).otherwise(F.lit(0).cast("long"))
    ).drop("_heavy")
    inner = Window.partitionBy("user_id", "_bucket").orderBy(*tie_order)
    b = b.withColumn("_prev_in_bucket", F.lag("timestamp").over(inner))
    bucket_last = b.groupBy("user_id", "_bucket").agg(F.max("timestamp").alias("_bucket_max"))
    across = Window.partitionBy("user_id").orderBy("_bucket")
    bucket_prev = bucket_last.select(
        "user_id", "_bucket", F.lag("_bucket_max").over(across).alias("_prev_bucket_max")
    )
    joined = b.join(bucket_prev, on=["user_id", "_bucket"], how="inner")
    prev = F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_max"))
    return (
        joined.withColumn("prev_timestamp", prev)
        .withColumn("gap_hours", hours_between(F.col("prev_timestamp"), F.col("timestamp")))
        .drop("_bucket", "_prev_in_bucket", "_prev_bucket_max")
    )


def action_gaps(activity: DataFrame, cutoff=None) -> DataFrame:
    """Each event with its user's previous event time and the gap in hours."""
    return with_previous_event(before(activity, cutoff)).select(
        "user_id",
        "timestamp",
        "action_category",
        "action_type",
        "duration_seconds",
        "prev_timestamp",
        "gap_hours",
    )


ACTION_GAPS_SQL = """
SELECT user_id, timestamp, action_category, action_type, duration_seconds,
       lag(timestamp) OVER w AS prev_timestamp,
       date_diff('microsecond', lag(timestamp) OVER w, timestamp) / 3600000000.0 AS gap_hours
FROM activity
WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, action_type,
             action_category NULLS FIRST, duration_seconds NULLS FIRST)
"""


# ---------------------------------------------------------------- per-user features


# Event columns whose mean and deviation are features, with the prefix of their sums.
SPREADS = {"duration_seconds": "_dur", "gap_hours": "_gap"}


def count_map(names: Sequence[str], count_cols: Sequence[str]) -> Column:
    """A map<string,bigint> from feature names to aggregated count columns (null is 0)."""
    if not names:
        return F.create_map().cast("map<string,bigint>")
    return F.map_from_arrays(
        F.array(*[F.lit(n) for n in names]),
        F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("long") for c in count_cols]),
    )


def _checked(names: list[str], what: str) -> list[str]:
    if len(names) > MAX_VOCABULARY:
        raise ValueError(f"{what} has {len(names)} distinct values; the limit is {MAX_VOCABULARY}")
    return names


def category_list(activity: DataFrame, cutoff=None) -> list[str]:
    """Distinct non-null categories before ``cutoff`` in code-point order."""
    rows = (
        before(activity, cutoff)
        .where(F.col("action_category").isNotNull())
        .select("action_category")
        .distinct()
        .orderBy("action_category")
        .collect()
    )
    return _checked([r[0] for r in rows], "action_category")


def feature_aggs(categories: Sequence[str], actions: Sequence[str]) -> list[Column]:
    """Aggregate expressions of the activity features.  Events must carry
    ``prev_timestamp`` and ``gap_hours``."""
    lo, hi = BUSINESS_HOURS
    ts, prev = F.col("timestamp"), F.col("prev_timestamp")
    aggs = [
        F.count(F.lit(1)).alias("total_actions"),
        F.count_if(prev.isNull() | (prev != ts)).alias("active_days"),
        F.count_if(F.hour(ts).between(lo, hi)).alias("_business"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count_if(F.col("action_type") == FEATURE_VIEW_ACTION).alias("feature_views"),
    ]
    for column, name in SPREADS.items():
        aggs += [
            F.count(column).alias(f"{name}_n"),
            F.sum(column).alias(f"{name}_sum"),
            F.stddev_samp(column).alias(f"{name}_std"),
        ]
    aggs += [F.count_if(F.col("action_category") == F.lit(c)).alias(f"_cat_{i}") for i, c in enumerate(categories)]
    aggs += [F.count_if(F.col("action_type") == F.lit(a)).alias(f"_act_{i}") for i, a in enumerate(actions)]
    return aggs


def merged_aggs(columns: Sequence[str]) -> list[Column]:
    """Expressions that merge ``feature_aggs`` rows of separate sets of events into one row."""
    merged = [F.min("_first").alias("_first"), F.max("_last").alias("_last")]
    for name in SPREADS.values():
        n, total, std = F.col(f"{name}_n"), F.col(f"{name}_sum"), F.coalesce(F.col(f"{name}_std"), F.lit(0.0))
        within = F.sum(std * std * (n - 1))
        between = F.sum(F.try_divide(total.cast("double") * total, n)) - F.try_divide(
            F.sum(total).cast("double") * F.sum(total), F.sum(n)
        )
        one_set = F.count_if(n > 0) == 1
        spread = within + F.when(one_set, 0.0).otherwise(F.greatest(between, F.lit(0.0)))
        deviation = F.when(one_set, F.max(f"{name}_std")).when(F.sum(n) > 1, F.sqrt(spread / (F.sum(n) - 1)))
        merged.append(deviation.alias(f"{name}_std"))
    done = {"_first", "_last", *(f"{name}_std" for name in SPREADS.values())}
    return merged + [F.sum(c).alias(c) for c in columns if c not in done]


def feature_exprs(categories: Sequence[str], actions: Sequence[str]) -> dict[str, Column]:
    """The finished feature columns built from ``feature_aggs`` output; needs a
    ``signup_date`` column (null means 0 days).  Every value is defined: a user
    without events gets zeros and all-zero maps."""
    zero = F.lit(0.0)

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    def mean(name: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_n").cast("double")), zero)

    def days(c: str) -> Column:
        return F.coalesce(floor_days("signup_date", c), F.lit(0)).cast("long")

    total = n("total_actions")
    return {
        "total_actions": total,
        "active_days": n("active_days"),
        "total_duration": n("_dur_sum"),
        "avg_duration": round_half_even(mean("_dur"), 2),
        "std_duration": round_half_even(F.coalesce(F.col("_dur_std"), zero), 2),
        "category_counts": count_map(categories, [f"_cat_{i}" for i in range(len(categories))]),
        "action_counts": count_map(actions, [f"_act_{i}" for i in range(len(actions))]),
        "business_hours_ratio": round_half_even(
            F.coalesce(F.try_divide(n("_business").cast("double"), total.cast("double")), zero), 2
        ),
        "days_to_first_action": days("_first"),
        "days_to_last_action": days("_last"),
        "avg_hours_between_actions": round_half_even(mean("_gap"), 2),
        "std_hours_between_actions": round_half_even(F.coalesce(F.col("_gap_std"), zero), 2),
        "feature_views": n("feature_views"),
    }


FEATURE_COLUMNS = [
    "total_actions",
    "active_days",
    "total_duration",
    "avg_duration",
    "std_duration",
    "category_counts",
    "action_counts",
    "business_hours_ratio",
    "days_to_first_action",
    "days_to_last_action",
    "avg_hours_between_actions",
    "std_hours_between_actions",
    "feature_views",
]

# The eleven numeric activity features, in the order the model lists them.
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("category_counts", "action_counts")]


def signups_by_user(leads: DataFrame) -> DataFrame:
    """One sign-up time per user id from the distinct lead rows."""
    return distinct_leads(leads).groupBy("user_id").agg(F.min("signup_date").alias("signup_date"))


def activity_features_as_of(
    leads: DataFrame,
    activity: DataFrame,
    cutoff,
    top_actions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Per-user behaviour features from all events strictly before ``cutoff``.

    The per-action counts cover the 10 commonest action types before the cutoff
    unless ``top_actions`` fixes the list (as a saved model does); the per-category
    counts cover every category seen before the cutoff unless ``categories`` is given.
    """
    if top_actions is None:
        top_actions = top_action_list(activity, TOP_ACTIONS, cutoff)
    if categories is None:
        categories = category_list(activity, cutoff)
    top_actions, categories = list(top_actions), list(categories)
    agg = user_activity_aggregate(activity, cutoff, categories, top_actions)
    out = agg.join(signups_by_user(leads), on="user_id", how="left")
    return finish_user_features(out, categories, top_actions)


def user_activity_aggregate(activity: DataFrame, cutoff, categories: Sequence[str], actions: Sequence[str]) -> DataFrame:
    """The raw per-user aggregate of the events before ``cutoff``; finish it with
    ``finish_user_features`` once a ``signup_date`` column is joined on."""
    events = before(activity, cutoff)
    return with_previous_event(events).groupBy("user_id").agg(
        *feature_aggs(list(categories), list(actions))
    )


def finish_user_features(agg: DataFrame, categories: Sequence[str], actions: Sequence[str]) -> DataFrame:
    exprs = feature_exprs(list(categories), list(actions))
    return agg.select("user_id", *[exprs[c].alias(c) for c in FEATURE_COLUMNS])


# ---------------------------------------------------------------- other activity views


def event_days_since_signup(activity: DataFrame, leads: DataFrame) -> DataFrame:
    """Every event with the floored whole days since its user's sign-up."""
    joined = activity.join(signups_by_user(leads), on="user_id", how="left")
    return joined.select(
        "timestamp",
        "user_id",
        "action_type",
        floor_days("signup_date", "timestamp").alias("days_since_signup"),
    )


EVENT_DAYS_SINCE_SIGNUP_SQL = """
WITH s AS (SELECT user_id, min(signup_date) AS signup_date FROM (SELECT DISTINCT * FROM leads) GROUP BY user_id)
SELECT a.timestamp, a.user_id, a.action_type,
       floor(date_diff('microsecond', s.signup_date, a.timestamp) / 86400000000.0)::BIGINT AS days_since_signup
FROM activity a LEFT JOIN s USING (user_id)
"""


def high_value_activity_score(
    leads: DataFrame, activity: DataFrame, high_value: Sequence[str] = HIGH_VALUE_ACTIONS
) -> DataFrame:
    """Per lead, its count of high-value events and the score min(1, count / 10).

    Events are counted per user before the join (partial aggregation keeps a hot
    user cheap), so only one row per user meets the leads.
    """
    counts = (
        activity.where(F.col("action_type").isin(list(high_value)))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ids = distinct_leads(leads).select("user_id").distinct()
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return ids.join(counts, on="user_id", how="left").select(
        "user_id",
        n.alias("high_value_events"),
        F.least(F.lit(1.0), n / F.lit(10.0)).alias("activity_score"),
    )


HIGH_VALUE_ACTIVITY_SCORE_SQL = """
WITH ids AS (SELECT DISTINCT user_id FROM leads),
c AS (SELECT user_id, count(*) AS n FROM activity
      WHERE action_type IN ('connect_api', 'book_demo', 'build_course', 'send_invite') GROUP BY user_id)
SELECT ids.user_id, coalesce(c.n, 0)::BIGINT AS high_value_events,
       least(1.0, coalesce(c.n, 0) / 10.0) AS activity_score
FROM ids LEFT JOIN c USING (user_id)
"""


def activity_mix_report(activity: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Events, distinct users, share and duration spread per (category, type).

    Distinct users are counted in two steps over a salt of the user id, so the
    commonest pair is spread over many tasks; the counts add up exactly because
    a user always falls in the same salt bucket.
    """
    keys = ["action_category", "action_type"]
    first = activity.groupBy(*keys, salt("user_id", salt_buckets).alias("_salt")).agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_distinct("user_id").alias("_users"),
        F.sum("duration_seconds").alias("_dsum"),
        F.count("duration_seconds").alias("_dcount"),
        F.min("duration_seconds").alias("_dmin"),
        F.max("duration_seconds").alias("_dmax"),
    )
    per_pair = first.groupBy(*keys).agg(
        F.sum("_events").cast("long").alias("events"),
        F.sum("_users").cast("long").alias("users"),
        F.sum("_dsum").alias("_dsum"),
        F.sum("_dcount").alias("_dcount"),
        F.min("_dmin").alias("min_duration"),
        F.max("_dmax").alias("max_duration"),
    )
    total = F.sum("events").over(Window.partitionBy())
    return per_pair.select(
        *keys,
        "events",
        "users",
        pct(F.col("events"), total).alias("share_pct"),
        F.try_divide(F.col("_dsum").cast("double"), F.col("_dcount").cast("double")).alias("mean_duration"),
        "min_duration",
        "max_duration",
    )


ACTIVITY_MIX_REPORT_SQL = """
SELECT action_category, action_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(duration_seconds) AS mean_duration, min(duration_seconds) AS min_duration,
       max(duration_seconds) AS max_duration
FROM activity GROUP BY action_category, action_type
"""


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value of ``column`` with its rank (count
    descending, then value in code-point order)."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return global_row_number(counts, [F.col("count").desc(), F.col("value").asc()], "rank")


VALUE_COUNTS_SQL = """
SELECT action_type AS value, count(*)::BIGINT AS count,
       (row_number() OVER (ORDER BY count(*) DESC, action_type))::INT AS rank
FROM activity WHERE action_type IS NOT NULL GROUP BY action_type
"""


# ---------------------------------------------------------------- entry points


def run_top_action_types(spark: SparkSession, base: str) -> DataFrame:
    return top_action_types(read_activity(spark, base))


def run_action_gaps(spark: SparkSession, base: str) -> DataFrame:
    return action_gaps(read_activity(spark, base))


def run_activity_features_as_of(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Features as of ``cutoff``; by default the log's latest time, as scoring uses."""
    activity = read_activity(spark, base)
    if cutoff is None:
        cutoff = latest_timestamp(activity)
    return activity_features_as_of(read_leads(spark, base), activity, cutoff)


def run_event_days_since_signup(spark: SparkSession, base: str) -> DataFrame:
    return event_days_since_signup(read_activity(spark, base), read_leads(spark, base))


def run_high_value_activity_score(spark: SparkSession, base: str) -> DataFrame:
    return high_value_activity_score(read_leads(spark, base), read_activity(spark, base))


def run_activity_mix_report(spark: SparkSession, base: str) -> DataFrame:
    return activity_mix_report(read_activity(spark, base))


def run_value_counts(spark: SparkSession, base: str, table: str = "activity", column: str = "action_type") -> DataFrame:
    return value_counts(read_table(spark, base, table), column)


def features_sql(cutoff: str, users: str) -> str:
    """DuckDB SQL for the activity features of the users in ``users`` (a query
    returning user_id) from the events before ``cutoff`` (an SQL expression).
    Users without events get zeros and all-zero maps."""
    return f"""
WITH e AS (SELECT * FROM activity WHERE timestamp < ({cutoff})),
top AS (SELECT action_type FROM e GROUP BY action_type ORDER BY count(*) DESC, action_type LIMIT 10),
cats AS (SELECT DISTINCT action_category FROM e WHERE action_category IS NOT NULL),
u AS (SELECT DISTINCT user_id FROM ({users})),
g AS (SELECT *, date_diff('microsecond', lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp),
                          timestamp) / 3600000000.0 AS gap FROM e),
s AS (SELECT user_id, min(signup_date) AS signup_date FROM (SELECT DISTINCT * FROM leads) GROUP BY user_id),
x AS (
  SELECT user_id, count(*) AS total_actions, count(DISTINCT timestamp) AS active_days,
         sum(duration_seconds) AS total_duration, avg(duration_seconds) AS avg_duration,
         stddev_samp(duration_seconds) AS std_duration,
         count(*) FILTER (WHERE hour(timestamp) BETWEEN 9 AND 17) / count(*) AS business_hours_ratio,
         min(timestamp) AS f, max(timestamp) AS l, avg(gap) AS avg_gap, stddev_samp(gap) AS std_gap,
         count(*) FILTER (WHERE action_type = 'view_features') AS feature_views
  FROM g GROUP BY user_id),
cc AS (
  SELECT u.user_id, map_from_entries(list((c.action_category, coalesce(y.n, 0)::BIGINT))) AS category_counts
  FROM u CROSS JOIN cats c
  LEFT JOIN (SELECT user_id, action_category, count(*) AS n FROM e GROUP BY ALL) y
    ON y.user_id = u.user_id AND y.action_category = c.action_category
  GROUP BY u.user_id),
ac AS (
  SELECT u.user_id, map_from_entries(list((t.action_type, coalesce(y.n, 0)::BIGINT))) AS action_counts
  FROM u CROSS JOIN top t
  LEFT JOIN (SELECT user_id, action_type, count(*) AS n FROM e GROUP BY ALL) y
    ON y.user_id = u.user_id AND y.action_type = t.action_type
  GROUP BY u.user_id)
SELECT u.user_id,
       coalesce(x.total_actions, 0)::BIGINT AS total_actions,
       coalesce(x.active_days, 0)::BIGINT AS active_days,
       coalesce(x.total_duration, 0)::BIGINT AS total_duration,
       round_even(coalesce(x.avg_duration, 0) * 100, 0) / 100 AS avg_duration,
       round_even(coalesce(x.std_duration, 0) * 100, 0) / 100 AS std_duration,
       coalesce(cc.category_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS category_counts,
       coalesce(ac.action_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS action_counts,
       round_even(coalesce(x.business_hours_ratio, 0) * 100, 0) / 100 AS business_hours_ratio,
       coalesce(floor(date_diff('microsecond', s.signup_date, x.f) / 86400000000.0), 0)::BIGINT
         AS days_to_first_action,
       coalesce(floor(date_diff('microsecond', s.signup_date, x.l) / 86400000000.0), 0)::BIGINT
         AS days_to_last_action,
       round_even(coalesce(x.avg_gap, 0) * 100, 0) / 100 AS avg_hours_between_actions,
       round_even(coalesce(x.std_gap, 0) * 100, 0) / 100 AS std_hours_between_actions,
       coalesce(x.feature_views, 0)::BIGINT AS feature_views
FROM u LEFT JOIN x USING (user_id) LEFT JOIN cc USING (user_id) LEFT JOIN ac USING (user_id)
LEFT JOIN s USING (user_id)
"""


ACTIVITY_FEATURES_AS_OF_SQL = features_sql(
    "SELECT max(timestamp) FROM activity",
    "SELECT user_id FROM activity WHERE timestamp < (SELECT max(timestamp) FROM activity)",
)
