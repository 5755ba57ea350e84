"""Time-based splits and the point-in-time training table.

A lead belongs to train, val or test by its sign-up time.  Its activity
features are computed as of its split's cutoff (train_end, val_end, or the
log's latest time for test) with that cutoff's own top-10 action list.  All
three cutoffs share one pass over the log: each event is counted once, in the
period between two cutoffs that it lies in, and a user's few periods are then
merged up to each cutoff.  Only those small per-user rows meet the leads.  Labels and conversion dates are outcomes and are never
cut off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import tag_array
from leadlens.operators.activity import (
    FEATURE_COLUMNS,
    MAX_VOCABULARY,
    TOP_ACTIONS,
    count_map,
    before,
    feature_aggs,
    feature_exprs,
    features_sql,
    latest_timestamp,
    merged_aggs,
    with_previous_event,
)
from leadlens.session import fresh_work_path
from leadlens.sources.tables import distinct_leads, read_activity, read_leads

DEFAULT_TRAIN_END = dt.datetime(2024, 3, 1)
DEFAULT_VAL_END = dt.datetime(2024, 3, 15)

LEAD_COLUMNS = [
    "signup_date",
    "lead_source",
    "organization_type",
    "organization_size",
    "expected_student_count",
    "role_title",
    "primary_use_case",
    "required_features",
    "current_solution",
    "decision_timeframe",
]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def split_expr(train_end, val_end, column: str = "signup_date") -> Column:
    """train before train_end, val before val_end, else test; null dates get null."""
    c = F.col(column)
    return (
        F.when(c < _ts(train_end), F.lit("train"))
        .when(c < _ts(val_end), F.lit("val"))
        .when(c.isNotNull(), F.lit("test"))
    )


def temporal_split(leads: DataFrame, train_end=DEFAULT_TRAIN_END, val_end=DEFAULT_VAL_END) -> DataFrame:
    """One row per distinct lead with a sign-up date, with its split."""
    return (
        distinct_leads(leads)
        .where(F.col("signup_date").isNotNull())
        .select("user_id", "signup_date", split_expr(train_end, val_end).alias("split"))
    )


TEMPORAL_SPLIT_SQL = """
SELECT user_id, signup_date,
       CASE WHEN signup_date < TIMESTAMP '2024-03-01' THEN 'train'
            WHEN signup_date < TIMESTAMP '2024-03-15' THEN 'val' ELSE 'test' END AS split
FROM (SELECT DISTINCT * FROM leads) WHERE signup_date IS NOT NULL
"""


def required_feature_tags(leads: DataFrame) -> DataFrame:
    """One indicator row per lead and distinct requested-feature tag."""
    return distinct_leads(leads).select(
        "user_id", F.explode(tag_array("required_features")).alias("tag")
    ).select(
        "user_id",
        "tag",
        F.concat(F.lit("required_feature_"), F.col("tag")).alias("feature_name"),
        F.lit(1.0).alias("value"),
    )


REQUIRED_FEATURE_TAGS_SQL = """
WITH l AS (SELECT DISTINCT * FROM leads),
lt AS (SELECT user_id, unnest(list_distinct(list_filter(
         list_transform(string_split(coalesce(required_features, ''), ','),
                        lambda p: regexp_replace(p, '^[ \\t]+|[ \\t]+$', '', 'g')),
         lambda p: length(p) > 0))) AS tag FROM l)
SELECT user_id, tag, 'required_feature_' || tag AS feature_name, 1.0::DOUBLE AS value FROM lt
"""


def balanced_class_weights(rows: DataFrame, label: str = "label") -> DataFrame:
    """Weight n / (2 * rows of the class) per label present in ``rows``."""
    counts = rows.groupBy(F.col(label).cast("double").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    n = F.sum("rows").over(Window.partitionBy())
    return counts.select("label", "rows", (n / (F.lit(2.0) * F.col("rows"))).alias("weight"))



def lead_class_weights(
    leads: DataFrame,
    splits: Sequence[str] = ("train", "val"),
    train_end=DEFAULT_TRAIN_END,
    val_end=DEFAULT_VAL_END,
) -> DataFrame:
    """Balanced weights over the distinct leads of the given splits."""
    rows = (
        distinct_leads(leads)
        .where(split_expr(train_end, val_end).isin(list(splits)))
        .select(F.when(F.col("converted"), 1.0).otherwise(0.0).alias("label"))
    )
    return balanced_class_weights(rows)


BALANCED_CLASS_WEIGHTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM leads WHERE signup_date < TIMESTAMP '2024-03-15'),
c AS (SELECT CASE WHEN converted THEN 1.0 ELSE 0.0 END AS label, count(*)::BIGINT AS rows FROM l GROUP BY 1)
SELECT label, rows, (SELECT count(*) FROM l) / (2.0 * rows) AS weight FROM c
"""


# ---------------------------------------------------------------- cutoff vocabularies


def cutoff_vocabularies(
    activity: DataFrame, cutoffs: Sequence[dt.datetime], k: int = TOP_ACTIONS
) -> list[tuple[list[str], list[str]]]:
    """For each cutoff: (categories seen before it, its top-k action types).

    One aggregate over the log gives per-type and per-category counts for every
    cutoff; the ranking runs in Spark, so only the kept names reach the driver.
    """
    last = max(cutoffs)
    pairs = (
        activity.where(F.col("timestamp") < _ts(last))
        .groupBy("action_type", "action_category")
        .agg(*[F.count_if(F.col("timestamp") < _ts(c)).alias(f"n{i}") for i, c in enumerate(cutoffs)])
        .persist()
    )
    try:
        n_cols = [f"n{i}" for i in range(len(cutoffs))]
        types = pairs.groupBy("action_type").agg(*[F.sum(c).alias(c) for c in n_cols])
        long = types.unpivot(["action_type"], n_cols, "cut", "n").where(F.col("n") > 0)
        ranked = long.withColumn(
            "r",
            F.row_number().over(
                Window.partitionBy("cut").orderBy(F.col("n").desc(), F.col("action_type").asc())
            ),
        ).where(F.col("r") <= k)
        tops: dict[str, list[tuple[int, str]]] = {c: [] for c in n_cols}
        for row in ranked.collect():
            tops[row["cut"]].append((row["r"], row["action_type"]))
        cats = (
            pairs.where(F.col("action_category").isNotNull())
            .groupBy("action_category")
            .agg(*[F.sum(c).alias(c) for c in n_cols])
            .unpivot(["action_category"], n_cols, "cut", "n")
            .where(F.col("n") > 0)
            .select("cut", "action_category")
            .collect()
        )
        if len(cats) > MAX_VOCABULARY:
            raise ValueError(f"{len(cats)} categories exceed the vocabulary limit {MAX_VOCABULARY}")
        by_cut: dict[str, list[str]] = {c: [] for c in n_cols}
        for row in cats:
            by_cut[row["cut"]].append(row["action_category"])
        return [
            (sorted(by_cut[c]), [name for _, name in sorted(tops[c])]) for c in n_cols
        ]
    finally:
        pairs.unpersist()


# ---------------------------------------------------------------- the training table


def build_training_set(
    leads: DataFrame,
    activity: DataFrame,
    train_end=DEFAULT_TRAIN_END,
    val_end=DEFAULT_VAL_END,
    test_cutoff: dt.datetime | None = None,
) -> DataFrame:
    """One row per distinct lead with a sign-up date: split, cutoff, label,
    questionnaire answers and activity features as of the split's cutoff."""
    if test_cutoff is None:
        test_cutoff = latest_timestamp(activity)
    cutoffs = [train_end, val_end, test_cutoff]
    vocab = cutoff_vocabularies(activity, cutoffs)
    categories = sorted({c for cats, _ in vocab for c in cats})
    actions = sorted({a for _, acts in vocab for a in acts})
    ends = sorted(set(cutoffs))
    later = F.explode(F.sequence(F.col("_period"), F.lit(len(ends) - 1)))
    period = sum((F.col("timestamp") >= _ts(end)).cast("int") for end in ends)
    events = with_previous_event(before(activity, ends[-1])).withColumn("_period", period)
    per_period = events.groupBy("user_id", "_period").agg(*feature_aggs(categories, actions))
    counted = [c for c in per_period.columns if c not in ("user_id", "_period")]
    until = F.element_at(F.array(*[_ts(end) for end in ends]), F.col("_until") + 1)
    per_user = (
        per_period.withColumn("_until", later)
        .groupBy("user_id", "_until")
        .agg(*merged_aggs(counted))
        .withColumn("cutoff", until)
        .drop("_until")
    )

    split = split_expr(train_end, val_end)
    cid = F.when(split == "train", 0).when(split == "val", 1).otherwise(2)
    base = (
        distinct_leads(leads)
        .where(F.col("signup_date").isNotNull())
        .select(
            "user_id",
            split.alias("split"),
            F.element_at(F.array(*[_ts(c) for c in cutoffs]), cid + 1).alias("cutoff"),
            cid.alias("_cid"),
            F.when(F.col("converted"), 1.0).otherwise(0.0).alias("label"),
            *LEAD_COLUMNS,
        )
    )
    joined = base.join(per_user, on=["user_id", "cutoff"], how="left")
    features = feature_exprs(categories, actions)

    def maps(prefix: str, names: list[str], wanted: list[list[str]]) -> Column:
        per_cut = [count_map(kept, [f"{prefix}_{names.index(n)}" for n in kept]) for kept in wanted]
        return F.when(F.col("_cid") == 0, per_cut[0]).when(F.col("_cid") == 1, per_cut[1]).otherwise(per_cut[2])

    features["category_counts"] = maps("_cat", categories, [cats for cats, _ in vocab])
    features["action_counts"] = maps("_act", actions, [acts for _, acts in vocab])
    return joined.select(
        "user_id", "split", "cutoff", "label", *LEAD_COLUMNS, *[features[c].alias(c) for c in FEATURE_COLUMNS]
    )


def _split_sql(cut: str, split: str) -> str:
    return features_sql(
        cut,
        "SELECT user_id FROM (SELECT DISTINCT * FROM leads) WHERE signup_date IS NOT NULL AND "
        + {
            "train": "signup_date < TIMESTAMP '2024-03-01'",
            "val": "signup_date >= TIMESTAMP '2024-03-01' AND signup_date < TIMESTAMP '2024-03-15'",
            "test": "signup_date >= TIMESTAMP '2024-03-15'",
        }[split],
    )


_LEAD_SELECT = ", ".join(f"b.{c}" for c in LEAD_COLUMNS)
_FEATURE_SELECT = ", ".join(f"f.{c}" for c in FEATURE_COLUMNS)

BUILD_TRAINING_SET_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN signup_date < TIMESTAMP '2024-03-01' THEN 'train'
                 WHEN signup_date < TIMESTAMP '2024-03-15' THEN 'val' ELSE 'test' END AS split,
         CASE WHEN signup_date < TIMESTAMP '2024-03-01' THEN TIMESTAMP '2024-03-01'
              WHEN signup_date < TIMESTAMP '2024-03-15' THEN TIMESTAMP '2024-03-15'
              ELSE (SELECT max(timestamp) FROM activity) END AS cutoff,
         CASE WHEN converted THEN 1.0 ELSE 0.0 END AS label
  FROM (SELECT DISTINCT * FROM leads) WHERE signup_date IS NOT NULL),
f AS (
  SELECT 'train' AS fsplit, * FROM ({_split_sql("TIMESTAMP '2024-03-01'", "train")})
  UNION ALL SELECT 'val', * FROM ({_split_sql("TIMESTAMP '2024-03-15'", "val")})
  UNION ALL SELECT 'test', * FROM ({_split_sql("SELECT max(timestamp) FROM activity", "test")})
)
SELECT b.user_id, b.split, b.cutoff, b.label, {_LEAD_SELECT}, {_FEATURE_SELECT}
FROM b JOIN f ON f.user_id = b.user_id AND f.fsplit = b.split
"""


def write_training_set(df: DataFrame, path: str) -> DataFrame:
    """Write the training table (Parquet, one folder per split) and read it back,
    which also cuts the lineage before model fitting."""
    df.write.mode("overwrite").partitionBy("split").parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def lead_feature_coverage(training_rows: DataFrame) -> DataFrame:
    """Per split of the training table: leads, leads with any activity before
    their cutoff, that share, the conversion rate with and without activity and
    the mean number of counted events.  A split whose cutoff leaves most leads
    without activity gives the model little behavioural signal."""
    active = F.col("total_actions") > 0
    converted = F.col("label") == 1.0
    return training_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(active).alias("leads_with_activity"),
        (F.lit(100.0) * F.count_if(active) / F.count(F.lit(1))).alias("activity_share_pct"),
        (F.lit(100.0) * F.try_divide(F.count_if(active & converted).cast("double"), F.count_if(active).cast("double"))).alias(
            "conversion_rate_with_activity"
        ),
        (
            F.lit(100.0)
            * F.try_divide(F.count_if(~active & converted).cast("double"), F.count_if(~active).cast("double"))
        ).alias("conversion_rate_without_activity"),
        F.avg("total_actions").alias("mean_total_actions"),
    )


LEAD_FEATURE_COVERAGE_SQL = f"""
WITH t AS ({BUILD_TRAINING_SET_SQL})
SELECT split, count(*)::BIGINT AS leads, count(*) FILTER (WHERE total_actions > 0)::BIGINT AS leads_with_activity,
       100.0 * count(*) FILTER (WHERE total_actions > 0) / count(*) AS activity_share_pct,
       100.0 * count(*) FILTER (WHERE total_actions > 0 AND label = 1.0)
         / nullif(count(*) FILTER (WHERE total_actions > 0), 0) AS conversion_rate_with_activity,
       100.0 * count(*) FILTER (WHERE total_actions = 0 AND label = 1.0)
         / nullif(count(*) FILTER (WHERE total_actions = 0), 0) AS conversion_rate_without_activity,
       avg(total_actions) AS mean_total_actions
FROM t GROUP BY split
"""


def run_lead_feature_coverage(spark: SparkSession, base: str) -> DataFrame:
    return lead_feature_coverage(build_training_set(read_leads(spark, base), read_activity(spark, base)))


def run_build_training_set(spark: SparkSession, base: str) -> DataFrame:
    table = build_training_set(read_leads(spark, base), read_activity(spark, base))
    return write_training_set(table, fresh_work_path(spark, "training_set"))


def run_temporal_split(spark: SparkSession, base: str) -> DataFrame:
    return temporal_split(read_leads(spark, base))


def run_required_feature_tags(spark: SparkSession, base: str) -> DataFrame:
    return required_feature_tags(read_leads(spark, base))


def run_balanced_class_weights(spark: SparkSession, base: str) -> DataFrame:
    return lead_class_weights(read_leads(spark, base))
