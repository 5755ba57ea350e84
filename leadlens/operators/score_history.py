"""Queries over past scoring runs (the score history table).

A scoring run is the set of rows sharing score_date and scored_at (and, for
model comparisons, version).  Runs can hold the whole lead table, so every
per-run statistic is computed with partial aggregation; exact distinct counts
use a salted two-step count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.functions.auc import grouped_auc
from leadlens.functions.expressions import safe_ratio
from leadlens.functions.quantiles import exact_quantiles
from leadlens.functions.ranking import salt
from leadlens.sources.tables import distinct_leads, read_leads, read_table

RUN_KEYS = ["score_date", "scored_at", "version"]


def effective_score_snapshots(score_history: DataFrame) -> DataFrame:
    """Each day's snapshot: only the latest run of the day counts, whole."""
    latest = score_history.groupBy("score_date").agg(F.max("scored_at").alias("scored_at"))
    rows = score_history.join(F.broadcast(latest), on=["score_date", "scored_at"], how="left_semi").distinct()
    best = Window.partitionBy("score_date", "user_id").orderBy(
        F.col("conversion_probability").desc_nulls_last(), F.col("version").asc()
    )
    return (
        rows.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("score_date", "user_id", "conversion_probability", "version", "scored_at")
    )


EFFECTIVE_SCORE_SNAPSHOTS_SQL = """
WITH l AS (SELECT score_date, max(scored_at) AS scored_at FROM score_history GROUP BY score_date),
r AS (SELECT DISTINCT s.* FROM score_history s JOIN l USING (score_date, scored_at))
SELECT score_date, user_id, conversion_probability, version, scored_at FROM r
QUALIFY row_number() OVER (PARTITION BY score_date, user_id
                           ORDER BY conversion_probability DESC NULLS LAST, version) = 1
"""


def _matched(score_history: DataFrame, leads: DataFrame) -> DataFrame:
    """Distinct score rows joined to their lead's final label; rows without a
    lead or with a null probability are left out."""
    labels = distinct_leads(leads).select("user_id", "converted")
    return (
        score_history.distinct()
        .where(F.col("conversion_probability").isNotNull())
        .join(labels, on="user_id", how="inner")
    )


def score_auc_by_run(score_history: DataFrame, leads: DataFrame) -> DataFrame:
    """Exact ROC AUC of every scoring run against the final conversion labels."""
    return grouped_auc(_matched(score_history, leads), "conversion_probability", "converted", RUN_KEYS)


SCORE_AUC_BY_RUN_SQL = """
WITH m AS (SELECT s.score_date, s.scored_at, s.version, s.conversion_probability AS p, l.converted AS y
           FROM (SELECT DISTINCT * FROM score_history) s
           JOIN (SELECT DISTINCT user_id, converted FROM leads) l USING (user_id)
           WHERE s.conversion_probability IS NOT NULL),
pos AS (SELECT * FROM m WHERE y), neg AS (SELECT * FROM m WHERE NOT y),
pairs AS (
  SELECT pos.score_date, pos.scored_at, pos.version,
         sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS wins
  FROM pos JOIN neg USING (score_date, scored_at, version) GROUP BY ALL),
c AS (SELECT score_date, scored_at, version, count(*)::BIGINT AS n, count(*) FILTER (WHERE y)::BIGINT AS positives,
             count(*) FILTER (WHERE NOT y) AS negatives FROM m GROUP BY ALL)
SELECT c.score_date, c.scored_at, c.version, c.n, c.positives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN pairs.wins / (c.positives * c.negatives) END AS auc
FROM c LEFT JOIN pairs USING (score_date, scored_at, version)
"""


def score_classification_metrics(score_history: DataFrame, leads: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 per scoring run."""
    m = _matched(score_history, leads)
    pred = F.col("conversion_probability") > F.lit(threshold)
    y = F.col("converted")
    agg = m.groupBy(*RUN_KEYS).agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(~pred & y).alias("fn"),
    )

    def ratio(num, den):
        return F.coalesce(safe_ratio(num, den), F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return agg.select(
        *RUN_KEYS,
        "tp",
        "fp",
        "tn",
        "fn",
        ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


SCORE_CLASSIFICATION_METRICS_SQL = """
WITH m AS (SELECT s.score_date, s.scored_at, s.version, s.conversion_probability > 0.5 AS pr, l.converted AS y
           FROM (SELECT DISTINCT * FROM score_history) s
           JOIN (SELECT DISTINCT user_id, converted FROM leads) l USING (user_id)
           WHERE s.conversion_probability IS NOT NULL),
c AS (SELECT score_date, scored_at, version,
             count(*) FILTER (WHERE pr AND y)::BIGINT AS tp, count(*) FILTER (WHERE pr AND NOT y)::BIGINT AS fp,
             count(*) FILTER (WHERE NOT pr AND NOT y)::BIGINT AS tn,
             count(*) FILTER (WHERE NOT pr AND y)::BIGINT AS fn
      FROM m GROUP BY ALL)
SELECT *, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c
"""


def score_batch_summary(score_history: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Rows, distinct leads, null scores and the probability spread per run."""
    first = score_history.groupBy(*RUN_KEYS, salt("user_id", salt_buckets).alias("_salt")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("user_id").alias("_leads"),
        F.count_if(F.col("conversion_probability").isNull()).alias("_nulls"),
        F.min("conversion_probability").alias("_min"),
        F.max("conversion_probability").alias("_max"),
        F.sum("conversion_probability").alias("_sum"),
        F.count("conversion_probability").alias("_n"),
    )
    return first.groupBy(*RUN_KEYS).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_leads").cast("long").alias("leads"),
        F.sum("_nulls").cast("long").alias("null_scores"),
        F.min("_min").alias("min_probability"),
        F.max("_max").alias("max_probability"),
        safe_ratio(F.sum("_sum"), F.sum("_n")).alias("mean_probability"),
    )


SCORE_BATCH_SUMMARY_SQL = """
SELECT score_date, scored_at, version, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS leads,
       count(*) FILTER (WHERE conversion_probability IS NULL)::BIGINT AS null_scores,
       min(conversion_probability) AS min_probability, max(conversion_probability) AS max_probability,
       avg(conversion_probability) AS mean_probability
FROM score_history GROUP BY score_date, scored_at, version
"""


def score_lift_by_decile(score_history: DataFrame, leads: DataFrame, buckets: int = 10) -> DataFrame:
    """Per scoring run and probability decile (1 = highest scores): leads,
    conversions, conversion rate and lift over the run's overall rate.

    Cut points are the run's exact probability quantiles at 0.9, 0.8, ... 0.1;
    a lead's decile is one plus the number of cut points above its probability,
    so equal scores always share a decile.  The quantiles come from a
    range-sorted histogram, so no run is sorted in one task."""
    m = _matched(score_history, leads).withColumn(
        "column_name", F.to_json(F.struct(*RUN_KEYS))
    )
    hist = m.groupBy("column_name", F.col("conversion_probability").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    qs = [1.0 - j / buckets for j in range(1, buckets)]
    cuts = (
        exact_quantiles(hist, qs)
        .select("column_name", "q", (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("frac")).alias("cut"))
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list(F.struct("q", "cut"))).alias("_cuts"))
        .select("column_name", F.transform("_cuts", lambda c: c["cut"]).alias("_cuts"))
    )
    p = F.col("conversion_probability")
    decile = (F.lit(1) + F.size(F.filter("_cuts", lambda c: p < c))).cast("int")
    rows = m.join(F.broadcast(cuts), on="column_name", how="inner").withColumn("decile", decile)
    per = rows.groupBy(*RUN_KEYS, "decile").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("converted")).alias("conversions"),
        F.min(p).alias("min_probability"),
        F.max(p).alias("max_probability"),
    )
    run = Window.partitionBy(*RUN_KEYS)
    overall = F.sum("conversions").over(run) / F.sum("leads").over(run)
    rate = F.col("conversions") / F.col("leads")
    return per.select(
        *RUN_KEYS,
        "decile",
        "leads",
        "conversions",
        (F.lit(100.0) * rate).alias("conversion_rate"),
        F.try_divide(rate, overall).alias("lift"),
        "min_probability",
        "max_probability",
    )


def run_score_lift_by_decile(spark: SparkSession, base: str) -> DataFrame:
    return score_lift_by_decile(read_table(spark, base, "score_history"), read_leads(spark, base))


def run_effective_score_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return effective_score_snapshots(read_table(spark, base, "score_history"))


def run_score_auc_by_run(spark: SparkSession, base: str) -> DataFrame:
    return score_auc_by_run(read_table(spark, base, "score_history"), read_leads(spark, base))


def run_score_classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return score_classification_metrics(read_table(spark, base, "score_history"), read_leads(spark, base))


def run_score_batch_summary(spark: SparkSession, base: str) -> DataFrame:
    return score_batch_summary(read_table(spark, base, "score_history"))


DRIFT_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
#: A share of scores below this counts as this much, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def _score_shape(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per key: how many users have a score, their mean, and the share in each of ten bins."""
    p = F.col("conversion_probability")
    users = rows.where(p.isNotNull() & ~F.isnan(p)).groupBy(*keys, "user_id").agg(F.max(p).alias("p"))
    placed = F.size(F.filter(F.array(*map(F.lit, DRIFT_EDGES)), lambda edge: edge <= F.col("p")))
    counts = [F.count_if(F.col("_bin") == i) / F.count(F.lit(1)) for i in range(len(DRIFT_EDGES) + 1)]
    return users.withColumn("_bin", placed).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}scores"), F.avg("p").alias(f"{prefix}mean"), F.array(*counts).alias(f"{prefix}bins")
    )


def score_drift_by_version(score_history: DataFrame) -> DataFrame:
    """Each day's scores per model version next to the scores of the scoring day before.

    ``psi`` is the population stability index over ten bins of equal width.  The latest runs are
    a few rows per day, so they are broadcast and no run's scores meet in one task.
    """
    runs = score_history.groupBy("score_date", "version").agg(F.max("scored_at").alias("scored_at"))
    days = runs.groupBy("score_date").agg(F.max("scored_at").alias("scored_at"))
    now = score_history.join(F.broadcast(runs), ["score_date", "version", "scored_at"], "left_semi")
    last = score_history.join(F.broadcast(days), ["score_date", "scored_at"], "left_semi")
    earlier = days.select(F.col("score_date").alias("previous_date"))
    previous = (
        days.join(F.broadcast(earlier), F.col("previous_date") < F.col("score_date"))
        .groupBy("score_date")
        .agg(F.max("previous_date").alias("previous_date"))
    )
    before = _score_shape(last, ["score_date"], "b_").withColumnRenamed("score_date", "previous_date")
    share = lambda x: F.greatest(x, F.lit(LEAST_SHARE))
    terms = F.zip_with("n_bins", "b_bins", lambda p, q: (share(p) - share(q)) * F.ln(share(p) / share(q)))
    return (
        runs.select("score_date", "version")
        .join(_score_shape(now, ["score_date", "version"], "n_"), ["score_date", "version"], "left")
        .join(previous, "score_date", "left")
        .join(before, "previous_date", "left")
        .select(
            "score_date",
            "version",
            F.coalesce("n_scores", F.lit(0)).alias("scores"),
            F.col("n_mean").alias("mean_probability"),
            "previous_date",
            F.col("b_mean").alias("previous_mean"),
            (F.col("n_mean") - F.col("b_mean")).alias("mean_shift"),
            F.aggregate(terms, F.lit(0.0), lambda a, x: a + x).alias("psi"),
        )
    )


SCORE_DRIFT_BY_VERSION_SQL = """
WITH s AS (SELECT *, CASE WHEN isnan(conversion_probability) THEN NULL ELSE conversion_probability END AS p
           FROM score_history),
r AS (SELECT score_date, version, max(scored_at) AS scored_at FROM s GROUP BY ALL),
d AS (SELECT score_date, max(scored_at) AS scored_at, lag(score_date) OVER (ORDER BY score_date) AS previous_date
      FROM s GROUP BY score_date),
nu AS (SELECT score_date, version, user_id, max(p) AS p FROM s JOIN r USING (score_date, version, scored_at)
       WHERE p IS NOT NULL GROUP BY ALL),
bu AS (SELECT score_date, user_id, max(p) AS p FROM s JOIN d USING (score_date, scored_at)
       WHERE p IS NOT NULL GROUP BY ALL),
n AS (SELECT score_date, version, count(*) AS n, avg(p) AS mean FROM nu GROUP BY ALL),
b AS (SELECT score_date, count(*) AS n, avg(p) AS mean FROM bu GROUP BY ALL),
e AS (SELECT i, i / 10.0::DOUBLE AS low, (i + 1) / 10.0::DOUBLE AS high FROM range(10) t(i)),
x AS (SELECT n.score_date, n.version, e.i,
        greatest((SELECT count(*) FROM nu WHERE nu.score_date = n.score_date AND nu.version = n.version
                  AND (p >= low OR i = 0) AND (p < high OR i = 9)) / n.n, 0.0001) AS p,
        greatest((SELECT count(*) FROM bu WHERE bu.score_date = d.previous_date
                  AND (p >= low OR i = 0) AND (p < high OR i = 9)) / b.n, 0.0001) AS q
      FROM n JOIN d USING (score_date) JOIN b ON b.score_date = d.previous_date, e),
i AS (SELECT score_date, version, sum((p - q) * ln(p / q)) AS psi FROM x GROUP BY ALL)
SELECT r.score_date, r.version, coalesce(n.n, 0)::BIGINT AS scores, n.mean AS mean_probability, d.previous_date,
       b.mean AS previous_mean, n.mean - b.mean AS mean_shift, i.psi
FROM r JOIN d ON d.score_date = r.score_date
LEFT JOIN n ON n.score_date = r.score_date AND n.version = r.version
LEFT JOIN b ON b.score_date = d.previous_date
LEFT JOIN i ON i.score_date = r.score_date AND i.version = r.version
"""


def run_score_drift_by_version(spark: SparkSession, base: str) -> DataFrame:
    return score_drift_by_version(read_table(spark, base, "score_history"))


def _rising_fit(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least-squares fit of the share converted that never falls as the score rises: neighbours
    that are out of order are pooled until none is left."""
    pdf = pdf.sort_values("conversion_probability", ignore_index=True)
    pools: list[list[int]] = []  # converted, rows, scores
    for converted, n in zip(pdf["converted"].tolist(), pdf["n"].tolist()):
        pool = [converted, n, 1]
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = [a + b for a, b in zip(pools.pop(), pool)]
        pools.append(pool)
    return pdf.assign(calibrated_probability=[c / n for c, n, scores in pools for _ in range(scores)])


def calibrate_scores(score_history: DataFrame, leads: DataFrame) -> DataFrame:
    """The conversion chance that each score of a model version stands for, learned from outcomes.

    Rows are first counted per version and score.  Scores have four decimals, so a version
    has about ten thousand counts at most, however many leads it scored.
    """
    rows = _matched(score_history, leads).where(~F.isnan("conversion_probability"))
    counts = rows.groupBy("version", "conversion_probability").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("converted")).alias("converted")
    )
    return counts.groupBy("version").applyInPandas(
        _rising_fit,
        "version string, conversion_probability double, n long, converted long, calibrated_probability double",
    )


def run_calibrate_scores(spark: SparkSession, base: str) -> DataFrame:
    return calibrate_scores(read_table(spark, base, "score_history"), read_leads(spark, base))
