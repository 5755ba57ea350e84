"""Queries over the model run store: runs, their parameters and metrics, and
the append-only history of model aliases.

Metric rows may repeat exactly, and a run may re-log a value later (sometimes
as NaN), so every query first resolves one value per run, key and step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.functions.expressions import hours_between
from leadlens.session import fresh_work_path
from leadlens.sources.tables import read_table


def _valid(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def resolved_metrics(run_metrics: DataFrame) -> DataFrame:
    """One value per (run_id, key, step): the latest logged non-NaN value."""
    return (
        run_metrics.where(_valid(F.col("value")))
        .groupBy("run_id", "key", "step")
        .agg(F.max_by("value", "logged_at").alias("value"))
    )


def best_val_auc(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Per run: its greatest non-NaN val_auc and the first step reaching it."""
    val = run_metrics.where((F.col("key") == "val_auc") & _valid(F.col("value")))
    return val.groupBy("run_id").agg(
        F.max("value").alias("val_auc"),
        F.min_by("step", F.struct(-F.col("value"), F.col("step"))).alias("best_step"),
    )


# ---------------------------------------------------------------- record_model_runs


def record_model_runs(runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """One row per run with its parameters as a map and its final metrics."""
    params = run_params.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("params")
    )

    def final(key: str) -> Column:
        order = F.when((F.col("key") == key) & _valid(F.col("value")), F.struct("step", "logged_at"))
        return F.max_by(F.col("value"), order).alias(key)

    metrics = run_metrics.groupBy("run_id").agg(
        final("train_auc"),
        final("val_auc"),
        final("test_auc"),
        F.count_distinct(F.when(F.col("key") == "val_auc", F.col("step"))).alias("steps_logged"),
    )
    joined = runs.join(params, on="run_id", how="left").join(metrics, on="run_id", how="left")
    return joined.select(
        "run_id",
        "experiment",
        "family",
        "parent_run_id",
        "status",
        "start_time",
        "end_time",
        "model_path",
        F.coalesce(F.col("params"), F.create_map().cast("map<string,string>")).alias("params"),
        "train_auc",
        "val_auc",
        "test_auc",
        F.coalesce(F.col("steps_logged"), F.lit(0)).cast("long").alias("steps_logged"),
    )


def append_run_table(flat: DataFrame, path: str) -> None:
    """Append flattened runs to a table partitioned by experiment."""
    flat.write.mode("append").partitionBy("experiment").parquet(path)


RECORD_MODEL_RUNS_SQL = """
WITH p AS (SELECT run_id, map_from_entries(list((key, value))) AS params FROM run_params GROUP BY run_id),
m AS (SELECT * FROM run_metrics WHERE value IS NOT NULL AND NOT isnan(value)),
f AS (
  SELECT run_id,
         arg_max(value, (step, logged_at)) FILTER (WHERE key = 'train_auc') AS train_auc,
         arg_max(value, (step, logged_at)) FILTER (WHERE key = 'val_auc') AS val_auc,
         arg_max(value, (step, logged_at)) FILTER (WHERE key = 'test_auc') AS test_auc
  FROM m GROUP BY run_id),
s AS (SELECT run_id, count(DISTINCT step) FILTER (WHERE key = 'val_auc') AS steps_logged
      FROM run_metrics GROUP BY run_id)
SELECT r.run_id, r.experiment, r.family, r.parent_run_id, r.status, r.start_time, r.end_time, r.model_path,
       coalesce(p.params, MAP {}::MAP(VARCHAR, VARCHAR)) AS params, f.train_auc, f.val_auc, f.test_auc,
       coalesce(s.steps_logged, 0)::BIGINT AS steps_logged
FROM runs r LEFT JOIN p USING (run_id) LEFT JOIN f USING (run_id) LEFT JOIN s USING (run_id)
"""


# ---------------------------------------------------------------- trial_leaderboard


def finished_trials(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Finished trials of every search with their best val_auc and step."""
    trials = runs.where(F.col("parent_run_id").isNotNull() & (F.col("status") == "FINISHED"))
    return trials.join(best_val_auc(runs, run_metrics), on="run_id", how="inner")


def trial_leaderboard(runs: DataFrame, run_metrics: DataFrame, k: int = 5) -> DataFrame:
    """The top k finished trials per search; earlier start then smaller id win ties."""
    order = Window.partitionBy("parent_run_id").orderBy(
        F.col("val_auc").desc(), F.col("start_time").asc(), F.col("run_id").asc()
    )
    ranked = finished_trials(runs, run_metrics).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "parent_run_id", F.col("rank").cast("int").alias("rank"), "run_id", "val_auc", "best_step"
    )


_BEST_VAL_SQL = """
b AS (SELECT run_id, max(value) AS val_auc, arg_min(step, (-value, step)) AS best_step
      FROM run_metrics WHERE key = 'val_auc' AND value IS NOT NULL AND NOT isnan(value) GROUP BY run_id)"""

TRIAL_LEADERBOARD_SQL = f"""
WITH {_BEST_VAL_SQL},
t AS (SELECT r.parent_run_id, r.run_id, r.start_time, b.val_auc, b.best_step
      FROM runs r JOIN b USING (run_id) WHERE r.parent_run_id IS NOT NULL AND r.status = 'FINISHED')
SELECT parent_run_id,
       (row_number() OVER (PARTITION BY parent_run_id ORDER BY val_auc DESC, start_time, run_id))::INT AS rank,
       run_id, val_auc, best_step
FROM t QUALIFY rank <= 5
"""


# ---------------------------------------------------------------- best_boosting_round


def best_boosting_round(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """For each boosted run, the first round (from 1) with the highest val_auc."""
    boosted = runs.where(F.col("family") == "boosted").select("run_id")
    m = resolved_metrics(run_metrics.join(boosted, on="run_id", how="left_semi"))
    per_run = m.groupBy("run_id").agg(
        F.max(F.when(F.col("key") == "val_auc", F.col("value"))).alias("best_val_auc"),
        F.min_by(
            F.col("step"),
            F.when(F.col("key") == "val_auc", F.struct(-F.col("value"), F.col("step"))),
        ).alias("_step"),
    ).where(F.col("best_val_auc").isNotNull())
    train = m.where(F.col("key") == "train_auc").select("run_id", F.col("step").alias("_step"), F.col("value").alias("train_auc"))
    steps = (
        run_metrics.where(F.col("key") == "val_auc")
        .groupBy("run_id")
        .agg(F.count_distinct("step").alias("rounds_logged"))
    )
    return (
        per_run.join(train, on=["run_id", "_step"], how="left")
        .join(steps, on="run_id", how="left")
        .select(
            "run_id",
            (F.col("_step") + 1).cast("long").alias("best_round"),
            "best_val_auc",
            "train_auc",
            F.col("rounds_logged").cast("long").alias("rounds_logged"),
        )
    )


BEST_BOOSTING_ROUND_SQL = """
WITH m AS (
  SELECT run_id, key, step, arg_max(value, logged_at) AS value
  FROM run_metrics WHERE value IS NOT NULL AND NOT isnan(value)
    AND run_id IN (SELECT run_id FROM runs WHERE family = 'boosted')
  GROUP BY run_id, key, step),
v AS (SELECT run_id, max(value) AS best_val_auc, arg_min(step, (-value, step)) AS step
      FROM m WHERE key = 'val_auc' GROUP BY run_id),
s AS (SELECT run_id, count(DISTINCT step) AS rounds_logged FROM run_metrics WHERE key = 'val_auc' GROUP BY run_id)
SELECT v.run_id, (v.step + 1)::BIGINT AS best_round, v.best_val_auc, t.value AS train_auc,
       s.rounds_logged::BIGINT AS rounds_logged
FROM v LEFT JOIN m t ON t.run_id = v.run_id AND t.key = 'train_auc' AND t.step = v.step
LEFT JOIN s ON s.run_id = v.run_id
"""


# ---------------------------------------------------------------- model_family_comparison


def model_family_comparison(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Finished runs per experiment and family: count, best and mean val_auc, best run."""
    finished = runs.where(F.col("status") == "FINISHED").join(
        best_val_auc(runs, run_metrics), on="run_id", how="inner"
    )
    return finished.groupBy("experiment", "family").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("val_auc").alias("best_val_auc"),
        F.avg("val_auc").alias("mean_val_auc"),
        F.min_by("run_id", F.struct(-F.col("val_auc"), F.col("start_time"), F.col("run_id"))).alias("best_run_id"),
    )


MODEL_FAMILY_COMPARISON_SQL = f"""
WITH {_BEST_VAL_SQL}
SELECT experiment, family, count(*)::BIGINT AS runs, max(val_auc) AS best_val_auc, avg(val_auc) AS mean_val_auc,
       arg_min(run_id, (-val_auc, start_time, run_id)) AS best_run_id
FROM runs JOIN b USING (run_id) WHERE status = 'FINISHED' GROUP BY experiment, family
"""


# ---------------------------------------------------------------- parameter_correlation

# A key with this many distinct text values or more gives no indicator features.
MAX_INDICATOR_LEVELS = 10


def parameter_correlation(runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Pearson correlation of each parameter (or parameter level) with val_auc,
    per search.  Numeric keys give one feature; other keys with fewer than ten
    distinct values give one indicator per value."""
    trials = finished_trials(runs, run_metrics).select("parent_run_id", "run_id", "val_auc")
    p = run_params.join(trials, on="run_id", how="inner").withColumn(
        "_num", F.col("value").try_cast("double")
    )
    kinds = p.groupBy("parent_run_id", "key").agg(
        F.bool_and(F.col("_num").isNotNull()).alias("_numeric"),
        F.count_distinct("value").alias("_levels"),
    )
    p = p.join(kinds, on=["parent_run_id", "key"], how="inner")
    numeric = p.where(F.col("_numeric")).select(
        "parent_run_id", F.col("key").alias("feature"), F.col("_num").alias("x"), "val_auc"
    )
    text = p.where(~F.col("_numeric") & (F.col("_levels") < MAX_INDICATOR_LEVELS))
    levels = text.select("parent_run_id", "key", F.col("value").alias("level")).distinct()
    indicators = text.join(levels, on=["parent_run_id", "key"], how="inner").select(
        "parent_run_id",
        F.concat(F.col("key"), F.lit("="), F.col("level")).alias("feature"),
        F.when(F.col("value") == F.col("level"), 1.0).otherwise(0.0).alias("x"),
        "val_auc",
    )
    feats = numeric.unionByName(indicators)
    agg = feats.groupBy("parent_run_id", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "val_auc").alias("_cov"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("val_auc").alias("_sy"),
    )
    corr = F.when(
        (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
        F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")),
    )
    return agg.select("parent_run_id", "feature", F.col("n").cast("long").alias("n"), corr.alias("correlation"))


PARAMETER_CORRELATION_SQL = f"""
WITH {_BEST_VAL_SQL},
t AS (SELECT r.parent_run_id, r.run_id, b.val_auc FROM runs r JOIN b USING (run_id)
      WHERE r.parent_run_id IS NOT NULL AND r.status = 'FINISHED'),
p AS (SELECT t.parent_run_id, t.run_id, t.val_auc, rp.key, rp.value, TRY_CAST(rp.value AS DOUBLE) AS num
      FROM run_params rp JOIN t USING (run_id)),
k AS (SELECT parent_run_id, key, bool_and(num IS NOT NULL) AS numeric, count(DISTINCT value) AS levels
      FROM p GROUP BY ALL),
f AS (
  SELECT p.parent_run_id, p.key AS feature, p.num AS x, p.val_auc FROM p JOIN k USING (parent_run_id, key)
  WHERE k.numeric
  UNION ALL
  SELECT p.parent_run_id, p.key || '=' || lv.level, CASE WHEN p.value = lv.level THEN 1.0 ELSE 0.0 END, p.val_auc
  FROM p JOIN k USING (parent_run_id, key)
  JOIN (SELECT DISTINCT parent_run_id, key, value AS level FROM p) lv USING (parent_run_id, key)
  WHERE NOT k.numeric AND k.levels < 10)
SELECT parent_run_id, feature, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(val_auc) > 0
            THEN covar_samp(x, val_auc) / (stddev_samp(x) * stddev_samp(val_auc)) END AS correlation
FROM f GROUP BY parent_run_id, feature
"""


# ---------------------------------------------------------------- resolve_model_alias


def resolve_model_alias(model_aliases: DataFrame, runs: DataFrame, as_of=None) -> DataFrame:
    """Where each (model, alias) points at ``as_of`` (default: the latest state)."""
    rows = model_aliases
    if as_of is not None:
        rows = rows.where(F.col("set_at") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = rows.groupBy("model_name", "alias").agg(
        F.max_by(
            F.struct("version", "run_id", "set_at"), F.struct("set_at", "version", "run_id")
        ).alias("r")
    )
    paths = runs.select("run_id", "model_path")
    return (
        latest.select("model_name", "alias", "r.version", "r.run_id", "r.set_at")
        .join(paths, on="run_id", how="left")
        .select("model_name", "alias", "version", "run_id", "set_at", "model_path")
    )


RESOLVE_MODEL_ALIAS_SQL = """
WITH a AS (SELECT model_name, alias, arg_max((version, run_id, set_at), (set_at, version, run_id)) AS r
           FROM model_aliases GROUP BY model_name, alias)
SELECT model_name, alias, r[1] AS version, r[2] AS run_id, r[3] AS set_at, runs.model_path
FROM a LEFT JOIN runs ON runs.run_id = r[2]
"""


# ---------------------------------------------------------------- entry points


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def run_record_model_runs(spark: SparkSession, base: str) -> DataFrame:
    flat = record_model_runs(*_tables(spark, base, "runs", "run_params", "run_metrics"))
    path = fresh_work_path(spark, "run_table")
    append_run_table(flat, path)
    return spark.read.parquet(path).select(*flat.columns)


def run_trial_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return trial_leaderboard(*_tables(spark, base, "runs", "run_metrics"))


def run_best_boosting_round(spark: SparkSession, base: str) -> DataFrame:
    return best_boosting_round(*_tables(spark, base, "runs", "run_metrics"))


def run_model_family_comparison(spark: SparkSession, base: str) -> DataFrame:
    return model_family_comparison(*_tables(spark, base, "runs", "run_metrics"))


def run_parameter_correlation(spark: SparkSession, base: str) -> DataFrame:
    return parameter_correlation(*_tables(spark, base, "runs", "run_params", "run_metrics"))


def run_resolve_model_alias(spark: SparkSession, base: str) -> DataFrame:
    return resolve_model_alias(*_tables(spark, base, "model_aliases", "runs"))


def alias_history_report(model_aliases: DataFrame) -> DataFrame:
    """One row per change of an alias: the run it points to from then on, the run before, and how long it stays.

    Of rows set at the same time the highest version, then the greatest run id, counts.  A new
    version of the same run is no change; a run that comes back gets a row for each stay.
    """
    names = ["model_name", "alias"]
    latest = model_aliases.groupBy(*names, "set_at").agg(F.max(F.struct("version", "run_id")).alias("_to"))
    by_time = Window.partitionBy(*names).orderBy("set_at")
    changes = (
        latest.select(*names, F.col("set_at").alias("changed_at"), "_to.version", "_to.run_id", "set_at")
        .withColumn("previous_run_id", F.lag("run_id").over(by_time))
        .where(F.col("previous_run_id").isNull() | (F.col("previous_run_id") != F.col("run_id")))
        .withColumn("replaced_at", F.lead("changed_at").over(by_time))
    )
    return changes.select(
        *names,
        "changed_at",
        "version",
        "run_id",
        "previous_run_id",
        "replaced_at",
        hours_between("changed_at", "replaced_at").alias("held_hours"),
    )


ALIAS_HISTORY_REPORT_SQL = """
WITH t AS (SELECT * FROM model_aliases
           QUALIFY row_number() OVER (PARTITION BY model_name, alias, set_at ORDER BY version DESC, run_id DESC) = 1),
p AS (SELECT *, lag(run_id) OVER w AS previous_run_id FROM t WINDOW w AS (PARTITION BY model_name, alias ORDER BY set_at)),
c AS (SELECT *, lead(set_at) OVER (PARTITION BY model_name, alias ORDER BY set_at) AS replaced_at
      FROM p WHERE previous_run_id IS DISTINCT FROM run_id)
SELECT model_name, alias, set_at AS changed_at, version, run_id, previous_run_id, replaced_at,
       date_diff('microsecond', set_at, replaced_at) / 3.6e9 AS held_hours FROM c
"""


def run_alias_history_report(spark: SparkSession, base: str) -> DataFrame:
    return alias_history_report(read_table(spark, base, "model_aliases"))
