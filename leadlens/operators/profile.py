"""Profiling any table: column kinds, then per-kind summaries.

Kinds are tested in order: empty (every value null), boolean, date (a date or
timestamp column, or text whose non-null values all read as ISO dates), numeric,
and categorical.  Each summary makes one pass: the columns of a kind are
unpivoted into (column_name, value) pairs and aggregated together, so a wide
table costs one scan and one shuffle per kind, not one per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.quantiles import exact_quantiles
from leadlens.sources.tables import read_table

# ISO date, optionally followed by a space or T and a time with an optional fraction.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"
NUMERIC_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
TOP_VALUES = 10
APPROX_ACCURACY = 10_000

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_DATES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _as_timestamp(c: Column) -> Column:
    """Text or date values as timestamps without zone (a date alone is midnight)."""
    return F.try_to_timestamp(F.regexp_replace(c, "T", " ")).cast("timestamp_ntz")


def _iso_text(c: Column) -> Column:
    return c.rlike(ISO_DATE_PATTERN) & _as_timestamp(c).isNotNull()


def column_kinds(df: DataFrame) -> DataFrame:
    """column_name, position, kind, nulls, null_pct for every column, in one pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & ~_iso_text(c)).alias(f"_x{i}"))
    stats = df.agg(*aggs)

    def kind(i: int, f: T.StructField) -> Column:
        empty = F.col(f"_n{i}") == F.col("_rows")
        dt = f.dataType
        if isinstance(dt, T.BooleanType):
            other = F.lit("boolean")
        elif isinstance(dt, _DATES):
            other = F.lit("date")
        elif isinstance(dt, T.StringType):
            other = F.when(F.col(f"_x{i}") == 0, F.lit("date")).otherwise(F.lit("categorical"))
        elif isinstance(dt, _NUMERIC):
            other = F.lit("numeric")
        else:
            other = F.lit("categorical")
        return F.when(empty, F.lit("empty")).otherwise(other)

    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                kind(i, f).alias("kind"),
                F.col(f"_n{i}").cast("long").alias("nulls"),
                (F.lit(100.0) * F.try_divide(F.col(f"_n{i}").cast("double"), F.col("_rows").cast("double"))).alias(
                    "null_pct"
                ),
            )
            for i, f in enumerate(fields)
        ]
    )
    return stats.select(F.explode(rows).alias("r")).select("r.*")


def profile_column_kinds(df: DataFrame) -> DataFrame:
    return column_kinds(df)


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Names of the columns of one kind (a one-row-per-column result reaches the driver)."""
    return [r["column_name"] for r in column_kinds(df).where(F.col("kind") == kind).orderBy("position").collect()]


def _long(df: DataFrame, columns: list[str], value: callable) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) with ``value`` applied per column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(F.col(f"`{c}`")).alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


# ---------------------------------------------------------------- booleans


BOOLEAN_SCHEMA = (
    "column_name string, true_count bigint, false_count bigint, null_count bigint, "
    "true_pct double, false_pct double, null_pct double"
)


def profile_boolean_columns(df: DataFrame) -> DataFrame:
    cols = columns_of_kind(df, "boolean")
    if not cols:
        return _empty(df, BOOLEAN_SCHEMA)
    long = _long(df, cols, lambda c: c.cast("boolean"))
    agg = long.groupBy("column_name").agg(
        F.count_if(F.col("value")).alias("true_count"),
        F.count_if(~F.col("value")).alias("false_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count(F.lit(1)).alias("_rows"),
    )

    def share(c: str) -> Column:
        return F.lit(100.0) * F.col(c) / F.col("_rows")

    return agg.select(
        "column_name", "true_count", "false_count", "null_count",
        share("true_count").alias("true_pct"), share("false_count").alias("false_pct"),
        share("null_count").alias("null_pct"),
    )


PROFILE_BOOLEAN_COLUMNS_SQL = """
SELECT 'converted' AS column_name, count(*) FILTER (WHERE converted)::BIGINT AS true_count,
       count(*) FILTER (WHERE NOT converted)::BIGINT AS false_count,
       count(*) FILTER (WHERE converted IS NULL)::BIGINT AS null_count,
       100.0 * count(*) FILTER (WHERE converted) / count(*) AS true_pct,
       100.0 * count(*) FILTER (WHERE NOT converted) / count(*) AS false_pct,
       100.0 * count(*) FILTER (WHERE converted IS NULL) / count(*) AS null_pct
FROM leads
"""


# ---------------------------------------------------------------- top values


def _top_values(hist: DataFrame, k: int, value_type: str) -> DataFrame:
    """(column_name, top_values) from a (column_name, value, count) histogram,
    commonest first and then by value.  The row-number filter lets Spark keep
    only a partial top k per task before the shuffle."""
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    top = hist.where(F.col("value").isNotNull()).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    agg = top.groupBy("column_name").agg(F.sort_array(F.collect_list(F.struct("_r", "value", "count"))).alias("_t"))
    return agg.select(
        "column_name",
        F.transform("_t", lambda s: F.struct(s["value"].alias("value"), s["count"].alias("count")))
        .cast(f"array<struct<value:{value_type},count:bigint>>")
        .alias("top_values"),
    )


# ---------------------------------------------------------------- dates


DATE_SCHEMA = (
    "column_name string, min_value timestamp_ntz, max_value timestamp_ntz, nulls bigint, "
    "distinct_values bigint, mean_value timestamp_ntz, p25 timestamp_ntz, p50 timestamp_ntz, "
    "p75 timestamp_ntz, top_values array<struct<value:timestamp_ntz,count:bigint>>"
)

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), c)


def _from_micros(c: Column) -> Column:
    return F.timestamp_add("MICROSECOND", c.cast("long"), _epoch())


def profile_date_columns(df: DataFrame) -> DataFrame:
    """Range, nulls, distinct count, mean, quartiles and commonest values of
    every date-like column.  Quartiles interpolate between the two nearest ranks
    on exact microsecond counts, located in a range-sorted histogram so no task
    holds a whole column."""
    cols = columns_of_kind(df, "date")
    if not cols:
        return _empty(df, DATE_SCHEMA)
    types = dict(df.dtypes)

    def as_ts(c: str) -> Column:
        col = F.col(f"`{c}`")
        return _as_timestamp(col) if types[c] == "string" else col.cast("timestamp_ntz")

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), as_ts(c).alias("value")) for c in cols])
    long = df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")
    hist = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    known = hist.where(F.col("value").isNotNull())
    micros = _micros(F.col("value"))
    qs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    stats = known.groupBy("column_name").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum(micros.cast("decimal(38,0)") * F.col("count")) / F.sum("count")).alias("_mean"),
    )
    found = exact_quantiles(known.select("column_name", micros.alias("value"), "count"), list(qs.values()), "long")
    interpolated = found.select(
        "column_name", "q", (F.col("lo") + F.floor((F.col("hi") - F.col("lo")).cast("double") * F.col("frac"))).alias("v")
    )
    quartiles = interpolated.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == i, F.col("v"))).alias(f"_{name}") for i, name in enumerate(qs)]
    )
    counts = hist.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).cast("long").alias("nulls"),
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
    )
    out = (
        counts.join(stats, on="column_name", how="left")
        .join(quartiles, on="column_name", how="left")
        .join(_top_values(hist, TOP_VALUES, "timestamp_ntz"), on="column_name", how="left")
    )
    return out.select(
        "column_name", "min_value", "max_value", "nulls", "distinct_values",
        _from_micros(F.floor(F.col("_mean"))).alias("mean_value"),
        *[_from_micros(F.col(f"_{name}")).alias(name) for name in qs],
        F.coalesce(
            F.col("top_values"), F.array().cast("array<struct<value:timestamp_ntz,count:bigint>>")
        ).alias("top_values"),
    )


PROFILE_DATE_COLUMNS_SQL = """
WITH v AS (
  SELECT 'signup_date' AS column_name, signup_date AS value FROM leads
  UNION ALL SELECT 'conversion_date', conversion_date FROM leads),
h AS (SELECT column_name, value, count(*) AS c FROM v GROUP BY ALL),
t AS (SELECT column_name, list({'value': value, 'count': c::BIGINT} ORDER BY c DESC, value) AS top_values
      FROM (SELECT * FROM h WHERE value IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) <= 10)
      GROUP BY column_name),
q AS (
  SELECT column_name, min(value) AS min_value, max(value) AS max_value,
         count(*) FILTER (WHERE value IS NULL)::BIGINT AS nulls,
         (count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values,
         make_timestamp((sum(epoch_us(value)::HUGEINT) // count(value))::BIGINT) AS mean_value,
         make_timestamp(floor(quantile_cont(epoch_us(value), 0.25))::BIGINT) AS p25,
         make_timestamp(floor(quantile_cont(epoch_us(value), 0.5))::BIGINT) AS p50,
         make_timestamp(floor(quantile_cont(epoch_us(value), 0.75))::BIGINT) AS p75
  FROM v GROUP BY column_name)
SELECT q.column_name, min_value, max_value, nulls, distinct_values, mean_value, p25, p50, p75,
       coalesce(t.top_values, []) AS top_values
FROM q LEFT JOIN t USING (column_name)
"""


# ---------------------------------------------------------------- numbers


NUMERIC_SCHEMA = (
    "column_name string, nulls bigint, count bigint, min double, max double, mean double, median double, "
    "std double, p1 double, p5 double, p25 double, p50 double, p75 double, p95 double, p99 double"
)
_PCT_NAMES = ["p1", "p5", "p25", "p50", "p75", "p95", "p99"]


def _profile_numeric(df: DataFrame, approx: bool) -> DataFrame:
    cols = columns_of_kind(df, "numeric")
    if not cols:
        return _empty(df, NUMERIC_SCHEMA)
    long = _long(df, cols, lambda c: F.nanvl(c.cast("double"), F.lit(None).cast("double")))
    v = F.col("value")
    moments = [
        F.count_if(v.isNull()).alias("nulls"),
        F.count(v).alias("count"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
    ]
    if approx:
        qs = F.array(*[F.lit(q) for q in NUMERIC_PERCENTILES])
        agg = long.groupBy("column_name").agg(
            *moments,
            F.percentile_approx(v, F.lit(0.5), APPROX_ACCURACY).cast("double").alias("median"),
            F.percentile_approx(v, qs, APPROX_ACCURACY).alias("_q"),
        )
        pct = [F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(_PCT_NAMES)]
    else:
        agg = long.groupBy("column_name").agg(*moments)
        hist = long.where(v.isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
        found = exact_quantiles(hist, NUMERIC_PERCENTILES, "double").select(
            "column_name", "q", (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("frac")).alias("v")
        )
        picked = found.groupBy("column_name").agg(
            *[F.max(F.when(F.col("q") == i, F.col("v"))).alias(n) for i, n in enumerate(_PCT_NAMES)]
        )
        agg = agg.join(picked, on="column_name", how="left").withColumn("median", F.col("p50"))
        pct = [F.col(n) for n in _PCT_NAMES]
    return agg.select("column_name", "nulls", "count", "min", "max", "mean", "median", "std", *pct)


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Exact statistics; percentiles come from a range-sorted histogram, so no
    task holds a whole column."""
    return _profile_numeric(df, approx=False)


def profile_numeric_columns_approx(df: DataFrame) -> DataFrame:
    """Exact counts and moments with approximate (bounded-memory) percentiles."""
    return _profile_numeric(df, approx=True)


PROFILE_NUMERIC_COLUMNS_SQL = """
SELECT 'duration_seconds' AS column_name, count(*) FILTER (WHERE duration_seconds IS NULL)::BIGINT AS nulls,
       count(duration_seconds)::BIGINT AS count, min(duration_seconds)::DOUBLE AS min,
       max(duration_seconds)::DOUBLE AS max, avg(duration_seconds) AS mean,
       quantile_cont(duration_seconds, 0.5) AS median, stddev_samp(duration_seconds) AS std,
       quantile_cont(duration_seconds, 0.01) AS p1, quantile_cont(duration_seconds, 0.05) AS p5,
       quantile_cont(duration_seconds, 0.25) AS p25, quantile_cont(duration_seconds, 0.5) AS p50,
       quantile_cont(duration_seconds, 0.75) AS p75, quantile_cont(duration_seconds, 0.95) AS p95,
       quantile_cont(duration_seconds, 0.99) AS p99
FROM activity
"""


# ---------------------------------------------------------------- categories


CATEGORICAL_SCHEMA = (
    "column_name string, distinct_values bigint, nulls bigint, "
    "top_values array<struct<value:string,count:bigint>>"
)


def profile_categorical_columns(df: DataFrame) -> DataFrame:
    cols = columns_of_kind(df, "categorical")
    if not cols:
        return _empty(df, CATEGORICAL_SCHEMA)
    long = _long(df, cols, lambda c: c.cast("string"))
    hist = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    stats = hist.groupBy("column_name").agg(
        F.count(F.col("value")).cast("long").alias("distinct_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).cast("long").alias("nulls"),
    )
    return stats.join(_top_values(hist, TOP_VALUES, "string"), on="column_name", how="left").select(
        "column_name",
        "distinct_values",
        "nulls",
        F.coalesce(F.col("top_values"), F.array().cast("array<struct<value:string,count:bigint>>")).alias(
            "top_values"
        ),
    )


# ---------------------------------------------------------------- the whole report


def profile_dataset(df: DataFrame, table: str = "table") -> DataFrame:
    """One report: each column's kind and null count with its kind's summary as JSON."""
    kinds = column_kinds(df)
    parts = [
        profile_boolean_columns(df),
        profile_date_columns(df),
        profile_numeric_columns(df),
        profile_categorical_columns(df),
    ]
    summaries = None
    for p in parts:
        s = p.select("column_name", F.to_json(F.struct(*[c for c in p.columns if c != "column_name"])).alias("summary"))
        summaries = s if summaries is None else summaries.unionByName(s)
    return kinds.join(summaries, on="column_name", how="left").select(
        F.lit(table).alias("table_name"), "column_name", "position", "kind", "nulls", "null_pct", "summary"
    )


def run_profile_column_kinds(spark: SparkSession, base: str) -> DataFrame:
    return profile_column_kinds(read_table(spark, base, "leads"))


def run_profile_boolean_columns(spark: SparkSession, base: str) -> DataFrame:
    return profile_boolean_columns(read_table(spark, base, "leads"))


def run_profile_date_columns(spark: SparkSession, base: str) -> DataFrame:
    return profile_date_columns(read_table(spark, base, "leads"))


def run_profile_numeric_columns(spark: SparkSession, base: str) -> DataFrame:
    return profile_numeric_columns(read_table(spark, base, "activity"))


def run_profile_numeric_columns_approx(spark: SparkSession, base: str) -> DataFrame:
    return profile_numeric_columns_approx(read_table(spark, base, "activity"))


def run_profile_categorical_columns(spark: SparkSession, base: str) -> DataFrame:
    return profile_categorical_columns(read_table(spark, base, "leads"))


def run_profile_dataset(spark: SparkSession, base: str) -> DataFrame:
    reports = [profile_dataset(read_table(spark, base, t), t) for t in ("leads", "activity", "new_leads")]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
