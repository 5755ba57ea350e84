"""Reading the lead-scoring tables.

Every table is one Parquet dataset named after the table inside a folder.  The
declared schemas below are what the library relies on; extra columns
are carried through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUESTIONNAIRE_COLUMNS = [
    "lead_source",
    "organization_type",
    "organization_size",
    "expected_student_count",
    "role_title",
    "primary_use_case",
    "current_solution",
    "decision_timeframe",
]

LEADS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("signup_date", T.TimestampNTZType()),
        T.StructField("lead_source", T.StringType()),
        T.StructField("organization_type", T.StringType()),
        T.StructField("organization_size", T.StringType()),
        T.StructField("expected_student_count", T.StringType()),
        T.StructField("role_title", T.StringType()),
        T.StructField("primary_use_case", T.StringType()),
        T.StructField("required_features", T.StringType()),
        T.StructField("current_solution", T.StringType()),
        T.StructField("decision_timeframe", T.StringType()),
        T.StructField("converted", T.BooleanType()),
        T.StructField("conversion_date", T.TimestampNTZType()),
    ]
)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("action_category", T.StringType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("duration_seconds", T.LongType()),
    ]
)

NEW_LEADS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("lead_source", T.StringType()),
        T.StructField("organization_type", T.StringType()),
        T.StructField("organization_size", T.StringType()),
        T.StructField("expected_student_count", T.StringType()),
        T.StructField("role_title", T.StringType()),
        T.StructField("primary_use_case", T.StringType()),
        T.StructField("required_features", T.StringType()),
        T.StructField("current_solution", T.StringType()),
        T.StructField("decision_timeframe", T.StringType()),
    ]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_leads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "leads")


def read_activity(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "activity")


def distinct_leads(leads: DataFrame) -> DataFrame:
    """Exact repeats of a lead row count once."""
    return leads.distinct()



# ---------------------------------------------------------------- CSV files

# Timestamps are written with microseconds so a round trip keeps them exactly.
CSV_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV (quoted fields may hold commas; an empty field is null),
    then cast the declared columns by name.  Extra columns pass through as text
    and declared columns may be missing (labels are optional when scoring)."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for c in raw.columns:
        if c not in declared:
            cols.append(F.col(f"`{c}`"))
        elif isinstance(declared[c], T.TimestampNTZType):
            text = F.regexp_replace(F.col(f"`{c}`"), "T", " ")
            cols.append(F.to_timestamp_ntz(text).alias(c))
        elif isinstance(declared[c], T.BooleanType):
            cols.append(F.lower(F.col(f"`{c}`")).cast("boolean").alias(c))
        else:
            cols.append(F.col(f"`{c}`").cast(declared[c]).alias(c))
    return raw.select(*cols)


def read_leads_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, LEADS_SCHEMA)


def read_activity_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, ACTIVITY_SCHEMA)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write header CSV, replacing earlier output, keeping microseconds."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_WRITE_TIMESTAMP_FORMAT)
        .csv(path)
    )
