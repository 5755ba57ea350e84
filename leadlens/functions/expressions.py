"""Column expressions shared by the operators.

All of these stay inside Spark's code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Separators allowed around a tag: only spaces and tabs are stripped.
TAG_PAD = "^[ \\t]+|[ \\t]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale, round half to even, unscale: the rounding NumPy and pandas apply."""
    scale = float(10 ** places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored, so one hour early is -1."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("long")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def tag_array(text: str | Column) -> Column:
    """Distinct tags of a comma-separated list: pieces stripped of spaces and tabs,
    empty pieces dropped, case kept.  A null list gives an empty array."""
    pieces = F.split(F.coalesce(col_(text), F.lit("")), ",")
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, TAG_PAD, ""))
    return F.array_distinct(F.filter(stripped, lambda p: F.length(p) > 0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is zero or null (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    return F.lit(100.0) * safe_ratio(num, den)
