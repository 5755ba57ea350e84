"""Distributed ranking and skew-safe distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.session import ensure_checkpoint_dir

DEFAULT_SALT_BUCKETS = 64


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows 1..n in ``order`` without moving every row into one task.

    The frame is range-sorted and checkpointed so its partitions are fixed; each
    row's number is its position inside its partition plus the row count of the
    partitions before it.  Only one count per partition reaches the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_pos = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = {r["_pid"]: r["n"] for r in with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets: list[int] = []
    running = 0
    for pid in range(ordered.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_col = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return with_pos.withColumn(name, (offset_col + local + 1).cast("int")).drop("_pid", "_mid")


def salt(column: str | Column, buckets: int = DEFAULT_SALT_BUCKETS) -> Column:
    """A bucket derived from a value, so equal values share a bucket."""
    c = F.col(column) if isinstance(column, str) else column
    return F.pmod(F.xxhash64(c), F.lit(buckets))
