"""Structured Streaming jobs.

Every stream reads landed files with the file source, keeps its progress and
state in a checkpoint folder, and writes each micro-batch with ``foreachBatch``
into a folder named by the batch id, overwriting it.  A replayed batch after a
restart therefore replaces its own output instead of adding rows, and the final
result is read from the sink: the newest row of every key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Every batch rewrites the state of the keys it meets, so waiting files are taken
# together up to this size instead of one by one.
BYTES_PER_BATCH = 4 << 30


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, for sources that need a folder or glob:
    the last character becomes a one-character class."""
    return f"{path[:-1]}[{path[-1]}]"


def landed_files(spark: SparkSession, schema: StructType, source: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The Parquet files at ``source`` as a stream; a larger file is a batch of its own."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source)
