"""Model vectors as plain index and value arrays, so tasks handle only non-zero entries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_columns(vector: str) -> tuple[Column, Column]:
    """``_i`` (positions) and ``_v`` (values) of a vector column, sparse or dense."""
    parts = F.unwrap_udt(F.col(vector))
    positions = F.coalesce(parts["indices"], F.transform(parts["values"], lambda _, i: i))
    return positions.alias("_i"), parts["values"].alias("_v")


def entries(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, position and value of every stored entry of a batch."""
    sizes = [len(a) for a in pdf["_i"]]
    if not sum(sizes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return (
        np.repeat(np.arange(len(sizes)), sizes),
        np.concatenate(pdf["_i"].to_numpy()).astype(np.int64),
        np.concatenate(pdf["_v"].to_numpy()).astype(float),
    )


def arrow_entries(positions: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``entries``, for Arrow columns, whose buffers are used as they are."""
    row = np.repeat(np.arange(len(positions)), positions.value_lengths().to_numpy(zero_copy_only=False))
    return row, positions.flatten().to_numpy(zero_copy_only=False), values.flatten().to_numpy(zero_copy_only=False)


def dense_part(row: np.ndarray, position: np.ndarray, value: np.ndarray, n_rows: int, wanted: np.ndarray) -> np.ndarray:
    """The columns ``wanted`` (sorted positions) as a matrix; absent entries are 0."""
    out = np.zeros((n_rows, max(len(wanted), 1)))
    if len(wanted):
        at = np.minimum(np.searchsorted(wanted, position), len(wanted) - 1)
        hit = wanted[at] == position
        out[row[hit], at[hit]] = value[hit]
    return out
