"""Hard negatives for contrastive training, mined with the threshold algorithm.

For chosen anchor rows the job finds the most similar rows of the same label
(positives) and, for each of them, the most similar rows of other labels whose
score lies in a window below the positive's (hard negatives).  A score is the inner
product of the rows' vectors after scaling to integers, so equal scores are really equal.

Search.  Rows are dealt into blocks, anchors too, and every pair of blocks is one
task's work.  A block keeps one list per dimension, sorted by that component.  For
an anchor each list is read from the end where its product with the anchor is
largest.  Every row met is scored once, at random access.  The sum of the products
at the current positions bounds the score of all rows not met yet; a search stops
once that bound lies strictly below the last place wanted in every window.  Block
results are merged by rank, so the answer is exact.

Every anchor is searched against every block: work grows with anchors times rows,
in blocks that fit a task at any size.

Odd input: rows without id, label or vector, or with a null or non-finite component,
take no part.  Of several rows with one id the least (label, vector) counts.  A vector
shorter than others is filled up with zeros.  Scaled components beyond ``LARGEST`` count
as that.  Ties go to the smaller id.  An empty table gives an empty result; other columns
are not used.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.common import materialise

SCALE = 256
#: Keeps the products of 128 dimensions exact in double precision.
LARGEST = 1 << 23
BLOCK_ROWS = 4096
#: Rows of equal labels share a section, so positives are only sought there.
SECTIONS = 16
FIRST_DEPTH = 32
ANY_SCORE = 1 << 62
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"


def integer_vectors(items: DataFrame, scale: int = SCALE) -> DataFrame:
    """(id, label, vector): one row per id, components scaled and rounded down."""
    whole = F.transform(
        "embedding",
        lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(F.lit(float(scale)) * x.cast("double")))).cast("int"),
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = items.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = usable.select(F.col("vec_id").cast("long").alias("id"), F.struct("label", whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def products(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products without the thread pool that ``@`` would start in every task."""
    return np.einsum("ij,j->i", vectors, anchor)


class SortedLists:
    """The rows of a block (by ascending id) with one ascending list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors.T, axis=1, kind="stable")
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window (low, high) the k best rows with a score in it, and all scores found."""
        n = len(self.vectors)
        falling = anchor >= 0
        score = np.full(n, -np.inf)
        unseen = allowed.copy()
        depth = 0
        while depth < n and unseen.any():
            end = min(n, max(FIRST_DEPTH, 4 * depth))
            met = np.zeros(n, dtype=bool)
            met[self.order[falling, n - end : n - depth]] = True
            met[self.order[~falling, depth:end]] = True
            fresh = np.flatnonzero(met & unseen)
            # Reading all vectors in order is cheaper than picking out most of them.
            score[fresh] = products(self.vectors, anchor)[fresh] if 4 * len(fresh) > n else products(self.vectors[fresh], anchor)
            unseen[fresh] = False
            depth = end
            bound = self.values[falling, n - end] @ anchor[falling] + self.values[~falling, end - 1] @ anchor[~falling]
            if all(bound < low or np.count_nonzero((score > bound) & (score <= high)) >= k for low, high in windows):
                break
        return [self._best(score, low, high, k) for low, high in windows] + [score]

    @staticmethod
    def _best(score: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
        inside = np.flatnonzero((score >= low) & (score <= high))
        if len(inside) > k:
            inside = inside[score[inside] >= np.partition(score[inside], -k)[-k]]
        return inside[np.argsort(-score[inside], kind="stable")][:k]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a column as rows of equal width, filled up with zeros."""
    lists = column.combine_chunks()
    ends = lists.offsets.to_numpy()
    sizes = np.diff(ends)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(ends[0], ends[-1]) - np.repeat(ends[:-1], sizes)
    out[row, place] = lists.values.to_numpy()[ends[0] : ends[-1]]
    return out


def _search_block(same_label: bool, k: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int, int]] = []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            width = max(max(len(v) for v in t["vector"]) for t in (anchors, rows))
            lists = SortedLists(_matrix(rows["vector"], width))
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            wanted = zip(anchors["id"].to_pylist(), anchors["label"].to_numpy(), _matrix(anchors["vector"], width), anchors["windows"].to_pylist())
            for anchor_id, label, vector, windows in wanted:
                allowed = ((labels == label) == same_label) & (ids != anchor_id)
                *best, score = lists.search(vector, allowed, [(w["low"], w["high"]) for w in windows], k)
                for w, places in zip(windows, best):
                    found += [(anchor_id, w["positive_id"], w["positive_score"], int(ids[p]), int(score[p])) for p in places]
        names = [f.split()[0] for f in FOUND.split(", ")]
        columns = zip(*found) if found else [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def _best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int, block_rows: int) -> DataFrame:
    """The k best rows for each window of each anchor, ranked from 1."""
    sections = SECTIONS if same_label else 1
    # A section holds the rows of some labels only, so its blocks may be dealt from more rows.
    row_blocks = 1 + rows.count() // (block_rows * (4 if same_label else 1))
    anchor_blocks = 1 + anchors.count() // block_rows
    section = F.pmod(F.xxhash64("label"), F.lit(sections)).alias("section")

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    cell = ["section", "anchor_block", "row_block"]
    left = anchors.select("*", section, block(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
    right = rows.select("*", section, every(anchor_blocks).alias("anchor_block"), block(row_blocks).alias("row_block"))
    right = right.toDF(*right.columns)  # both sides come from one table; this tells their columns apart
    met = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_search_block(same_label, k), FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("found_score"), "found_id")
    return met.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    items: DataFrame,
    anchors: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Hard negatives for the rows of ``items`` (vec_id, embedding, label) where ``anchors`` holds.

    For each anchor and positive: the best ``n_negatives`` rows of other labels whose score is between
    ``least_percent`` and ``most_percent`` of the positive's."""
    rows = materialise(integer_vectors(items), "integer-vectors")
    chosen = rows.join(items.filter(anchors).select(F.col("vec_id").cast("long").alias("id")).distinct(), "id", "left_semi")
    nothing = F.lit(None).cast("long")

    def window(positive_id: Column, positive_score: Column, low: Column, high: Column) -> Column:
        return F.struct(
            positive_id.alias("positive_id"), positive_score.alias("positive_score"), low.alias("low"), high.alias("high")
        )

    everything = F.array(window(nothing, nothing, F.lit(-ANY_SCORE), F.lit(ANY_SCORE)))
    positives = materialise(
        _best_rows(chosen.withColumn("windows", everything), rows, True, n_positives, block_rows), "positives"
    )
    score = F.col("found_score")
    below = window(
        F.col("found_id"), score, F.expr(f"({least_percent} * found_score + 99) div 100"), F.expr(f"{most_percent} * found_score div 100")
    )
    # A negative score has no window: its larger share is the smaller number.
    windows = positives.filter(score >= 0).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(below).alias("windows"))
    negatives = _best_rows(chosen.join(windows, "id"), rows, False, n_negatives, block_rows)
    return negatives.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("found_score").alias("negative_score"),
    )
