"""Quality score from how well two trained compression dictionaries fit a text.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad.  A text that resembles the good ones shrinks more with the first.
The difference of the two compressed sizes, divided by their sum, is turned into
a probability by a logistic curve fitted on labelled texts (which also sees how
compressible the text is at all, since that tells repetitive junk from prose).

Texts are compressed whole, block by block, because a dictionary only helps near
the start of a block.  The two dictionaries and the few weights have a fixed
size; Spark tasks get them with the function and score their rows on Arrow
batches, with no shuffle.

Fitting takes at most ``max_rows`` labelled texts of each class, chosen by a hash
of their id, and reads them whole; scoring has no limit.

Odd input: a null or empty text gets the score of an empty text, which the curve
defines like any other; equal texts get equal scores; an empty table gives an
empty result; without labels of both classes fitting raises ``ValueError``.
"""

from __future__ import annotations

import binascii
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import read_table

BLOCK_BYTES = 4096
DICTIONARY_BYTES = 64 * 1024
LEVEL = 1
THRESHOLD = 0.3
RATIO_KNOTS = (1.0, 0.4, 0.3)


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the weights of the calibration curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


class _Sizes:
    """Compressed sizes of texts under both dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.packers = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.packers.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, level=LEVEL, write_content_size=False, write_dict_id=False
                )
            )

    def of(self, text: bytes) -> tuple[int, int]:
        blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)] or [b""]
        good, bad = (sum(len(p.compress(b)) for b in blocks) for p in self.packers)
        return good, bad


def _inputs(sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Columns for the curve: 1, the normalised difference, how far the text shrinks beyond
    usual prose (in three steps, so that the curve can bend) and the product of the first two."""
    good, bad = sizes[:, 0].astype(float), sizes[:, 1].astype(float)
    difference = 10 * (bad - good) / (bad + good)
    ratio = (np.minimum(good, bad) / np.maximum(lengths, 1)).clip(0, 1)
    short = [10 * (knot - ratio).clip(0) for knot in RATIO_KNOTS]
    return np.stack([np.ones_like(ratio), difference, *short, difference * short[0]], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 100) -> np.ndarray:
    """Newton's method for logistic regression with a small ridge term."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step * min(1.0, 3 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_compression_model(docs: DataFrame, labels: DataFrame, max_rows: int = 2000) -> CompressionModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0/1) marks, at
    most ``max_rows`` of each label.

    Dictionaries are built from one half of the texts and the curve is fitted on the
    other, so that it sees sizes as unseen texts have them.
    """
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [labels.filter(F.col("label") == k).orderBy(*by_hash).limit(max_rows) for k in (1, 0)]
    # at most 2 * max_rows ids, so they can go to every task that reads texts
    picked = F.broadcast(chosen[0].union(chosen[1]).select("doc_id", "label"))
    rows = docs.join(picked, "doc_id").select("doc_id", "label", "text")
    texts: dict[int, list[bytes]] = {1: [], 0: []}
    for r in sorted(rows.collect(), key=lambda r: (binascii.crc32(str(r["doc_id"]).encode()), r["doc_id"])):
        if r["text"]:
            texts[r["label"]].append(r["text"].encode())
    if min(len(t) for t in texts.values()) < 2:
        raise ValueError("fitting needs texts of both labels")
    contents = []
    for label in (1, 0):
        samples = [t[i : i + BLOCK_BYTES] for t in texts[label][::2] for i in range(0, len(t), BLOCK_BYTES)]
        try:
            contents.append(zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes())
        except zstandard.ZstdError:  # too little text to train on: use it as it is
            contents.append(b"\n".join(samples)[-DICTIONARY_BYTES:].rjust(8, b" "))
    sizes = _Sizes(*contents)
    held = [(t, label) for label in (1, 0) for t in texts[label][1::2]]
    x = _inputs(np.array([sizes.of(t) for t, _ in held]), np.array([len(t) for t, _ in held]))
    y = np.array([label for _, label in held], dtype=float)
    return CompressionModel(contents[0], contents[1], tuple(_logistic(x, y)))


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """(doc_id, quality_score): the fitted probability that a text is good, for every row."""
    good, bad, weights = model.good, model.bad, np.array(model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(good, bad)
        for batch in batches:
            if not batch.num_rows:
                continue
            found, lengths = [], []
            for text in batch.column(1).cast(pa.binary()):
                content = text.as_py() or b""
                found.append(sizes.of(content))
                lengths.append(len(content))
            z = _inputs(np.array(found), np.array(lengths)) @ weights
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-z.clip(-30, 30))))], names=["doc_id", "quality_score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, quality_score double")


def run_compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model fitted on four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = fit_compression_model(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
