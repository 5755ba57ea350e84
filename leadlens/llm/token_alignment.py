"""Align the tokens of two vocabularies over the same texts.

Vocabulary A is a byte-level BPE, vocabulary B a SentencePiece model.  The places where
tokens of both end cut a text into groups; in each group the two last tokens end
together and are linked.  How often the corpus links an A id with a B id tells which
tokens stand for each other, for example to move embeddings or output
probabilities from one model to another.

Most groups are one A token next to the B token with the same bytes.  An array made
once from the vocabularies knows that B id for each A id, so such groups are counted in
one vector as long as vocabulary A per task.  Only the other groups' links are
shuffled as pairs of ids, first to count them and then to tell each document its counts.

Odd input: null and empty texts, and texts whose tokens do not spell " " + text byte for
byte (SentencePiece normalises some), have no tokens and get zeros and an empty digest.
Repeated rows count as often as they occur; an empty table gives an empty result; other
columns are not used.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadlens.llm.common import materialise, read_table
from leadlens.llm.packing import LONG_RUN, LONG_SPACE, ByteBpe

ROWS_PER_BATCH = 200
ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same_id array<int>, same_n array<int>, pair_a array<int>, pair_b array<int>, pair_n array<int>"
)


class VocabularyPair:
    """Both tokenizers, the bytes of their tokens and, for each A id, the B id with the same bytes."""

    def __init__(self, folder: str):
        self.folder = folder
        self.bpe = ByteBpe(folder)
        self.pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.bytes_a = [b""] * self.bpe.fast.n_vocab
        for i in range(self.bpe.fast.n_vocab):
            self.bytes_a[i] = self.bpe.fast.decode_single_token_bytes(i)
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.size_a = np.array([len(t) for t in self.bytes_a])
        self.size_b = np.array([len(t) for t in self.bytes_b])
        self.digits = _digits(max(len(self.bytes_a), len(self.bytes_b)))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    @cached_property
    def same(self) -> np.ndarray:
        """The B id with the bytes of each A id, or -1.  Whole pieces go before single-byte ones."""
        usual = sorted(
            (i for i in range(len(self.bytes_b)) if not (self.pieces.is_control(i) or self.pieces.is_unknown(i))),
            key=lambda i: (self.pieces.is_byte(i), i),
            reverse=True,
        )
        by_bytes = {self.bytes_b[i]: i for i in usual}
        return np.array([by_bytes.get(t, -1) for t in self.bytes_a])

    @cached_property
    def _patient(self) -> Tokenizer:
        """A slower tokenizer of vocabulary A, without a limit on runs of white space."""
        tokenizer = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids_a(self, text: str) -> list[int]:
        if len(text) > LONG_RUN and LONG_SPACE.search(text):
            return self._patient.encode(text, add_special_tokens=False).ids
        return self.bpe.fast.encode_ordinary(text)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both, or none if either does not spell the text."""
        spelt = (" " + text).encode()
        a, b = self.ids_a(" " + text), self.pieces.encode(text, num_threads=1)
        if not text or b"".join([self.bytes_a[i] for i in a]) != spelt or b"".join([self.bytes_b[i] for i in b]) != spelt:
            a, b = [], []
        return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


def _digits(n: int) -> np.ndarray:
    """Each number below ``n`` as decimal digits, filled up with zero bytes, and a place for a separator."""
    texts = np.array([str(i) for i in range(n)], dtype="S")
    table = np.zeros((n, texts.itemsize + 1), dtype=np.uint8)
    table[:, :-1] = texts.view(np.uint8).reshape(n, -1)
    return table


def spell_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, digits: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2``: the ids of each group; ``last_a`` and ``last_b`` are its last tokens' places."""
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    place_a = np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)
    cells = np.empty((len(a) + len(b), digits.shape[1]), dtype=np.uint8)
    cells[place_a], cells[place_b] = digits[a], digits[b]
    cells[:, -1] = ord(",")
    cells[place_a[last_a], -1] = ord("|")
    cells[place_b[last_b], -1] = ord(";")
    cells[-1, -1] = 0
    return cells[cells != 0].tobytes()


def align_text(text: str, both: VocabularyPair) -> tuple:
    """One row of ``ALIGNED``: sizes and digest, links of same-bytes groups by A id, other links by pair."""
    a, b = both.encode(text)
    if not len(a):
        return 0, 0, 0, 0, "", [], [], [], [], []
    end_a, end_b = np.cumsum(both.size_a[a]), np.cumsum(both.size_b[b])
    ends = np.zeros(end_a[-1] + 1, dtype=np.int8)
    ends[end_a] = 1
    ends[end_b] += 1
    last_a, last_b = np.flatnonzero(ends[end_a] == 2), np.flatnonzero(ends[end_b] == 2)
    sha = hashlib.sha256(spell_groups(a, b, last_a, last_b, both.digits)).hexdigest()
    link_a, link_b = a[last_a], b[last_b]
    single = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
    usual = single & (both.same[link_a] == link_b)
    same_id, same_n = np.unique(link_a[usual], return_counts=True)
    pair, pair_n = np.unique(link_a[~usual] << 32 | link_b[~usual], return_counts=True)
    return len(a), len(b), len(last_a), len(last_a), sha, same_id, same_n, pair >> 32, pair & 0xFFFFFFFF, pair_n


def align_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """doc_id, row_no and the columns of ``ALIGNED`` for every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = [f.split() for f in ALIGNED.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = VocabularyPair(tokenizer_dir)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                columns = zip(*[align_text(t.as_py() or "", both) for t in part.column(2)])
                made = [pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *made], names=["doc_id", "row_no", *(n for n, _ in fields)])

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row_no"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, row_no long, {ALIGNED}")


def _same_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """(a, b, n) of the same-bytes groups, summed in one vector per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(same), dtype=np.int64)
        for batch in batches:
            ids, counts = (batch.column(i).flatten().to_numpy() for i in (0, 1))
            np.add.at(total, ids, counts)
        a = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (a, same[a], total[a])], names=["a", "b", "n"])

    return aligned.select("same_id", "same_n").mapInArrow(run, "a long, b long, n long")


def _pairs(aligned: DataFrame, *keep: str) -> DataFrame:
    links = aligned.select(*keep, F.explode(F.arrays_zip("pair_a", "pair_b", "pair_n")).alias("p"))
    return links.select(*keep, F.col("p.pair_a").cast("long").alias("a"), F.col("p.pair_b").cast("long").alias("b"), F.col("p.pair_n").cast("long").alias("n"))


def link_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """(a, b, n, best): how often the corpus links two ids, and whether no other A id has more links to b."""
    counts = _same_counts(aligned, same).union(_pairs(aligned)).groupBy("a", "b").agg(F.sum("n").alias("n"))
    counts = materialise(counts, "link-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _same_totals(aligned: DataFrame, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """``aligned`` with ``same_best`` and ``same_sum`` of each row's same-bytes groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = batch.column("same_id"), batch.column("same_n").flatten().to_numpy().astype(np.int64)
            found = ids.flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), ids.value_lengths().to_numpy())
            totals = np.zeros((2, batch.num_rows), dtype=np.int64)
            np.add.at(totals[0], row, times * best[found])
            np.add.at(totals[1], row, times * counts[found])
            kept = batch.select(columns)
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(totals[0]), pa.array(totals[1])], names=[*columns, "same_best", "same_sum"])

    columns = ["doc_id", "row_no", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    kept = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in columns)
    return aligned.select(*columns, "same_id", "same_n").mapInArrow(run, f"{kept}, same_best long, same_sum long")


def alignment_report(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): tokens, groups, links, how many of its links are the commonest for
    their B id, the sum of its links' corpus-wide counts, and a digest of its groups."""
    aligned = materialise(align_documents(docs, tokenizer_dir), "aligned-tokens")
    same = VocabularyPair(tokenizer_dir).same
    linked = materialise(link_counts(aligned, same), "links")
    counts, best = np.zeros(len(same), dtype=np.int64), np.zeros(len(same), dtype=np.int64)
    twins = linked.sparkSession.createDataFrame([(i, int(b)) for i, b in enumerate(same) if b >= 0], "a long, b long")
    for r in linked.join(F.broadcast(twins), ["a", "b"]).collect():  # at most one row per id of vocabulary A
        counts[r["a"]], best[r["a"]] = r["n"], r["best"]
    others = (
        _pairs(aligned, "row_no")
        .withColumnRenamed("n", "times")
        .join(linked, ["a", "b"])
        .groupBy("row_no")
        .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("pair_best"), F.sum(F.col("times") * F.col("n")).alias("pair_sum"))
    )
    return _same_totals(aligned, counts, best).join(others, "row_no", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("same_best") + F.coalesce("pair_best", F.lit(0))).alias("n_best"),
        (F.col("same_sum") + F.coalesce("pair_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of every document."""
    return alignment_report(read_table(spark, folder, "documents").select("doc_id", "text"), os.environ["TOKENIZER_DIR"])
