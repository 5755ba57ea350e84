"""Language-model score of a text, summed over all ways to cut its words into subwords.

The vocabulary of an existing subword tokenizer gives the pieces and their first
weights.  A word (after a word mark) can be cut into pieces in many ways; its
probability is the sum over all of them, found by a forward recursion in log
space.  One pass of expected counts over the training words then fits the piece
weights to the corpus.  A text's probability is the product over its words and
one end mark.  Next to it stands a plain word model with add-one smoothing.

Work grows with distinct words, not with tokens.  Documents are read in blocks of
a fixed number of rows; a block's distinct words are counted in its task, all
blocks' words are added up by word, each distinct word is scored once, and the
scores return to the blocks that hold the word.  A word that makes up a third of
the corpus is one row per block.  Only the piece weights (as many as the
tokenizer has pieces) and three totals pass through the driver.

Odd input: a null or empty text is one end mark; repeated rows count as often as
they occur and get equal scores; an empty table gives an empty result; without
training words the weights of the vocabulary are used as they are.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import materialise

#: Stands before each word, as in the vocabulary, where it is written "▁".
MARK = b" "
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK_ROWS = 2048
#: Words that a task counts before it hands them on.
MAX_COUNTED = 400_000
#: The pieces' first weights fall as 1 / (rank + RANK_OFFSET), as word frequencies do.
RANK_OFFSET = 10.0
#: Weight of the first weights against expected counts, in words.
PRIOR_WORDS = 10_000.0
WORDS_PER_STEP = 20_000


def load_pieces(model_file: str) -> tuple[dict[bytes, int], np.ndarray]:
    """The vocabulary's pieces as UTF-8 bytes, each single byte included, and their first weights
    (adding up to one).  Pieces with a word mark inside never fit a word and are left out."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, scores = {}, []
    for i in range(vocabulary.get_piece_size()):
        text = vocabulary.id_to_piece(i).replace("▁", " ").encode()
        if vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or MARK in text[1:]:
            continue
        pieces[text] = len(pieces)
        scores.append(-vocabulary.get_score(i))
    rank = np.array(scores)
    for value in range(256):  # so that every word can be cut
        if bytes([value]) not in pieces:
            pieces[bytes([value])] = len(pieces)
            rank = np.append(rank, 10.0 * len(scores))
    weights = 1 / (rank - rank.min() + RANK_OFFSET)
    return pieces, weights / weights.sum()


class _PieceTable:
    """Finds pieces by the hash of their bytes, for whole arrays of hashes at once.

    Each level is an array of slots that holds one piece per slot; pieces whose slot
    is taken go to the next level, which is nearly always the second and last.
    """

    def __init__(self, pieces: dict[bytes, int], slot_bits: int = 20):
        self.none = len(pieces)
        hashes = np.zeros(len(pieces), dtype=np.uint64)
        with np.errstate(over="ignore"):
            for piece, i in pieces.items():
                for value in piece:
                    hashes[i] = hashes[i] * HASH_FACTOR + np.uint64(value + 1)
        self.levels, left = [], np.arange(len(pieces))
        shift = np.uint64(64 - slot_bits)
        while len(left):
            factor = HASH_FACTOR ** np.uint64(2 * len(self.levels) + 3)
            slots, first = np.unique((hashes[left] * factor) >> shift, return_index=True)
            keys, ids = np.zeros(1 << slot_bits, np.uint64), np.full(1 << slot_bits, self.none, np.int32)
            keys[slots], ids[slots] = hashes[left[first]], left[first]
            self.levels.append((factor, shift, keys, ids))
            left = np.delete(left, first)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(hashes.shape, self.none, np.int32)
        for factor, shift, keys, ids in self.levels:
            slots = (hashes * factor) >> shift
            found = np.where(keys[slots] == hashes, ids[slots], found)
        return found


class Lattice:
    """All segmentations of words, many words of one length at a time."""

    def __init__(self, pieces: dict[bytes, int], weights: np.ndarray):
        self.table, self.size = _PieceTable(pieces), len(pieces)
        self.longest = max(map(len, pieces))
        with np.errstate(divide="ignore"):
            self.log = np.append(np.log(weights), -np.inf)

    def _edges(self, words: list[bytes]) -> list[tuple[int, int, np.ndarray]]:
        """(start, end, piece id in each word) of every span that is a piece in some word, by end."""
        length = len(words[0])
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(-1, length).T.astype(np.uint64) + np.uint64(1)
        hashes, edges = np.zeros_like(letters), []
        for size in range(1, min(self.longest, length) + 1):
            hashes = hashes[: length - size + 1] * HASH_FACTOR + letters[size - 1 :]
            ids = self.table.find(hashes)
            edges += [(at, at + size, ids[at]) for at in np.flatnonzero((ids < self.size).any(axis=1)).tolist()]
        return sorted(edges, key=lambda e: e[1])

    @staticmethod
    def _add(total: np.ndarray, more: np.ndarray) -> None:
        np.logaddexp(total, more, out=total)

    def _reach(self, edges: list[tuple[int, int, np.ndarray]], length: int, count: int) -> np.ndarray:
        """Log probability of each word's first 0, 1, ... bytes."""
        reach = np.full((length + 1, count), -np.inf)
        reach[0] = 0
        for start, end, ids in edges:
            self._add(reach[end], reach[start] + self.log[ids])
        return reach

    def forward(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each of ``words`` (equally long)."""
        return self._reach(self._edges(words), len(words[0]), len(words))[-1]

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece over words that occur ``counts`` times."""
        edges = self._edges(words)
        reach = self._reach(edges, len(words[0]), len(words))
        rest = np.full_like(reach, -np.inf)
        rest[-1] = 0
        found = np.zeros(self.size + 1)
        for start, end, ids in sorted(edges, key=lambda e: -e[0]):
            onward = rest[end] + self.log[ids]
            self._add(rest[start], onward)
            found += np.bincount(ids, counts * np.exp(reach[start] + onward - reach[-1]), self.size + 1)
        return found[:-1]


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Places and texts of the marked words, in groups of one length and bounded size."""
    marked = [MARK + w for w in words]
    lengths = np.array([len(w) for w in marked])
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for at in range(0, len(group), WORDS_PER_STEP):
            places = group[at : at + WORDS_PER_STEP]
            yield places, [marked[i] for i in places]


def text_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or b"").lower().split()


def _block_words(docs: DataFrame) -> DataFrame:
    """(block, word, n): how often each word of a block occurs in its training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for block, words in found.items():
                for at in range(0, len(words), 50_000):
                    part = list(words.items())[at : at + 50_000] if len(words) > 50_000 else list(words.items())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([block] * len(part), pa.string()),
                            pa.array([w for w, _ in part], pa.binary()),
                            pa.array([n for _, n in part], pa.int64()),
                        ],
                        names=["block", "word", "n"],
                    )
            found.clear()

        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for block, train, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                words = found.setdefault(block, Counter())
                if train:
                    words.update(text_words(text.as_py()))
                else:
                    for word in text_words(text.as_py()):
                        words.setdefault(word, 0)
                if sum(map(len, found.values())) > MAX_COUNTED:
                    yield from flush()
        yield from flush()

    return docs.select("block", "train", "text").mapInArrow(count, "block string, word binary, n long")


def fit_pieces(words: DataFrame, pieces: dict[bytes, int], first: np.ndarray) -> np.ndarray:
    """Piece weights after one pass of expected counts over ``words`` (word, n)."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, first)
        found = np.zeros(len(pieces))
        for batch in batches:
            counts = batch.column(1).to_numpy()
            for places, group in _by_length(batch.column(0).to_pylist()):
                found += lattice.expected(group, counts[places])
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["piece", "uses"])

    rows = words.filter("n > 0").select("word", "n").mapInArrow(expect, "piece long, uses double")
    uses = PRIOR_WORDS * first
    for r in rows.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():  # at most one row per piece
        uses[r["piece"]] += r["uses"]
    return uses / uses.sum()


def score_texts(docs: DataFrame, model_file: str, block: Column | None = None) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text, train: whether to learn from it).

    ``block`` names the block of a row; rows that are read together should share one.
    Without it rows are dealt by a hash of their id.  Returns doc_id, train, n_tokens,
    n_known, train_tokens, base_score and score (both log10).
    """
    if block is None:
        blocks = max(1, docs.count() // BLOCK_ROWS)
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("string")
    docs = docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train"), block.alias("block"))
    local = materialise(_block_words(docs), "block-words")
    words = materialise(local.groupBy("word").agg(F.sum("n").alias("n")), "words")
    totals = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("types")).first()
    ends = docs.filter("train").count()
    n_tokens, n_types = (totals["tokens"] or 0) + ends, (totals["types"] or 0) + (ends > 0)

    pieces, first = load_pieces(model_file)
    weights = fit_pieces(words, pieces, first)
    # a share of all pieces is the end mark, as often as the training texts show it
    end_share = (ends + 1) / (n_tokens + 2)
    weights = weights * (1 - end_share)

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, weights)
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for places, group in _by_length(batch.column(0).to_pylist()):
                scores[places] = lattice.forward(group) / math.log(10)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores)], names=["word", "n", "score"]
            )

    scored = words.select("word", "n").mapInArrow(add_scores, "word binary, n long, score double")
    known = local.select("block", "word").join(scored, "word").select("block", "word", "n", "score")
    shift = math.log10(n_tokens + n_types + 1)
    end_known, end_base, end_score = int(ends > 0), math.log10(ends + 1) - shift, math.log10(end_share)

    def sum_up(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        at = {w: i for i, w in enumerate(found["word"])}
        counts, scores = found["n"].to_numpy(), found["score"].to_numpy()
        bases = np.log10(counts + 1) - shift
        rows = []
        for text in texts["text"]:
            places = np.array([at[w] for w in text_words(text)], dtype=np.int64)
            rows.append(
                (
                    len(places) + 1,
                    int((counts[places] > 0).sum()) + end_known,
                    float(bases[places].sum()) + end_base,
                    float(scores[places].sum()) + end_score,
                )
            )
        out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score"])
        out.insert(0, "doc_id", texts["doc_id"].to_numpy())
        out.insert(1, "train", texts["train"].to_numpy())
        out.insert(4, "train_tokens", n_tokens)
        return out

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "train", "block")
    return (
        texts.groupBy("block")
        .cogroup(known.groupBy("block"))
        .applyInPandas(
            sum_up,
            f"doc_id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
    )


def run_lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    block = F.concat_ws(":", "_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS).cast("string"))
    docs = docs.select("doc_id", "text", (~held_out).alias("train"), block.alias("block"))
    scores = score_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), F.col("block"))
    return scores.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
