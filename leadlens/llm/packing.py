"""Pack tokenised documents into training sequences of equal length and similar cost.

The cost of a sequence grows with its tokens and, through attention, with the
square of each piece's length.  Within a block of documents the pieces are taken
longest first, and each goes to the cheapest sequence that still has room for it.
Documents longer than a sequence first give off full sequences of their own; a
piece that fits nowhere whole is cut over the sequences with the most room, so
only the last sequence of a block has padding.

Spark spreads documents over blocks by a hash; a block has about the same number
of tokens at any size of the corpus, so each task packs a few megabytes.  Tokens
are computed once, where the text is read, and shuffled once.  Sequence ids are
(block, number within the block) in one integer and do not depend on how tasks
are scheduled.

Odd input: a null or empty text is one end token; repeated rows are packed as often
as they occur; an empty table gives an empty result; other columns are not used.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlens.llm.common import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Cost of a piece of n tokens: n + n * n / QUADRATIC_AT, so both terms are equal at that length.
QUADRATIC_AT = 4096.0
#: Tokens that a block holds on average: enough for a padding of about a thousandth.
BLOCK_TOKENS = 2_000_000
#: Only for choosing the number of blocks.
TOKENS_PER_BYTE = 0.4
ROWS_PER_BATCH = 500
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with a longer run of white space go to the slower tokenizer, which has no limit on it.
LONG_RUN = 50_000
LONG_SPACE = re.compile(rf"\s{{{LONG_RUN}}}")


class ByteBpe:
    """Ids of the byte-level vocabulary in ``folder``, as its ``tokenizers`` file gives them."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in f)}
        special = {"<|endoftext|>": 50256}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.folder, self.exact = folder, None

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_RUN and LONG_SPACE.search(text):
            self.exact = self.exact or Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all")

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a text in which the vocabulary's special strings are ordinary text."""
        if len(text) > LONG_RUN and LONG_SPACE.search(text):
            return [i for at in range(0, len(text), LONG_RUN) for i in self.fast.encode_ordinary(text[at : at + LONG_RUN])]
        return self.fast.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        return self.fast.decode(ids)


def tokenise(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """(doc_id, row_no, ids): the little-endian 32-bit token ids of each text and an end id.
    ``row_no`` tells apart rows with the same id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokenizer_dir)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                ids = [
                    np.array(bpe.encode(text.as_py() or "") + [END_ID], dtype="<u4").tobytes()
                    for text in part.column(2)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(ids, pa.binary())], names=["doc_id", "row_no", "ids"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row_no"), "text")
    return rows.mapInArrow(encode, f"doc_id {kind}, row_no long, ids binary")


def assign_pieces(lengths: np.ndarray, room: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) for documents of the given lengths."""
    pieces: list[tuple[int, int, int, int, int]] = []
    full = 0
    rest = []
    for doc, n in enumerate(lengths.tolist()):
        for k in range(n // room):
            pieces.append((doc, k * room, room, full, 0))
            full += 1
        if n % room:
            rest.append((n % room, doc, n - n % room))
    rest.sort(key=lambda r: (-r[0], r[1]))
    count = -(-sum(r[0] for r in rest) // room)
    used, cost = np.zeros(count, dtype=np.int64), np.zeros(count)

    def put(doc: int, start: int, n: int, at: int) -> None:
        pieces.append((doc, start, n, full + at, int(used[at])))
        used[at] += n
        cost[at] += n + n * n / QUADRATIC_AT

    for n, doc, start in rest:
        fits = np.flatnonzero(used + n <= room)
        if len(fits):
            put(doc, start, n, int(fits[cost[fits].argmin()]))
            continue
        while n:
            at = int(used.argmin())
            part = min(n, room - int(used[at]))
            put(doc, start, part, at)
            start, n = start + part, n - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_dir: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, round(text_bytes * TOKENS_PER_BYTE / block_tokens))
    tokens = tokenise(docs, tokenizer_dir).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "row_no"), F.lit(blocks))
    )

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "row_no"], kind="stable")
        ids, first = pdf["ids"].tolist(), int(pdf["block"].iloc[0]) << 32
        lengths = np.array([len(x) // 4 for x in ids])
        found = pd.DataFrame(assign_pieces(lengths), columns=["row", "start", "length", "sequence_id", "offset"])
        found["ids"] = [ids[p.row][4 * p.start : 4 * (p.start + p.length)] for p in found.itertuples()]
        found["doc_id"] = pdf["doc_id"].to_numpy()[found["row"]]
        found["doc_tokens"] = lengths[found["row"]]
        found["sequence_id"] += first
        return found[["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tokens.groupBy("block").applyInPandas(
        pack,
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document; the tokens of each piece are given by their checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packed_report(pack_documents(docs, os.environ["TOKENIZER_DIR"]))


def packed_report(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
