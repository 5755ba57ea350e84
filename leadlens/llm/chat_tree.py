"""Format conversations for training as prefix trees, so that shared openings are stored once.

Each turn is written as ``<turn>role``, a line break, the text and ``</turn>`` with a
line break.  Control strings inside texts get a backslash (and backslashes are
doubled), so formatting can be undone.

Conversations that begin with the same turns share those tokens.  Different
conversations are sorted by the path of their turns; neighbours in that order then
share the longest openings, and walking along it visits the tree depth first.
A turn is written where it first comes up.  Every turn carries

- ``position``, the place of its first token within the conversation (siblings
  start at the same position), and
- ``context``, the spans of the token stream that its tokens may attend to: its
  ancestors, with spans that touch merged into one.

The stream is cut into shards that can be used on their own, so a turn is stored once
per shard.  Equal conversations are one path, however many there are, and a
common first turn is spread over shards by what follows it.

Odd input: a null role or text is empty; turns that share a number are ordered by role
and text; turns without a conversation id form one conversation; an empty table
gives an empty result; other columns are not used.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import materialise
from leadlens.llm.packing import ByteBpe

TURN, END = "<turn>", "</turn>"
CONTROL = re.compile(r"\\|</?turn>")
ESCAPED = re.compile(r"\\(\\|n|</?turn>)")
FORMATTED = re.compile(r"<turn>((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\(?:\\|</?turn>)|<(?!/?turn>))*+)</turn>\n")
#: Characters that a shard holds on average.
SHARD_CHARS = 4_000_000
TREE_SCHEMA = (
    "shard long, first long, position long, tokens binary, loss_first long, loss_tokens long, "
    "context array<struct<first: bigint, end: bigint>>, paths array<binary>"
)
READ_SCHEMA = "path binary, formatted string, loss array<struct<first: bigint, end: bigint>>"


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text of a turn, the text, and what stands after it."""
    return TURN + escape(role).replace("\n", "\\n") + "\n", escape(text), END + "\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        match = FORMATTED.match(formatted, at)
        if not match:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(match[1]), unescape(match[2])))
        at = match.end()
    return turns


def with_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, steps, path): each conversation with a chained digest per turn, which names
    the turn together with all before it; ``path`` is the last of them."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps, last = [], []
            for conversation in batch.column(1).to_pylist():
                digest, path = b"", []
                for turn in conversation:
                    digest = hashlib.blake2b(digest + "".join(format_turn(turn["role"], turn["text"])).encode(), digest_size=16).digest()
                    path.append(digest)
                steps.append(b"".join(path))
                last.append(digest)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(steps, pa.binary()), pa.array(last, pa.binary())],
                names=["conv_id", "turns", "steps", "path"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    clean = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(clean)).alias("turns"))
    plain = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return gathered.select("conv_id", plain.alias("turns")).mapInArrow(
        chain, f"conv_id {kind}, turns array<struct<role: string, text: string>>, steps binary, path binary"
    )


def _join_spans(spans: list[tuple[int, int]], first: int, end: int) -> list[tuple[int, int]]:
    return spans[:-1] + [(spans[-1][0], end)] if spans and spans[-1][1] == first else spans + [(first, end)]


def build_tree(conversations: DataFrame, tokenizer_dir: str, trained_role: str = "assistant") -> DataFrame:
    """The turns of all conversations as shards of one token stream (see ``TREE_SCHEMA``).

    ``first`` is a turn's place in its shard and ``tokens`` its ids (little-endian, 32 bits);
    the loss covers ``loss_tokens`` of them from ``loss_first``, the text of a turn by
    ``trained_role``.  ``paths`` names the conversations that end with the turn.
    """
    owners = conversations.groupBy(F.col("path").alias("owned")).agg(F.min("conv_id").alias("owner"))
    own = F.col("conv_id").eqNullSafe(F.col("owner")) & (F.col("path") == F.col("owned"))
    distinct = conversations.join(owners, own, "left_semi").select("steps", "turns")
    chars = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + F.length(t["text"]))
    total = distinct.agg(F.sum(chars)).first()[0] or 0
    shards = max(1, round(total / SHARD_CHARS))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokenizer_dir)
        end, stack, rows = 0, [], []  # stack: digest, end position and spans up to here
        for batch in batches:
            for number, steps, turns in zip(*(column.to_pylist() for column in batch.columns)):
                path = [steps[i : i + 16] for i in range(0, len(steps), 16)]
                shared = 0
                while shared < min(len(path), len(stack)) and stack[shared][0] == path[shared]:
                    shared += 1
                del stack[shared:]
                for digest, turn in zip(path[shared:], turns[shared:]):
                    parts = [bpe.encode_plain(part) for part in format_turn(turn["role"], turn["text"])]
                    ids = np.array(parts[0] + parts[1] + parts[2], dtype="<u4")
                    position, context = (stack[-1][1], stack[-1][2]) if stack else (0, [])
                    row = {
                        "shard": number,
                        "first": end,
                        "position": position,
                        "tokens": ids.tobytes(),
                        "loss_first": len(parts[0]),
                        "loss_tokens": len(parts[1]) if turn["role"] == trained_role else 0,
                        "context": [{"first": a, "end": b} for a, b in context],
                        "paths": [],
                    }
                    rows.append(row)
                    stack.append((digest, position + len(ids), _join_spans(context, end, end + len(ids))))
                    end += len(ids)
                # in sorted order a conversation comes before those that continue it, so its last turn is new
                rows[-1]["paths"].append(path[-1])
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW_TREE)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_TREE)

    dealt = distinct.repartitionByRange(shards, "steps").sortWithinPartitions("steps")
    return dealt.select(F.spark_partition_id().cast("long").alias("shard"), "steps", "turns").mapInArrow(
        walk, TREE_SCHEMA
    )


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
ARROW_TREE = pa.schema(
    [(n, pa.int64()) for n in ("shard", "first", "position")]
    + [("tokens", pa.binary()), ("loss_first", pa.int64()), ("loss_tokens", pa.int64())]
    + [("context", _SPANS), ("paths", pa.list_(pa.binary()))]
)


def read_tree(tree: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Each conversation of ``tree`` put together again from the spans its last turn attends to:
    (path, formatted, loss), the loss as spans of characters."""

    def read(pdf: pd.DataFrame) -> pd.DataFrame:
        bpe = ByteBpe(tokenizer_dir)
        pdf = pdf.sort_values("first")
        firsts = pdf["first"].to_numpy()
        cut = lambda ids, a, b: bpe.decode(np.frombuffer(ids, dtype="<u4")[a:b].tolist())
        parts = [
            (cut(ids, 0, a), cut(ids, a, a + n), cut(ids, a + n, None))
            for ids, a, n in zip(pdf["tokens"], pdf["loss_first"], pdf["loss_tokens"])
        ]
        found = []
        for i, (paths, context) in enumerate(zip(pdf["paths"], pdf["context"])):
            if not len(paths):
                continue
            chain = [k for s in context for k in range(*np.searchsorted(firsts, [s["first"], s["end"]]))] + [i]
            text, loss, at = [], [], 0
            for before, trained, after in (parts[k] for k in chain):
                if trained:
                    loss.append({"first": at + len(before), "end": at + len(before) + len(trained)})
                text += [before, trained, after]
                at += len(before) + len(trained) + len(after)
            found += [(path, "".join(text), loss) for path in paths]
        return pd.DataFrame(found, columns=["path", "formatted", "loss"])

    return tree.groupBy("shard").applyInPandas(read, READ_SCHEMA)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """``formatted`` (path, formatted, loss) as counts and SHA-256 digests of its turns and of the text under the loss."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, text, loss in zip(pdf["path"], pdf["formatted"], pdf["loss"]):
                turns = parse_turns(text)
                trained = "".join(unescape(text[s["first"] : s["end"]]) for s in loss)
                both = ["".join(f"{role}\n{said}\n" for role, said in turns), trained]
                rows.append((path, len(turns), *(hashlib.sha256(x.encode()).hexdigest() for x in both), len(trained), len(text)))
            yield pd.DataFrame(
                rows, columns=["path", "n_turns", "turns_sha256", "loss_sha256", "loss_chars", "formatted_chars"]
            )

    return formatted.mapInPandas(
        digest,
        "path binary, n_turns long, turns_sha256 string, loss_sha256 string, loss_chars long, formatted_chars long",
    )


def format_and_read_back(turns: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Format all conversations of ``turns`` (conv_id, turn, role, text), read them back and
    describe each: conv_id and the columns of ``conversation_digests``."""
    conversations = materialise(with_paths(turns), "conversations")
    tree = materialise(build_tree(conversations, tokenizer_dir), "chat-tree")
    read = conversation_digests(read_tree(tree, tokenizer_dir))
    return (
        conversations.select("conv_id", "path")
        .join(read, "path", "left")
        .select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    )
