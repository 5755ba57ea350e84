"""Find personal data in texts: exact patterns, and a character model for forms they miss.

Patterns find e-mail addresses, IPv4 addresses, payment cards (with their check
digit) and international phone numbers.  A bidirectional LSTM with a CRF
(``char_tagger``) is trained on labelled spans, among them spellings that the
patterns do not cover, such as a phone number without its plus sign.  It reads each
text in overlapping windows; where two windows disagree on a character, the one in
which it stands further from the edge decides.  A span of the model is added unless
it touches a span of the patterns or a number that failed a pattern's check.

The trained weights are a few thousand numbers that travel with the function, so
texts are read once and nothing is shuffled.

Odd input: a null or empty text has no spans; equal texts get equal spans; texts may
be of any length; an empty table gives an empty result; other columns are kept by
``redact`` and ignored by ``find_personal_data``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.char_tagger import PAD, CharTagger, encode
from leadlens.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
WINDOW = 320
OVERLAP = 48
WINDOWS_AT_ONCE = 1024
MIN_MODEL_CHARS = 8
TRAIN_WINDOW = 96
TRAIN_STEPS = 300

Span = tuple[int, int, int]  # start, number of the kind, end

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the exact patterns, and those that look alike but fail a check."""
    good: list[Span] = []
    bad: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        done = match.end() if match else at + 1
        if match:
            good.append((start, 0, done))
        at = text.find("@", done)
    if DIGIT.search(text):
        for m in IP.finditer(text):
            (good if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")) else bad).append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            (good if 14 <= len(digits) <= 19 and _luhn(digits) else bad).append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            (good if 10 <= len(DIGIT.findall(m[0])) <= 15 else bad).append((m.start(), 3, m.end()))
    return sorted(good), [s for s in bad if s[2] - s[0] >= MIN_MODEL_CHARS]


def _windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over all of ``codes`` and where each starts."""
    starts = np.arange(0, max(1, len(codes) - OVERLAP), WINDOW - OVERLAP)
    padded = np.full(int(starts[-1]) + WINDOW, PAD, np.uint8)
    padded[: len(codes)] = codes
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts], starts


def _join_windows(labels: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One label per character: each window keeps what is nearer to its middle than to its neighbour's."""
    joined = np.zeros(int(starts[-1]) + WINDOW, np.uint8)
    half = OVERLAP // 2
    for row, start in zip(labels, starts):
        skip = half if start else 0
        joined[start + skip : start + WINDOW] = row[skip:]
    return joined[:length]


def _label_spans(labels: np.ndarray) -> list[Span]:
    edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
    return [(int(a), int(labels[a]) - 1, int(b)) for a, b in zip(edges[:-1], edges[1:]) if labels[a]]


def model_spans(texts: list[str], model: CharTagger) -> Iterator[list[Span]]:
    """Spans that the model sees in each text."""
    codes = [encode(t) for t in texts]
    cut = [_windows(c) for c in codes]
    rows = np.concatenate([w for w, _ in cut]) if cut else np.zeros((0, WINDOW), np.uint8)
    labels = [model.decode(rows[at : at + WINDOWS_AT_ONCE]) for at in range(0, len(rows), WINDOWS_AT_ONCE)]
    flagged = np.concatenate([x.any(axis=1) for x in labels]) if labels else np.zeros(0, bool)
    every, at = np.concatenate(labels) if labels else rows, 0
    for c, (_, starts) in zip(codes, cut):
        mine = slice(at, at + len(starts))
        yield _label_spans(_join_windows(every[mine], starts, len(c))) if flagged[mine].any() else []
        at += len(starts)


def all_spans(texts: list[str], model: CharTagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """(pattern spans, spans that the model adds) of each text."""
    for text, seen in zip(texts, model_spans(texts, model)):
        good, bad = pattern_spans(text)
        taken = good + bad
        added = []
        for start, kind, end in seen:
            part = text[start:end]
            start, end = start + len(part) - len(part.lstrip()), end - len(part) + len(part.rstrip())
            if end - start >= MIN_MODEL_CHARS and not any(a < end and start < b for a, _, b in taken):
                added.append((start, kind, end))
        yield good, added


def other_spellings(value: str, kind: int, turn: int) -> str:
    """A spelling of a found value that the patterns miss."""
    if kind == 0:
        return value.replace("@", ("(at)", "[at]", " (at) ")[turn % 3])
    if kind == 3:
        return value.lstrip("+")
    return value


def fit_pii_model(docs: DataFrame, max_rows: int = 6000, steps: int = TRAIN_STEPS) -> CharTagger:
    """Train on at most ``max_rows`` texts of ``docs`` (chosen by a hash of their id), labelled with
    the spans of the patterns; half of the spans are respelled."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # at most max_rows ids, so they can go to every task that reads texts
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text")
    rng = np.random.default_rng(0)
    with_span, without = [], []
    for row in sorted(rows.limit(max_rows).collect(), key=lambda r: (str(r["doc_id"]), r["text"] or "")):
        text = row["text"] or ""
        good, bad = pattern_spans(text)
        for n, (start, kind, end) in enumerate(good):
            value = text[start:end] if rng.random() < 0.5 else other_spellings(text[start:end], kind, n)
            before = int(rng.integers(0, max(1, TRAIN_WINDOW - len(value))))
            first = max(0, start - before)
            part = text[first:start] + value + text[end : end + TRAIN_WINDOW]
            with_span.append((part[:TRAIN_WINDOW], start - first, start - first + len(value), kind + 1))
        for start, _, _ in bad:
            without.append((text[max(0, start - 40) :][:TRAIN_WINDOW], 0, 0, 0))
        if text and not good:
            first = int(rng.integers(0, len(text)))
            without.append((text[first : first + TRAIN_WINDOW], 0, 0, 0))
    model = CharTagger(len(KINDS) + 1)
    if not with_span:  # nothing to learn from: find nothing
        model.weights["bias"][0] = 1e6
        return model
    without = [without[i] for i in rng.permutation(len(without))[: 2 * len(with_span)]]
    codes = np.full((len(with_span) + len(without), TRAIN_WINDOW), PAD, np.uint8)
    gold = np.zeros(codes.shape, np.int64)
    for i, (text, start, end, label) in enumerate(with_span + without):
        codes[i, : len(text)] = encode(text)
        gold[i, start:end] = label
    model.fit(codes, gold, steps)
    return model


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Batches in parts of bounded size with their texts."""
    for batch in batches:
        start = chars = 0
        for i, text in enumerate(batch.column(column)):
            chars += len(text.as_py() or "")
            if chars > 400_000 or i == batch.num_rows - 1:
                part = batch.slice(start, i + 1 - start)
                yield part, [t or "" for t in part.column(column).to_pylist()]
                start, chars = i + 1, 0


def find_personal_data(docs: DataFrame, model: CharTagger) -> DataFrame:
    """(doc_id, base, spans) of every row: the spans of the patterns, and all spans, each as
    ``kind:start:end`` in code points, in order and joined by commas."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _texts(batches, 1):
            found = list(all_spans(texts, model))
            columns = [pa.array([_written(g) for g, _ in found]), pa.array([_written(g + a) for g, a in found])]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "base", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, base string, spans string")


def redact(docs: DataFrame, model: CharTagger) -> DataFrame:
    """``docs`` with each found span of ``text`` replaced by its kind, as in ``[EMAIL]``."""
    place = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _texts(batches, place):
            clean = []
            for was, text, (good, added) in zip(part.column(place), texts, all_spans(texts, model)):
                at, pieces = 0, []
                for start, kind, end in sorted(good + added):
                    if end > at:
                        pieces += [text[at : max(at, start)], f"[{KINDS[kind].upper()}]" if start >= at else ""]
                        at = end
                clean.append("".join([*pieces, text[at:]]) if was.is_valid else None)
            columns = [*part.columns]
            columns[place] = pa.array(clean, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return docs.mapInArrow(replace, docs.schema)


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_pii_model(docs))
    return found.select(
        "doc_id",
        *[F.regexp_count("base", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2("base", 256).alias("base_sha256"),
        "spans",
    )
