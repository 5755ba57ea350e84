"""Sketch groups, token alignment and hard negatives against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadlens.llm import hard_negatives, sketch_groups, token_alignment

TOKENIZERS = os.environ["TOKENIZER_DIR"]


# ---------------------------------------------------------------- sketch groups


def shingles(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def groups_by_all_pairs(rows, percent):
    """(set size, least id reachable) per id, from every pair of texts."""
    sets = {i: shingles(t) for i, t in rows}
    least = {i: i for i in sets}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


def edited(words, rng, edits):
    out = list(words)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at : at + rng.randint(0, 2)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 2)
    return " ".join(out)


@pytest.fixture(scope="module")
def copied_texts():
    """Made-up texts: one copied often with few and many changes, one cut at many places, pairs, a shared passage."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    texts = [" ".join(base)] * 5 + [edited(base, rng, rng.choice([1, 1, 2, 3, 5, 8])) for _ in range(90)]
    texts += [" ".join(base[:n]) for n in range(60, 120)]
    passage = [f"p{i}" for i in range(40)]
    texts += [" ".join(passage + [f"q{rng.randrange(10**6)}" for _ in range(rng.randint(1, 30))]) for _ in range(50)]
    texts += [None, "", " \n ", "One two", "one TWO", "one", " ".join(f"long{i}" for i in range(5000))]
    return list(enumerate(texts))


@pytest.mark.parametrize("crowded", [4, 32, 1000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, copied_texts, crowded):
    monkeypatch.setattr(sketch_groups, "CROWDED", crowded)
    docs = spark.createDataFrame(copied_texts, "doc_id long, text string").selectExpr("*", "1 as node", "2 as n", "3 as value")
    found = {r["doc_id"]: r for r in sketch_groups.overlap_groups(docs, 85).collect()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == groups_by_all_pairs(copied_texts, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_groups_of_odd_tables(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, sketch_groups.overlap_groups(docs).collect()), key=str)
    assert found == sorted([(None, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True), (None, 0, None, False), (3, 0, 3, True)], key=str)
    assert sketch_groups.overlap_groups(docs.limit(0)).count() == 0


def test_a_linked_pair_is_hardly_ever_left_out():
    rng, least = np.random.default_rng(1), sketch_groups.least_shared(85)
    shared = rng.hypergeometric(850, 150, sketch_groups.SKETCH, 200_000)
    assert 30 <= least <= 40 and shared.min() >= least


# ---------------------------------------------------------------- token alignment


def align_by_hand(text, a, b):
    """Groups and links of one text from the tokens' own bytes, or none if they don't spell it."""
    alphabet = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(c): c for c in alphabet} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(alphabet)))}
    tokens_a = a.encode(" " + text, add_special_tokens=False)
    tokens_b = b.encode(text)
    bytes_a = [bytes(shown[c] for c in t) for t in tokens_a.tokens]
    names = [b.id_to_piece(i) for i in tokens_b]
    bytes_b = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode() for n in names]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([len(t) for t in bytes_a]), np.cumsum([len(t) for t in bytes_b])
    cuts = sorted(set(ends_a) & set(ends_b))
    return [
        ([i for i, e in zip(tokens_a.ids, ends_a) if lo < e <= hi], [i for i, e in zip(tokens_b, ends_b) if lo < e <= hi])
        for lo, hi in zip([0, *cuts], cuts)
    ]


def test_alignment_equals_that_by_hand(spark):
    a = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    # Made-up texts with several scripts, control strings, odd white space and a repeated row.
    texts = [None, "", " ", "Plain words here", "Plain words here", "größer 東京 <|endoftext|> </s> <0x41>", "tab\tand\n\nlines  ", "a▁b", "x" * 300]
    texts += [" ".join(f"wörd{i % 17} unalike{i}" for i in range(400))]
    groups = [align_by_hand(t or "", a, b) for t in texts]
    counts = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    most = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    expected = []
    for i, g in enumerate(groups):
        links = [(x[-1], y[-1]) for x, y in g]
        spelt = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        expected.append((
            i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links), sum(counts[p] == most[p[1]] for p in links),
            sum(counts[p] for p in links), hashlib.sha256(spelt.encode()).hexdigest() if g else "",
        ))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as a", "2 as b", "3 as row_no")
    report = token_alignment.alignment_report(docs, TOKENIZERS)
    assert sorted(map(tuple, report.collect())) == expected and any(g == [] for g in groups[7:])
    assert token_alignment.alignment_report(docs.limit(0), TOKENIZERS).count() == 0


# ---------------------------------------------------------------- hard negatives


def mined_by_hand(rows):
    rows = {i: (label, np.floor(256 * np.array(v, dtype=float))) for i, v, label in rows}
    out = []
    for i in (i for i in rows if i % 5 == 0):
        scores = {j: int(rows[i][1] @ rows[j][1]) for j in rows if j != i}
        ranked = sorted(scores, key=lambda j: (-scores[j], j))
        for p in [j for j in ranked if rows[j][0] == rows[i][0]][:5]:
            fit = [j for j in ranked if rows[j][0] != rows[i][0] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            out += [(i, p, rank, j, scores[p], scores[j]) for rank, j in enumerate(fit, start=1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_hard_negatives_equal_those_by_hand(spark, block_rows):
    rng = np.random.default_rng(2)
    rows = [(i, (np.eye(6)[i % 3] * 0.5 + rng.normal(size=6) * 0.3).round(1).tolist(), i % 4) for i in range(150)]
    rows += [(200 + i, [0.5, 0.1, 0.0, 0.0, 0.0, 0.0], i % 2) for i in range(40)]  # equal vectors: many ties
    odd = [(None, [1.0] * 6, 1), (300, None, 1), (305, [1.0] * 6, None), (310, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], 1), (315, [None] * 6, 1), rows[10]]
    items = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as id", "2 as rank")
    found = hard_negatives.mine_hard_negatives(items, F.col("vec_id") % 5 == 0, block_rows=block_rows)
    rounded = [(i, np.array(v, dtype=np.float32).tolist(), label) for i, v, label in rows]
    assert sorted(map(tuple, found.collect())) == mined_by_hand(rounded)
    assert hard_negatives.mine_hard_negatives(items.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_search_stops_before_it_has_seen_every_row():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(4000, 3)) * 256)
    lists = hard_negatives.SortedLists(vectors)
    best, score = lists.search(vectors[0], np.arange(4000) != 0, [(-(1 << 62), 1 << 62)], 5)
    exact = np.argsort(-(vectors @ vectors[0]), kind="stable")
    assert best.tolist() == [i for i in exact if i][:5] and np.isinf(score).mean() > 0.5
