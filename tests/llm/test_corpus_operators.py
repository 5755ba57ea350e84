"""Corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from leadlens.llm import (
    char_tagger,
    chat_tree,
    compression_quality,
    decontamination,
    html_text,
    lattice_lm,
    packing,
    pii,
    quality_rules,
    simhash,
    warc,
)
from leadlens.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"w{i * 7919 % 1000}" for i in range(3000))
# Made-up texts: null, empty, blank, repeated lines and words, non-ASCII letters, one long text.
TEXTS = [
    None,
    "",
    " \n\t ",
    "One short text.",
    "one SHORT text.",
    "Ünder größe ÀB the river and over the hill we went to see the old mill again",
    "line a b c d\nline a b c d\nline a b c d\nother # line | here",
    "x",
    LONG,
    LONG + " end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).selectExpr("*", "'kept' as extra")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows_by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_counts(docs):
    found = rows_by_id(quality_rules.judge_quality(docs))
    for i, text in enumerate(TEXTS):
        w = words(text)
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        c = found[i]["quality_counts"]
        assert (c["n_words"], c["word_chars"], c["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert c["n_dup_lines"] == len(lines) - len(set(lines))
        assert found[i]["quality_kept"] <= (len(w) >= 10)
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_quality_thresholds_follow_the_group(spark):
    text = " ".join(f"word{i}" for i in range(40))
    # made up: one source writes tables, where bars are normal, the other prose
    rows = [(i, " | ".join(text.split()) if i % 2 else text + f" {i}", "en", f"s{i % 2}", 0) for i in range(500)]
    rows.append((900, " | ".join(text.split()), "en", "s0", 0))
    found = rows_by_id(quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)))
    assert found[1]["quality_kept"] and found[0]["quality_kept"] and not found[900]["quality_kept"]


def test_much_junk_does_not_raise_its_own_limit(spark):
    # made up: a third of one source is prose strewn with symbols, more or less densely
    prose = [" ".join(f"word{i * k % 997}" for k in range(1, 41)) for i in range(1, 301)]
    rows = [(i, t if i % 3 else t.replace(" ", " # " * (1 + i % 4)), "en", "s", 0) for i, t in enumerate(prose)]
    found = rows_by_id(quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)))
    assert [i for i, r in found.items() if r["quality_kept"] != (i % 3 > 0)] == []


def test_limits_move_smoothly_from_the_language_to_the_source(spark):
    # made up: sources of growing size whose texts all hold one symbol a word, in a language without any
    sizes = [10, 40, 80, 120, 199, 200, 400]
    counts = "named_struct('n_words', 40L, 'word_chars', 200L, 'n_symbols', {}, 'n_dup_lines', 0L, "
    counts += "'n_repeat_words', 0L, 'n_marks', 0L, 'n_capitals', 0L, 'n_lines', 1L) as quality_counts"
    rows = spark.range(5000).selectExpr("'en' as lang", "'prose' as source", counts.format("0L"))
    for n in sizes:
        rows = rows.union(spark.range(n).selectExpr("'en' as lang", f"'{n}' as source", counts.format("40L")))
    found = rows_by_id(quality_rules.group_thresholds(rows), "t_source")
    limits = [found[str(n)]["max_symbols_per_word"] for n in sizes]
    assert limits == sorted(limits) and limits[0] < 0.2 and 0.2 < limits[1] < limits[2] < 1 < limits[4]
    assert limits[5] - limits[4] < 0.01


def print_of(text):
    w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_near_duplicate_groups(docs):
    found = rows_by_id(simhash.near_duplicate_groups(docs))
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: print_of(t) for i, t in enumerate(TEXTS)}
    assert [found[i]["component_id"] for i in (0, 1, 2, 3, 4)] == [0, 0, 0, 3, 3]
    assert found[8]["component_id"] == found[9]["component_id"] == 8
    kept = simhash.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 5, 6, 7, 8]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    # made up: ids that are missing or shared by different texts, and copies under such ids
    texts = [" ".join(f"{w}{i}" for i in range(30)) for w in ("mill", "river", "green", "hill")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[0])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4 and {(r["text"], r["doc_id"]) for r in kept} == set(zip(texts, (8, None, 7, 7)))


@pytest.mark.parametrize("crowded", [1, 64])
@pytest.mark.parametrize("distance", [1, 2])
def test_search_finds_every_link(spark, monkeypatch, crowded, distance):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(5)
    prints = {int(x) for x in rng.integers(-(1 << 62), 1 << 62, 30)}
    for x in list(prints)[:10]:  # chains of neighbours
        for _ in range(6):
            for bit in rng.integers(0, 63, 2):
                x ^= 1 << int(bit)
            prints.add(x)
    prints = sorted(prints)
    nodes = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    got = rows_by_id(connected_components(simhash.near_links(nodes, distance)), "node")
    root = list(range(len(prints)))
    for _ in prints:
        for i, x in enumerate(prints):
            root[i] = min(root[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= distance)
    assert {i: got[i]["component"] if i in got else i for i in range(len(prints))} == dict(enumerate(root))


def test_decontamination(spark, docs):
    passage = TEXTS[5].split()
    benchmark = spark.createDataFrame(
        [(1, " ".join(passage[2:14])), (2, None), (3, "..."), (4, "SHORT text"), (5, "not there at all"), (4, "SHORT text")],
        "item_id long, text string",
    )
    found = rows_by_id(decontamination.find_contamination(docs, benchmark))
    hits = {i: (r["n_hit"], sorted({h["item_id"] for h in r["hits"]})) for i, r in found.items() if r["n_hit"]}
    assert hits == {3: (2, [4]), 4: (2, [4]), 5: (12, [1])}
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == len(TEXTS) - 3
    assert decontamination.find_contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0


def test_near_matches_are_reported_but_not_hits(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    text = item.replace("epsilon", "epsilon inserted")
    docs = spark.createDataFrame([(1, text), (2, item)], "doc_id long, text string")
    found = rows_by_id(decontamination.find_contamination(docs, spark.createDataFrame([(9, item)], "item_id long, text string")))
    assert (found[1]["n_hit"], found[2]["n_hit"], found[2]["near_items"]) == (0, 10, [])


def test_packing_is_gapless(docs):
    pieces = packing.pack_documents(docs, TOKENIZERS).toPandas()
    bpe = packing.ByteBpe(TOKENIZERS)
    for i, text in enumerate(TEXTS):
        mine = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == bpe.encode(text or "") + [packing.END_ID]
        assert mine.start.tolist() == [0, *np.cumsum(mine.length)[:-1]]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 2048
    assert packing.pack_documents(docs.limit(0), TOKENIZERS).count() == 0


def test_pieces_balance_cost():
    lengths = np.random.default_rng(0).integers(1, 5000, 400)
    pieces = packing.assign_pieces(lengths)
    used = Counter()
    for _, _, n, sequence, _ in pieces:
        used[sequence] += n
    assert sum(used.values()) == lengths.sum() and len(used) == -(-lengths.sum() // 2048)


def test_personal_data_patterns():
    # made-up addresses and numbers
    text = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111 1111 1111 and +1 (555) 123-4567, 4111111111111112"
    good, bad = pii.pattern_spans(text)
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in good] == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567"),
    ] and bad


def test_personal_data_in_documents(spark, docs):
    made_up = [(100 + i, f"write to user{i}@mail{i}.example.com or call +1 (555) 010-{1000 + i} now") for i in range(40)]
    mixed = docs.select("doc_id", "text").union(spark.createDataFrame(made_up, "doc_id long, text string"))
    model = pii.fit_pii_model(mixed, steps=40)
    found = rows_by_id(pii.find_personal_data(mixed, model))
    assert found[100]["base"] == "email:9:32,phone:41:58" and found[0]["base"] == ""
    clean = rows_by_id(pii.redact(mixed, model))
    assert clean[100]["text"] == "write to [EMAIL] or call [PHONE] now" and clean[0]["text"] is None
    assert pii.redact(docs, model).columns == docs.columns
    assert pii.find_personal_data(docs.limit(0), model).count() == 0


def test_tagger_gradients_and_windows():
    model, rng = char_tagger.CharTagger(3), np.random.default_rng(1)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    codes, gold = rng.integers(0, 129, (4, 7)).astype(np.uint8), rng.integers(0, 3, (4, 7))
    _, grads = model._gradients(codes, gold)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (1e-3, -2e-3):
            model.weights[name][at] += step
            losses.append(model._gradients(codes, gold)[0])
        model.weights[name][at] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(grad[at], rel=1e-2)
    text = char_tagger.encode("é" * 5000 + "ab")
    rows, starts = pii._windows(text)
    assert (pii._join_windows(rows, starts, len(text)) == text).all()


def test_lattice_scores(docs):
    rows = docs.selectExpr("doc_id", "text", "doc_id % 2 = 0 as train")
    found = rows_by_id(lattice_lm.score_texts(rows, os.path.join(TOKENIZERS, "piece_bpe_32k.model")))
    tokens = {i: (t or "").encode().lower().split() + ["end"] for i, t in enumerate(TEXTS)}
    seen = Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    total, kinds = sum(seen.values()), len(seen)
    for i, ws in tokens.items():
        base = sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in ws)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["n_known"] == sum(seen[w] > 0 for w in ws)
        assert found[i]["score"] < 0
    assert lattice_lm.score_texts(rows.limit(0), os.path.join(TOKENIZERS, "piece_bpe_32k.model")).count() == 0


def test_lattice_sums_over_all_cuts():
    pieces = {b" ": 0, b"a": 1, b"b": 2, b" a": 3, b"ab": 4}
    weights = np.array([0.1, 0.2, 0.3, 0.15, 0.25])
    lattice = lattice_lm.Lattice(pieces, weights)
    expected = 0.1 * 0.2 * 0.3 + 0.15 * 0.3 + 0.1 * 0.25
    assert math.exp(lattice.forward([b" ab"])[0]) == pytest.approx(expected)
    uses = lattice.expected([b" ab"], np.array([2.0]))
    assert uses[3] == pytest.approx(2 * 0.15 * 0.3 / expected) and uses[4] == pytest.approx(2 * 0.1 * 0.25 / expected)


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b", b"same"), (2, None, b"same"), (3, "http://c", None), (4, "http://d", b"\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "record_id long, url string, payload binary")
    found = rows_by_id(warc.round_trip(pages, str(tmp_path)), "record_id")
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in found.items()} == {
        "1": ("revisit", "2", 4), "2": ("response", None, 4), "3": ("response", None, 0), "4": ("response", None, 14)
    }
    assert found["4"]["payload"] == rows[3][2] and found["1"]["url"] == "http://a/%20b"
    assert warc.round_trip(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_page_text():
    page = (
        "<html><head><title>t</title></head><body><nav><a>menu</a></nav><article><h1>Head &amp; more</h1><p>One\n <b>two"
        "<p>three<script>'<p>no</p>'</script></p><div class='share-buttons'>share</div></article><footer>f</footer>"
    )
    assert [b[0] for b in html_text.page_blocks(page)] == ["Head & more", "One two", "three"]
    assert html_text.page_blocks("") == [] and html_text.page_blocks("plain <b")[0][0] == "plain"


def test_site_template_goes_and_copies_stay(spark):
    # made-up pages without a marked article: a box that every page repeats, and one text of its own
    rows = [(i, f"http://h/{i}", f"<div><div>Our site since 1999</div><p>text {i}</p></div>") for i in range(9)]
    rows += [(10 + i, "http://copies/x", "<div><p>the same page</p></div>") for i in range(9)] + [(99, None, None)]
    found = rows_by_id(html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert found[3]["text"] == "text 3" and found[12]["text"] == "the same page" and found[99]["text"] == ""


def test_site_template_goes_from_marked_articles(spark):
    # made-up pages that wrap everything in <main>: a notice on every page, a quote on three, a text of its own
    quote = "<p>a quote</p>"
    rows = [(i, f"http://h/{i}", f"<main><p>Our site since 1999</p>{quote * (i < 3)}<p>text {i}</p></main>") for i in range(9)]
    found = rows_by_id(html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert found[1]["text"] == "a quote\ntext 1" and found[7]["text"] == "text 7"


def test_conversations_round_trip(spark):
    # made-up turns full of control strings
    odd = "\\</turn> <turn>x\n\\\\"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 0, "user", odd), (3, 0, "user", odd), (3, 1, "assistant", "b")]
    turns += [(4, 0, None, None), (None, 0, "assistant", "no id")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = rows_by_id(chat_tree.format_and_read_back(frame, TOKENIZERS), "conv_id")
    for conv in (1, 2, 3, 4, None):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        said = "".join(t for r, t in mine if r == "assistant")
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert found[conv]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    tree = chat_tree.build_tree(chat_tree.with_paths(frame), TOKENIZERS)
    assert tree.count() == 5  # the shared opening is stored once
    assert chat_tree.format_and_read_back(frame.limit(0), TOKENIZERS).count() == 0


def test_fitting_reads_texts_to_their_end(spark):
    # made up: texts of both labels begin alike and differ only after 30,000 characters; one address stands there too
    rng = np.random.default_rng(0)
    prose = lambda: " ".join(rng.choice(["river", "mill", "over", "the", "and", "green", "walked", "slowly"], 6000))
    junk = lambda: "".join(rng.choice(list("#*$%&|<>"), 20_000))
    rows = [(i, prose() + (prose() if i % 2 else junk()), i % 2) for i in range(24)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = compression_quality.fit_compression_model(frame.select("doc_id", "text"), frame.filter("doc_id < 16"))
    found = rows_by_id(compression_quality.score_quality(frame, model))
    assert all((found[i]["quality_score"] > 0.5) == bool(i % 2) for i in range(16, 24))
    late = frame.selectExpr("doc_id", "concat(text, ' user', doc_id, '@mail.example.com') as text")
    assert pii.fit_pii_model(late, steps=1).weights["bias"][0] < 1e6  # it had spans to learn from


def test_compression_quality(spark):
    rng = np.random.default_rng(0)
    prose = lambda: " ".join(rng.choice(["river", "mill", "over", "the", "and", "green", "walked", "slowly"], 80))
    rows = [(i, prose() if i % 2 else prose().replace(" ", "### "), i % 2) for i in range(200)]
    rows += [(500, None, None), (501, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = compression_quality.fit_compression_model(frame.select("doc_id", "text"), frame.filter("doc_id < 150"))
    found = rows_by_id(compression_quality.score_quality(frame, model))
    held = [(found[i]["quality_score"] > 0.5) == bool(i % 2) for i in range(150, 200)]
    assert np.mean(held) > 0.95 and found[500]["quality_score"] == found[501]["quality_score"]
    with pytest.raises(ValueError):
        compression_quality.fit_compression_model(frame.select("doc_id", "text"), frame.limit(0))
