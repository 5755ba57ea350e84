"""Find benchmark passages in training documents with a positional inverted index.

Every run of ``WINDOW`` words of a benchmark item is a window (an item of fewer
words is one window).  A document word that lies in an occurrence of a window is
hit, and a document with a hit is contaminated.

The index holds postings (term, document, positions), but only of the terms that
decide: for each window the ``ANCHORS`` rarest of its words in the corpus.  A
posting at position p of a word that stands at q in an item says that the item
would start at p - q; where all anchors of a window agree on a start, the lists
intersect, and the document is compared with the item word by word from there.
Starts that agree only up to ``SLACK`` words, as after an inserted or dropped
word, are proximity matches; they are reported but do not count as hits.

Everything is DataFrame functions.  Corpus terms are counted and filtered where
they are read, and only the few postings of anchors are shuffled.  Terms of the
benchmark are joined, not collected; Spark broadcasts them while they are small.

Odd input: a null or wordless text has no hits, a wordless item no windows; items
that share an id count once; repeated documents get equal rows; empty tables give
no hits or an empty result.  Documents may have further columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import let, lower_ascii, materialise, read_table

NOT_A_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
WINDOW = 10
ANCHORS = 2
SLACK = 4


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_A_WORD), lambda w: w != "")


def _items(benchmark: DataFrame) -> DataFrame:
    """(item, item_id, words, width): each distinct item that has words."""
    words = words_of(F.col("text"))
    return (
        benchmark.select("item_id", words.alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
        .withColumn("width", F.least(F.lit(WINDOW), F.size("words")))
    )


def _rarest(items: DataFrame, counts: DataFrame) -> DataFrame:
    """``items`` with ``anchors``: for each window, the places in the item of its rarest terms."""
    placed = items.select("item", F.posexplode("words").alias("place", "term")).join(counts, "term", "left")
    ranked = placed.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n")))).alias("ranks")
    )
    start = F.sequence(F.lit(0), F.size("words") - F.col("width"))
    rarest = lambda s: F.transform(
        F.slice(
            F.sort_array(F.transform(F.slice("ranks", s + 1, F.col("width")), lambda r: F.struct(r["n"], r["place"]))),
            1,
            ANCHORS,
        ),
        lambda r: r["place"],
    )
    return items.join(ranked, "item").withColumn(
        "anchors", F.array_distinct(F.transform(start, lambda s: F.sort_array(rarest(s))))
    )


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` (term) occurs in all documents."""
    tokens = docs.select(F.explode(words_of(F.col("text"))).alias("term"))
    return tokens.join(terms, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position) of ``terms`` in all documents."""
    tokens = docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "term"))
    return tokens.join(terms, "term")


def aligned_starts(postings: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item, starts): where an item may start in a document, because all anchors
    of one of its windows stand there at nearly the same offset."""
    places = items.select(
        "item", F.explode(F.array_distinct(F.flatten("anchors"))).alias("place"), "words"
    ).select("item", "place", F.get("words", F.col("place")).alias("term"))
    start = F.col("position") - F.col("place")
    band = F.floor(start / SLACK)
    met = (
        postings.join(places, "term")
        .select("doc_id", "item", "place", start.alias("start"), F.explode(F.array(band, band + 1)).alias("band"))
        .groupBy("doc_id", "item", "band")
        .agg(F.collect_set("place").alias("places"), F.collect_set("start").alias("starts"))
    )
    complete = F.exists("anchors", lambda window: F.forall(window, lambda p: F.array_contains("places", p)))
    return (
        met.join(items.select("item", "anchors"), "item")
        .filter(complete)
        .select("doc_id", "item", F.explode("starts").alias("start"))
        .groupBy("doc_id", "item")
        .agg(F.collect_set("start").alias("starts"))
    )


def _covered(spans: Column) -> Column:
    """Words in the union of ``spans`` (struct of first word and end)."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(acc: Column, s: Column) -> Column:
        fresh = F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], acc["end"]))
        return F.struct((acc["n"] + fresh).alias("n"), F.greatest(acc["end"], s["end"]).alias("end"))

    return F.aggregate(F.sort_array(spans), state, add, lambda acc: acc["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hits`` (exact matches: item_id and the spans of hit
    words) and ``near_items`` (items matched only by proximity)."""
    items = materialise(_items(benchmark), "benchmark-items")
    terms = materialise(items.select(F.explode("words").alias("term")).distinct(), "benchmark-terms")
    items = materialise(_rarest(items, materialise(term_counts(docs, terms), "term-counts")), "benchmark-anchors")
    anchors = materialise(
        items.select(F.explode(F.flatten("anchors")).alias("place"), "words")
        .select(F.get("words", F.col("place")).alias("term"))
        .distinct(),
        "anchor-terms",
    )
    postings = materialise(positional_index(docs, anchors), "postings")
    suspects = (
        aligned_starts(postings, items)
        .join(items.select("item", "item_id", F.col("words").alias("item_words"), "width"), "item")
        .groupBy(F.col("doc_id").alias("suspect_id"))
        .agg(F.collect_list(F.struct("item_id", "item_words", "width", "starts")).alias("suspects"))
    )

    def spans(words: Column, s: Column) -> Column:
        """Occurrences of the windows of item ``s`` at any of its starts."""
        last = F.size(s["item_words"]) - s["width"]
        same = lambda start: F.filter(
            F.sequence(F.lit(0), last),
            lambda k: (start + k >= 0)
            & (
                F.slice(words, F.greatest(start + k, F.lit(0)) + 1, s["width"])
                == F.slice(s["item_words"], k + 1, s["width"])
            ),
        )
        at = lambda start: F.transform(
            same(start),
            lambda k: F.struct(
                (start + k).cast("long").alias("first"), (start + k + s["width"]).cast("long").alias("end")
            ),
        )
        return F.flatten(F.transform(s["starts"], at))

    def judged(words: Column) -> Column:
        found = F.transform(
            F.coalesce("suspects", F.array()),
            lambda s: F.struct(s["item_id"].alias("item_id"), spans(words, s).alias("spans")),
        )
        return F.struct(F.size(words).cast("long").alias("n_words"), found.alias("found"))

    exact = F.filter("_found.found", lambda f: F.size(f["spans"]) > 0)
    near = F.filter("_found.found", lambda f: F.size(f["spans"]) == 0)
    return (
        docs.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left")
        .withColumn("_found", let(words_of(F.col("text")), judged))
        .withColumn("n_words", F.col("_found.n_words"))
        .withColumn("hits", exact)
        .withColumn("near_items", F.array_distinct(F.transform(near, lambda f: f["item_id"])))
        .withColumn("n_hit", _covered(F.flatten("hits.spans")))
        .drop("_found", "suspects", "suspect_id")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with their own columns."""
    found = find_contamination(docs.select("doc_id", "text"), benchmark).filter("n_hit > 0")
    hit = materialise(found.select(F.col("doc_id").alias("hit_id")).distinct(), "contaminated")
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_anti")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    ids = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
