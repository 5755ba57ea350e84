"""Rule-based quality filter with thresholds learned per language and source.

Fixed cutoffs fit one corpus and fail on the next: a source of poems has short
lines, a source of tables many symbols.  Here each document gets a few ratios;
a mergeable quantile sketch of every ratio is built per (language, source), and
all sketches of a language are merged.  A source's limits lie between its language's
and its own, and move smoothly to its own as it grows.  A document is
rejected if it fails the two absolute rules below, or if a ratio lies far above
what its own group shows (a fence at the median plus a multiple of the spread).
The spread is taken below the median: junk has high ratios, so it cannot widen the
fence that should keep it out while it is less than half of its group.

Everything is DataFrame functions: one pass computes the ratios, which are kept
as a table; sketches are partly merged before their shuffle, so one source that
holds most rows costs no more than many small ones; the thresholds (one row per
group) then meet the documents in a join.

Odd input: a null or blank text has no words and fails; null languages and
sources form groups of their own; repeated rows are judged alike; an empty table
gives an empty result; further columns are kept, and names that start with
``quality_`` are reserved for the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import SPACE, let, materialise, read_table, space_words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A source of n documents has its own limits with the weight 1 - exp(-(n / OWN_LIMIT_ROWS)^2) and its
#: language's with the rest.  At 10 documents its own count 2%, at 80 63% and at 200 99.8%.
OWN_LIMIT_ROWS = 80.0
#: The fence lies this many spreads (median less 10th percentile) above the median ...
FENCE_SPREADS = 5.0
#: ... and no nearer to it than this, so that a uniform group does not reject harmless texts.
RATIOS = {
    "symbols_per_word": 0.1,
    "duplicate_line_share": 0.3,
    "repeated_word_share": 0.15,
    "marks_per_word": 0.5,
    "capitals_per_char": 0.3,
    "chars_per_word": 8.0,
}
SKETCH_K = 400


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in
    the text, the first occurrence included.  Windows are compared by 64-bit hash."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(pairs: Column) -> Column:
            return F.filter(
                pairs,
                lambda p, k: (p["h"] == F.get(pairs, k - 1)["h"]) | (p["h"] == F.get(pairs, k + 1)["h"]),
            )

        def spread(starts: Column) -> Column:
            steps = F.transform(
                starts, lambda s, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - s, F.lit(window)))
            )
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

        repeated = let(ordered, twins)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(F.transform(repeated, lambda p: p["i"])), spread)
        )

    n = F.size(words)
    hashes = F.transform(
        F.sequence(F.lit(0), n - window), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)])
    )
    return F.when(n <= window, F.lit(0).cast("long")).otherwise(let(hashes, covered))


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(f"[^{SPACE}]")))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def text_counts(text: Column) -> Column:
    """One struct of counts for a text: words, their characters, symbols, repeats, marks, capitals."""
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return let(
        space_words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            (F.length(text) - count(f"[{SPACE}]")).cast("long").alias("word_chars"),
            count("[#*$%&|<>]").alias("n_symbols"),
            duplicate_lines(text).cast("long").alias("n_dup_lines"),
            repeated_window_words(w).alias("n_repeat_words"),
            count("[!-/:-@\\[-`{-~]").alias("n_marks"),
            count("\\p{Lu}").alias("n_capitals"),
            (count("\n") + 1).alias("n_lines"),
        ),
    )


def _ratios(c: Column) -> dict[str, Column]:
    words = F.greatest(c["n_words"], F.lit(1))
    return {
        "symbols_per_word": c["n_symbols"] / words,
        "duplicate_line_share": c["n_dup_lines"] / c["n_lines"],
        "repeated_word_share": c["n_repeat_words"] / words,
        "marks_per_word": c["n_marks"] / words,
        "capitals_per_char": c["n_capitals"] / F.greatest(c["word_chars"], F.lit(1)),
        "chars_per_word": c["word_chars"] / words,
    }


def _fence(sketch: str, least: float) -> Column:
    at = lambda q: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q))
    return at(0.5) + F.greatest(FENCE_SPREADS * (at(0.5) - at(0.1)), F.lit(least))


def group_thresholds(counted: DataFrame) -> DataFrame:
    """One row per language and source with the highest accepted value of each ratio."""
    ratios = _ratios(F.col("quality_counts"))
    groups = (
        counted.filter(F.col("quality_counts.n_words") > 0)
        .groupBy(F.col("lang").alias("t_lang"), F.col("source").alias("t_source"))
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            *[F.kll_sketch_agg_double(r.cast("double"), SKETCH_K).alias(name) for name, r in ratios.items()],
        )
    )
    by_lang = groups.groupBy(F.col("t_lang").alias("l_lang")).agg(
        *[F.kll_merge_agg_double(name, SKETCH_K).alias(f"l_{name}") for name in ratios]
    )
    own = 1 - F.exp(-F.pow(F.col("n_docs") / OWN_LIMIT_ROWS, F.lit(2.0)))
    return groups.join(by_lang, F.col("t_lang").eqNullSafe(F.col("l_lang"))).select(
        "t_lang",
        "t_source",
        *[
            (own * _fence(name, least) + (1 - own) * _fence(f"l_{name}", least)).alias(f"max_{name}")
            for name, least in RATIOS.items()
        ],
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with ``quality_counts``, ``quality_base_failed``, ``quality_reasons`` (the ratios
    above their group's threshold) and ``quality_kept``."""
    counted = materialise(docs.withColumn("quality_counts", text_counts(F.coalesce("text", F.lit("")))), "quality")
    limits = materialise(group_thresholds(counted), "quality-thresholds")
    ratios = _ratios(F.col("quality_counts"))
    reasons = F.array_compact(
        F.array(*[F.when(r > F.col(f"max_{name}"), F.lit(name)) for name, r in ratios.items()])
    )
    c = F.col("quality_counts")
    failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])
    same = F.col("lang").eqNullSafe(F.col("t_lang")) & F.col("source").eqNullSafe(F.col("t_source"))
    return (
        counted.join(limits, same, "left")
        .withColumn("quality_base_failed", failed)
        .withColumn("quality_reasons", reasons)
        .withColumn("quality_kept", ~failed & (F.size("quality_reasons") == 0))
        .drop(*limits.columns)
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    return judge_quality(docs).filter("quality_kept").select(*docs.columns)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    c = F.col("quality_counts")
    return judge_quality(docs).select(
        "doc_id",
        *[c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.col("quality_base_failed").alias("base_failed"),
        F.col("quality_kept").alias("kept"),
        F.col("quality_reasons").alias("reasons"),
    )
