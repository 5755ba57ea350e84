"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

A fingerprint has 64 bits; bit i is the majority of bit i over the hashes of all
word shingles.  Two documents are linked if their fingerprints differ in at most
``max_distance`` bits, and linked documents form groups.

Search.  The 64 bits are dealt into partitions that keep correlated bits together.
Every partition gets a threshold of its own such that the thresholds, each plus
one, add up to ``max_distance`` + 1; then two fingerprints within that distance
must, in some partition, differ by no more than its threshold.  Dynamic
programming picks the thresholds with the fewest expected candidates, estimated
from how often partition values coincide among all fingerprints.  Fingerprints
with equal (or, at threshold 1, nearly equal) partition values are compared bit
by bit.

A partition value that very many different fingerprints share would give all
pairs among them.  Such fingerprints take another exact route: each is filed
under itself and all its one-bit neighbours, and those that meet there (65 at
most) are linked in a star.  So the work per fingerprint is bounded.

Odd input: a null or blank text has fingerprint zero and is linked like any other;
equal texts share one fingerprint and are one node of the search; an empty table
gives an empty result; other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.common import let, lower_ascii, materialise, read_table, space_words
from leadlens.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Above this many fingerprints with one partition value, one-bit neighbours are cheaper than pairs.
CROWDED = 64


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """XXH64 (seed 42) of every run of ``shingle_words`` words; a shorter text is one run."""

    def hashes(words: Column) -> Column:
        n = F.size(words)
        runs = F.transform(
            F.sequence(F.lit(0), n - shingle_words),
            lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(words, i + k) for k in range(shingle_words)])),
        )
        return (
            F.when(n == 0, F.array().cast("array<bigint>"))
            .when(n < shingle_words, F.array(F.xxhash64(F.concat_ws(" ", words))))
            .otherwise(runs)
        )

    return let(space_words(lower_ascii(F.coalesce(text, F.lit("")))), hashes)


def majority_bits(hashes: np.ndarray, step: int = 1 << 16) -> int:
    """The fingerprint of an array of 64-bit hashes as a signed integer."""
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), step):
        octets = hashes[at : at + step].astype(">i8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            found = [majority_bits(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", shingle_hashes(F.col("text"), shingle_words).alias("hashes")).mapInArrow(
        fold, f"doc_id {kind}, fingerprint long"
    )


def _bit_moments(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are and, for each pair of bits, how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            octets = batch.column(0).to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1)[:, ::-1].astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        cells = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "n"])

    rows = nodes.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for r in rows.collect():  # one row per pair of bits
        cells[r["cell"]] = r["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_partitions(n: int, both: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits into ``count`` partitions of nearly equal size, correlated ones together."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, parts = set(range(BITS)), []
    for k in range(count):
        size = (BITS * (k + 1)) // count - (BITS * k) // count
        part = [min(left)]
        left.discard(part[0])
        while len(part) < size:
            best = max(left, key=lambda b: (related[b, part].sum(), -b))
            part.append(best)
            left.discard(best)
        parts.append(sorted(part))
    return parts


def allocate_thresholds(costs: list[dict[int, float]], max_distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds (-1: partition unused) that add up, each plus one, to
    ``max_distance`` + 1.  ``costs[i][t]`` is what partition i costs at threshold t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t, c in {-1: 0.0, **cost}.items():
                option = (total + c, chosen + [t])
                if used + t + 1 <= max_distance + 1 and option < after.get(used + t + 1, (np.inf, [])):
                    after[used + t + 1] = option
        best = after
    return best.get(max_distance + 1, (np.inf, []))


def _part_value(part: list[int]) -> Column:
    mask = sum(1 << b for b in part)
    return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))


def _bit(b: int) -> Column:
    return F.lit((1 << b) if b < BITS - 1 else -(1 << b))


def plan_search(nodes: DataFrame, max_distance: int) -> list[tuple[list[int], int]]:
    """Partitions with their thresholds for the fingerprints of ``nodes``."""
    n, both = _bit_moments(nodes)
    options = [correlated_partitions(n, both, m) for m in range(max_distance // 2 + 1, max_distance + 2)]
    flat = [(k, i) for k, parts in enumerate(options) for i in range(len(parts))]
    values = nodes.select(
        F.posexplode(F.array(*[_part_value(options[k][i]) for k, i in flat])).alias("part", "value")
    )
    same = values.groupBy("part", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = {r["part"]: r["pairs"] for r in same.groupBy("part").agg(F.sum(F.expr("n * (n - 1) / 2")).alias("pairs")).collect()}
    p = np.diag(both) / max(n, 1)
    odds = 2 * p * (1 - p) / np.maximum(1 - 2 * p * (1 - p), 1e-9)
    plans = []
    for k, parts in enumerate(options):
        costs = []
        for i, part in enumerate(parts):
            equal = pairs.get(flat.index((k, i)), 0.0)
            costs.append({0: equal + n, 1: equal * (1 + odds[part].sum()) + n * (1 + len(part) / 2)})
        total, chosen = allocate_thresholds(costs, max_distance)
        plans.append((total, k, chosen))
    _, k, chosen = min(plans)
    return [(part, t) for part, t in zip(options[k], chosen) if t >= 0]


def _star(groups: DataFrame) -> DataFrame:
    return groups.filter(F.size("ids") > 1).select(F.array_min("ids").alias("a"), F.explode("ids").alias("b"))


def near_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of ``nodes`` (id, fingerprint; fingerprints distinct)
    within ``max_distance`` bits of each other."""
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    entries = []
    for k, (part, threshold) in enumerate(plan_search(nodes, max_distance)):
        value = _part_value(part)
        entries.append(nodes.select("id", "fingerprint", F.lit(k).alias("part"), value.alias("value"), F.lit(False).alias("probe")))
        if threshold == 1:
            unset = F.filter(F.array(*[_bit(b) for b in part]), lambda b: value.bitwiseAND(b) == 0)
            probes = F.explode(F.transform(unset, lambda b: value.bitwiseOR(b)))
            entries.append(nodes.select("id", "fingerprint", F.lit(k).alias("part"), probes.alias("value"), F.lit(True).alias("probe")))
    filed = reduce(DataFrame.union, entries)
    key = ["part", "value"]
    crowded = materialise(
        filed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWDED).select(*key), "crowded"
    )
    sparse = filed.join(crowded, key, "left_anti")
    a = sparse.select(*key, F.col("id").alias("a"), F.col("fingerprint").alias("x"), F.col("probe").alias("p"))
    b = sparse.filter("not probe").select(*key, F.col("id").alias("b"), F.col("fingerprint").alias("y"))
    near = (
        a.join(b, key)
        .filter((F.col("p") | (F.col("a") < F.col("b"))) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_distance))
        .select("a", "b")
    )
    dense = filed.join(crowded, key, "left_semi").select("id", "fingerprint").distinct()
    fp = F.col("fingerprint")
    if max_distance == 2:  # two that differ in bits i and j meet at "i flipped in one, j in the other"
        places = F.array(fp, *[fp.bitwiseXOR(_bit(i)) for i in range(BITS)])
        met = dense.select("id", F.explode(places).alias("at")).groupBy("at")
    else:  # two that differ in bit i are equal once it is set
        places = F.array(*[F.struct(F.lit(i).alias("i"), fp.bitwiseOR(_bit(i)).alias("v")) for i in range(BITS)])
        met = dense.select("id", F.explode(places).alias("at")).groupBy("at")
    return near.union(_star(met.agg(F.collect_list("id").alias("ids"))))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; the component is the least id in the group."""
    printed = materialise(fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialise(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-nodes")
    found = connected_components(near_links(nodes, max_distance))
    owners = nodes.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "id").alias("component_id")
    )
    return printed.join(owners, F.col("fingerprint") == F.col("print"), "left").drop("print")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates: the one with the least id.

    Ids may be null or shared by different texts, so a row is known by its id and text together."""
    text_hash = F.xxhash64("text")
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", text_hash.alias("text_hash"))  # null ids come last
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"))
    kept = groups.filter("doc_id = component_id").select(
        F.col("doc_id.doc_id").alias("kept_id"), F.col("doc_id.text_hash").alias("kept_hash")
    )
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("_text_hash") == F.col("kept_hash"))
    first = Window.partitionBy("doc_id", "_text_hash").orderBy(F.lit(0))
    return (
        docs.withColumn("_text_hash", text_hash)
        .join(kept.distinct(), same, "left_semi")
        .withColumn("_copy", F.row_number().over(first))
        .filter("_copy = 1")
        .drop("_copy", "_text_hash")
    )


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
