"""Near-duplicate documents by the overlap of their word shingles, found with bottom-k sketches.

A document's set holds the hashes of its distinct word shingles.  Two documents are
linked if their sets overlap by at least ``percent`` of their union; linked documents form
groups.  Equal sets are one node of the search, however many documents share them.

Candidates.  The ``SKETCH`` smallest hashes of a set are its sketch: a random sample that is the
same for all documents, from one hash function.  Linked sets share most of it, so they also
share one of each sketch's rarest values, and inverted lists need to hold only those.
Documents that meet in a list are candidates.  The smallest hashes of both together estimate the
overlap, and pairs far below the limit are dropped.  Whole sets decide about the rest.  The
share required of sketches leaves out a linked pair with a probability under ``RISK``.

Crowded lists.  A text copied thousands of times with small changes would give all pairs of
its copies.  A longer list is therefore not paired but compared with one of its members, the pivot
(the most copied text).  Members linked to the pivot are in one group and need no links
among themselves.  Any other link in the list has an end that is not linked to the pivot, and then
both ends must share some of their differences from the pivot (elements that only one of the two sets
has; ``_differences`` has the bounds).  So members are listed again by the rarest of their
differences, and so on until every list is short.  What counts as short doubles each time, so
there are few steps.  No link between groups is lost, and work does not grow with the square of the copies.

Odd input: a null or blank text has an empty set and is a group of its own; a text with fewer
words than a shingle is one shingle.  Rows that repeat an id are all reported.  Rows without an
id take part, but cannot name a group.  An empty table gives an empty result; other columns are not
used.  Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import materialise, read_table
from leadlens.llm.components import connected_components
from leadlens.llm.simhash import shingle_hashes

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH = 64
RISK = 1e-9
#: Longer lists are split by a pivot instead of being paired; doubles with each split.
CROWDED = 32


def least_shared(percent: int, sketch: int = SKETCH, risk: float = RISK) -> int:
    """How many of a union's ``sketch`` smallest hashes two linked sets share, but for a chance below ``risk``."""
    p, below = percent / 100, 0.0
    for shared in range(sketch + 1):
        below += math.comb(sketch, shared) * p**shared * (1 - p) ** (sketch - shared)
        if below >= risk:
            return shared
    return sketch


def document_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, row_no, node, n, sketch, rest) of every row; ``sketch`` and ``rest`` together are the sorted set."""
    hashes = F.sort_array(F.array_distinct(shingle_hashes(F.col("text"), shingle_words)))
    sets = docs.select("doc_id", F.monotonically_increasing_id().alias("row_no"), hashes.alias("h"))
    return sets.select(
        "doc_id",
        "row_no",
        F.when(F.size("h") > 0, F.xxhash64("h")).alias("node"),
        F.size("h").alias("n"),
        F.slice("h", 1, SKETCH).alias("sketch"),
        F.slice("h", SKETCH + 1, F.greatest(F.lit(0), F.size("h") - SKETCH)).alias("rest"),
    )


def _rarest(entries: DataFrame) -> DataFrame:
    """The inverted lists (family, value, node, linked, n, odd): of each member's values the ``keep`` rarest of its
    family, if others have them too.  ``odd`` is the number of values that only this member has.
    ``entries`` has family, node, linked, size (values of the member), keep, value."""
    shared = entries.groupBy("family", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    member = ["family", "node", "linked", "size", "keep"]
    found = entries.join(shared, ["family", "value"]).groupBy(*member).agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("found"))
    found = found.withColumn("odd", F.col("size") - F.size("found"))  # these are the rarest
    rare = F.slice("found", 1, F.greatest(F.lit(0), F.col("keep") - F.col("odd")))
    lists = found.select("family", "node", "linked", "odd", "size", F.explode(rare).alias("v"))
    return lists.select("family", "v.value", "node", "linked", "v.n", "odd", "size")


def _short_list_pairs(lists: DataFrame, longest: int) -> DataFrame:
    """Pairs (a, b) that meet in a short list, without those that are linked to the pivot both."""
    met = lists.filter(F.col("n") <= longest).groupBy("family", "value").agg(F.sort_array(F.collect_list(F.struct("node", "linked"))).alias("m"))

    def partners(x: Column, i: Column) -> Column:
        later = F.filter(F.slice("m", i + 2, F.size("m")), lambda y: ~(x["linked"] & y["linked"]))
        return F.transform(later, lambda y: F.struct(x["node"].alias("a"), y["node"].alias("b")))

    pairs = met.filter(F.size("m") > 1).select(F.explode(F.flatten(F.transform("m", partners))).alias("p"))
    return pairs.select("p.a", "p.b").distinct()


def _families(lists: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """(family, pivot, node) for the members of crowded lists; lists with one pivot become one family.

    The pivot should be in the middle: it has few values of its own, few in all, and many copies."""
    crowded = lists.filter(F.col("n") > longest).join(nodes.select("node", "copies"), "node")
    pivots = (
        crowded.groupBy("family", "value")
        .agg(F.max(F.struct(-F.col("odd"), -F.col("size"), "copies", "node")).alias("p"), F.bool_and("linked").alias("done"))
        .filter("not done")
        .select("family", "value", F.col("p.node").alias("pivot"))
    )
    members = crowded.join(pivots, ["family", "value"]).filter("node != pivot")
    return members.select(F.xxhash64("family", "pivot").alias("family"), "pivot", "node").distinct()


def _whole(sets: DataFrame, name: str, values: str) -> DataFrame:
    return sets.select(F.col("node").alias(name), F.concat("sketch", "rest").alias(values))


def _differences(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(family, pivot, node, linked, size, keep, values): how each member differs from its pivot.

    Let x, y and p be sets, d their numbers of differing elements and c = (100 - percent) / (100 + percent);
    x and y are linked if d(x, y) <= c (|x| + |y|), and x and y share s = (d(x, p) + d(y, p) - d(x, y)) / 2 or more
    of their differences from p.  If x is linked to y but not to p:

    * y has at most |x| * 100 / percent elements, so all but |x| (100 - percent) / percent of x's differences are shared;
    * s > (d(y, p) + c (|p| - |y|)) / 2 >= 0, which bounds what a y that is linked to p must share.

    Of d differences of which s are shared, one of the d - s + 1 rarest is a shared one."""
    far = 100 - percent
    both = families.join(_whole(sets, "node", "x"), "node").join(_whole(sets, "pivot", "y"), "pivot")
    apart = both.select(
        "family", "pivot", "node", F.size("x").alias("nx"), F.size("y").alias("ny"),
        F.concat(F.array_except("x", "y"), F.array_except("y", "x")).alias("values"),
    ).withColumn("size", F.size("values"))
    linked = (100 + percent) * F.col("size") <= far * (F.col("nx") + F.col("ny"))
    near_keep = F.expr(f"size - ({100 + percent} * size + {far} * (ny - nx)) div {2 * (100 + percent)}")
    far_keep = F.expr(f"1 + {far} * nx div {percent}")
    keep = F.least("size", F.when(linked, near_keep).otherwise(far_keep)).cast("int")
    return apart.select("family", "pivot", "node", linked.alias("linked"), "size", keep.alias("keep"), "values")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets overlap enough; an estimate from the sketches spares most others the check."""
    a, b = (sets.select(F.col("node").alias(c), F.col("sketch").alias(f"s{c}")) for c in "ab")
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sa", "sb"), F.col("u")))
    likely = pairs.join(a, "a").join(b, "b").withColumn("u", union)
    likely = materialise(likely.filter(SKETCH * shared >= least_shared(percent) * F.size("u")).select("a", "b"), "likely-pairs")
    whole = likely.join(_whole(sets, "a", "x"), "a").join(_whole(sets, "b", "y"), "b")
    whole = whole.select("a", "b", (F.size("x") + F.size("y")).alias("n"), F.size(F.array_intersect("x", "y")).alias("both"))
    return whole.filter(100 * F.col("both") >= percent * (F.col("n") - F.col("both"))).select("a", "b")


def overlap_links(prints: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all nodes of ``nodes`` (node, row_no, copies) that overlap enough.
    ``prints`` is the written result of ``document_sets``."""
    of_node = prints.join(nodes.select("row_no"), "row_no", "left_semi")
    size = F.size("sketch")
    shared = F.least(F.lit(least_shared(percent)), F.ceil(size * percent / 100)).cast("int")
    entries = of_node.select(
        F.lit(0).cast("long").alias("family"), "node", F.lit(False).alias("linked"), size.alias("size"),
        (size - shared + 1).alias("keep"), F.explode("sketch").alias("value"),
    )
    lists = materialise(_rarest(entries), "sketch-lists")
    # Written first, so that Spark knows its size and moves no whole sets when it is small.
    met = materialise(nodes.join(lists.select("node").distinct(), "node", "left_semi").select("row_no"), "candidate-rows")
    sets = materialise(prints.join(met, "row_no", "left_semi").select("node", "sketch", "rest"), "candidate-sets")
    longest = CROWDED
    pairs, links = [_short_list_pairs(lists, longest)], []
    while not (families := materialise(_families(lists, nodes, longest), "families")).isEmpty():
        apart = materialise(_differences(families, sets, percent), "differences")
        links.append(apart.filter("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b")))
        lists = materialise(_rarest(apart.withColumn("value", F.explode("values")).drop("pivot", "values")), "difference-lists")
        longest *= 2
        pairs.append(_short_list_pairs(lists, longest))
    return reduce(DataFrame.union, [*links, _confirmed(reduce(DataFrame.union, pairs).distinct(), sets, percent)])


def overlap_groups(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text): the size of its set, the
    least id of its group and whether that is its own."""
    prints = materialise(document_sets(docs, shingle_words), "document-sets")
    nodes = prints.filter("n > 0").groupBy("node").agg(
        F.min("row_no").alias("row_no"), F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least")
    )
    nodes = materialise(nodes, "set-nodes")
    found = materialise(connected_components(overlap_links(prints, nodes, percent)), "set-groups")
    member = nodes.join(found, "node").select("node", "component", "least")
    group = member.groupBy("component").agg(F.min("least").alias("group_id"))
    owner = nodes.join(member.join(group, "component").select("node", "group_id"), "node", "left").select(
        "node", F.coalesce("group_id", "least").alias("component_id")
    )
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return prints.select("doc_id", "n", "node").join(owner, "node", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"),
    )


def run_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return overlap_groups(read_table(spark, folder, "documents").select("doc_id", "text"), percent=85)
