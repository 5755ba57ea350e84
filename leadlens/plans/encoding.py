"""Feature vocabulary and the encoder that turns training-table rows into vectors.

The vocabulary is learnt from training rows: ``column=value`` for every answer
seen, the bare column name where an answer is missing (it always encodes as 0),
``required_feature_<tag>`` per tag, the eleven numeric activity features, and
``category_<key>`` / ``action_<key>`` per map key.  Names are sorted by code
point and their positions are the vector indices.  Unseen values are ignored.

Every row holds its features as one array of (feature, value) pairs, so plans have the
same columns for ten names and for millions.  As a table the vocabulary stays distributed.
A model must carry its names, so only fitting a model collects them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import tag_array
from leadlens.functions.ranking import global_row_number
from leadlens.functions.vectors import sparse_columns
from leadlens.operators.activity import NUMERIC_FEATURES
from leadlens.sources.tables import QUESTIONNAIRE_COLUMNS

TAG_PREFIX = "required_feature_"
CATEGORY_PREFIX = "category_"
ACTION_PREFIX = "action_"
#: How the name of a feature begins, by the kind and source of its entry.
PREFIXES = {"tag": TAG_PREFIX, "category": CATEGORY_PREFIX, "action": ACTION_PREFIX}
PAIRS = "array<struct<feature:string,value:double>>"
VECTOR = pa.struct([("type", pa.int8()), ("size", pa.int32()), ("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])


# ---------------------------------------------------------------- vocabulary


def vocabulary_table(rows: DataFrame) -> DataFrame:
    """(kind, source, key, feature) for every feature seen in ``rows``, found in one pass."""

    def entry(kind: str, source: str, key: Column, feature: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(source).alias("source"), key.alias("key"), feature.alias("feature"))

    def keyed(kind: str, source: str, keys: Column) -> Column:
        found = F.transform(keys, lambda k: entry(kind, source, k, F.concat(F.lit(PREFIXES[kind]), k)))
        return F.coalesce(found, F.array().cast("array<struct<kind:string,source:string,key:string,feature:string>>"))

    answers = F.array(
        *[
            F.when(F.col(c).isNull(), entry("missing", c, F.lit(""), F.lit(c))).otherwise(
                entry("answer", c, F.col(c), F.concat(F.lit(f"{c}="), F.col(c)))
            )
            for c in QUESTIONNAIRE_COLUMNS
        ]
    )
    seen = F.concat(
        answers,
        keyed("tag", "required_features", tag_array("required_features")),
        keyed("category", "category_counts", F.map_keys("category_counts")),
        keyed("action", "action_counts", F.map_keys("action_counts")),
    )
    numbers = rows.sparkSession.createDataFrame(
        [("number", n, "", n) for n in NUMERIC_FEATURES], "kind string, source string, key string, feature string"
    )
    return rows.select(F.explode(seen).alias("e")).select("e.*").distinct().union(numbers)


def vocabulary_entries(rows: DataFrame) -> list[tuple[str, str, str, str]]:
    """The vocabulary of ``rows`` as (kind, source, key, name) in index order, for a model to carry."""
    return sorted((tuple(r) for r in vocabulary_table(rows).toLocalIterator()), key=lambda e: e[3])


def fit_feature_vocabulary(training_rows: DataFrame, split: str | None = "train") -> DataFrame:
    """The sorted feature names of the training rows with their positions."""
    rows = training_rows if split is None else training_rows.where(F.col("split") == split)
    ranked = global_row_number(vocabulary_table(rows).select("feature"), [F.col("feature")])
    return ranked.select("feature", (F.col("rank") - 1).cast("int").alias("index"))


def action_list(entries: Sequence[tuple[str, str, str, str]]) -> list[str]:
    """The action types a vocabulary counts, i.e. its frozen top-action list."""
    return [e[2] for e in entries if e[0] == "action"]


def category_keys(entries: Sequence[tuple[str, str, str, str]]) -> list[str]:
    return [e[2] for e in entries if e[0] == "category"]


# ---------------------------------------------------------------- encoding


def feature_pairs() -> Column:
    """The features of a training-table row that are not zero, as (feature, value) pairs."""

    def pair(feature: Column, value: Column) -> Column:
        return F.struct(feature.alias("feature"), value.cast("double").alias("value"))

    def counts(col: str, prefix: str) -> Column:
        found = F.transform(F.map_entries(F.col(col)), lambda e: pair(F.concat(F.lit(prefix), e["key"]), e["value"]))
        return F.coalesce(found, F.array().cast(PAIRS))

    answers = [pair(F.concat(F.lit(f"{c}="), F.col(c)), F.lit(1.0)) for c in QUESTIONNAIRE_COLUMNS]
    numbers = [pair(F.lit(n), F.col(n)) for n in NUMERIC_FEATURES]
    tags = F.transform(tag_array("required_features"), lambda t: pair(F.concat(F.lit(TAG_PREFIX), t), F.lit(1.0)))
    every = F.concat(
        F.array(*answers, *numbers), tags, counts("category_counts", CATEGORY_PREFIX), counts("action_counts", ACTION_PREFIX)
    )
    return F.filter(every, lambda p: p["feature"].isNotNull() & (p["value"] != 0))


def encode_features_long(training_rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every non-zero feature of every row in long form: user_id, split, index, feature,
    value.  Features outside ``vocabulary`` (feature, index) are dropped by the join."""
    long = training_rows.select("user_id", "split", F.explode(feature_pairs()).alias("p")).select("user_id", "split", "p.*")
    return long.join(vocabulary, on="feature").select("user_id", "split", "index", "feature", "value")


def _vector_maker(names: Sequence[str]):
    """A column function from (feature, value) pairs to sparse vectors over ``names``."""
    known = pa.array(names, pa.string())

    @F.arrow_udf(VectorUDT())
    def vectors(pairs: pa.Array) -> pa.Array:
        flat = pairs.flatten()
        index = pc.fill_null(pc.index_in(flat.field("feature"), value_set=known), -1).to_numpy()
        row = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
        order = np.lexsort((index, row))
        order = order[index[order] >= 0]
        ends = np.concatenate([[0], np.cumsum(np.bincount(row[order], minlength=len(pairs)))]).astype(np.int32)
        indices = pa.ListArray.from_arrays(ends, pa.array(index[order], pa.int32()))
        values = pa.ListArray.from_arrays(ends, pa.array(flat.field("value").to_numpy()[order]))
        kind, size = np.zeros(len(pairs), np.int8), np.full(len(pairs), len(known), np.int32)
        return pa.StructArray.from_arrays([pa.array(kind), pa.array(size), indices, values], fields=list(VECTOR))

    return vectors


class _HasVocabulary(Params):
    vocabulary = Param(
        Params._dummy(),
        "vocabulary",
        "JSON list of [kind, source, key, name] in index order",
        typeConverter=TypeConverters.toString,
    )
    outputCol = Param(Params._dummy(), "outputCol", "vector column", typeConverter=TypeConverters.toString)

    def entries(self) -> list[tuple[str, str, str, str]]:
        return [tuple(e) for e in json.loads(self.getOrDefault(self.vocabulary))]


class LeadEncoder(Model, _HasVocabulary, DefaultParamsReadable, DefaultParamsWritable):
    """Encodes training-table rows into a vector column with a frozen vocabulary."""

    @keyword_only
    def __init__(self, vocabulary: str = "[]", outputCol: str = "features"):
        super().__init__()
        self._setDefault(vocabulary="[]", outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors = _vector_maker([e[3] for e in self.entries()])
        return dataset.withColumn(self.getOrDefault(self.outputCol), vectors(feature_pairs()))


class LeadVocabulary(Estimator, _HasVocabulary, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the vocabulary from the rows it is fitted on."""

    @keyword_only
    def __init__(self, outputCol: str = "features"):
        super().__init__()
        self._setDefault(vocabulary="[]", outputCol="features")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LeadEncoder:
        entries = vocabulary_entries(dataset)
        return LeadEncoder(vocabulary=json.dumps(entries), outputCol=self.getOrDefault(self.outputCol))


def encoder_for(entries: Sequence[tuple[str, str, str, str]], output: str = "features") -> LeadEncoder:
    return LeadEncoder(vocabulary=json.dumps([list(e) for e in entries]), outputCol=output)


def decode_features(encoded: DataFrame, encoder: LeadEncoder) -> DataFrame:
    """user_id, split and ``features``: the names and values of all non-zero positions of each row's
    vector, named by the vocabulary that ``encoder`` carries."""
    names = pa.array([e[3] for e in encoder.entries()], pa.string())

    @F.arrow_udf("map<string,double>")
    def named(positions: pa.Array, values: pa.Array) -> pa.Array:
        value = values.flatten().to_numpy()
        stored = value != 0
        row = np.repeat(np.arange(len(positions)), positions.value_lengths().to_numpy())[stored]
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(positions)))]).astype(np.int32)
        return pa.MapArray.from_arrays(ends, names.take(positions.flatten().filter(pa.array(stored))), pa.array(value[stored]))

    return encoded.select("user_id", "split", named(*sparse_columns(encoder.getOrDefault("outputCol"))).alias("features"))
