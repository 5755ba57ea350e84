"""The four classifier families on the encoded training table.

Every fit is distributed over the rows.  The scikit-learn style settings
of the lead model are translated once here:

* logistic regression minimises sum(log loss) + penalty / C by Newton steps
  (``plans/logistic.py``);
* a split minimum of s rows and a leaf minimum of m rows become
  ``minInstancesPerNode = max(m, ceil(s / 2))``, which meets both bounds;
* class-balanced models carry a ``weight`` column of n / (2 * class rows).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.plans.boosting import BoostedTreesModel, BoostSettings, fit_boosted
from leadlens.plans.encoding import (
    decode_features,
    encode_features_long,
    encoder_for,
    fit_feature_vocabulary,
    vocabulary_entries,
)
from leadlens.plans.logistic import Design, fit_l1_logistic, fit_l2_logistic
from leadlens.plans.training_set import (
    DEFAULT_TRAIN_END,
    DEFAULT_VAL_END,
    balanced_class_weights,
    build_training_set,
    write_training_set,
)
from leadlens.plans.trees import fit_trees
from leadlens.session import fresh_work_path
from leadlens.sources.tables import read_activity, read_leads

SEED = 1
# Encoded rows per partition for model fitting: iterative fits pay a fixed
# cost per partition and iteration, so small tables use few partitions and
# large ones fuller partitions.
ROWS_PER_PARTITION = 10_000
MOST_ROWS_PER_PARTITION = 250_000
USUAL_PARTITIONS = 96


def encode(rows: DataFrame, entries: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """user_id, split, label and the feature vector of every training-table row."""
    return encoder_for(entries).transform(rows).select("user_id", "split", "label", "features")


def with_balanced_weights(rows: DataFrame) -> DataFrame:
    """Attach n / (2 * class rows) as ``weight``; the weight table has two rows."""
    weights = balanced_class_weights(rows).select("label", "weight")
    return rows.join(F.broadcast(weights), on="label", how="left")


def decision_tree(max_depth: int = 5, min_leaf: int = 50, min_split: int = 2, seed: int = SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxDepth=max_depth,
        minInstancesPerNode=max(min_leaf, math.ceil(min_split / 2)),
        seed=seed,
    )


def random_forest(
    n_trees: int = 80, max_depth: int = 9, min_leaf: int = 43, min_split: int = 98, seed: int = SEED
) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=max(min_leaf, math.ceil(min_split / 2)),
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        seed=seed,
    )


def positive_probability(model, df: DataFrame, keep: Sequence[str] = ("user_id", "split", "label")) -> DataFrame:
    """The model's probability of the positive class for every row."""
    return model.transform(df).select(
        *keep, vector_to_array(F.col("probability")).getItem(1).alias("probability")
    )


# ---------------------------------------------------------------- fitted examples


def fit_ready(encoded: DataFrame, n_rows: int) -> DataFrame:
    """Hash-partition by user id into partitions sized to the row count, sort
    within partitions and persist: fits then see the same rows in the same order
    on every run, so seeded tree models repeat exactly."""
    few = min(USUAL_PARTITIONS, math.ceil(n_rows / ROWS_PER_PARTITION))
    parts = max(1, few, math.ceil(n_rows / MOST_ROWS_PER_PARTITION))
    return encoded.repartition(parts, "user_id").sortWithinPartitions("user_id").persist()


def training_rows(spark: SparkSession, base: str, train_end=DEFAULT_TRAIN_END, val_end=DEFAULT_VAL_END) -> DataFrame:
    """Build the training table from the tables in ``base`` and write it to the
    shared work folder; the returned frame reads the written copy."""
    table = build_training_set(read_leads(spark, base), read_activity(spark, base), train_end, val_end)
    return write_training_set(table, fresh_work_path(spark, "training_set"))


class FittedRows:
    """The written training table, its train vocabulary and the encoded rows.

    Encoded rows are persisted because every fit scans them many times; the
    table itself is read back from storage, so the lineage is short.
    """

    def __init__(self, spark: SparkSession, base: str, vocabulary_splits: Sequence[str] = ("train",)):
        self.rows = training_rows(spark, base)
        self.entries = vocabulary_entries(self.rows.where(F.col("split").isin(list(vocabulary_splits))))
        self.encoded = fit_ready(encode(self.rows, self.entries), self.rows.count())

    def part(self, *splits: str) -> DataFrame:
        return self.encoded.where(F.col("split").isin(list(splits)))


def fit_logistic_on(train: DataFrame | Design, C: float = 1.0, penalty: str = "l2"):
    """Logistic regression on encoded rows, solved to its optimum."""
    if penalty not in ("l1", "l2"):
        raise ValueError(f"penalty must be l1 or l2, not {penalty!r}")
    return fit_l2_logistic(train, C) if penalty == "l2" else fit_l1_logistic(train, C)


def fit_logistic(rows: FittedRows, C: float = 1.0, penalty: str = "l2"):
    return fit_logistic_on(rows.part("train"), C, penalty)


def fit_decision_tree(rows: FittedRows, max_depth: int = 5, min_leaf: int = 50, min_split: int = 2):
    return fit_trees(decision_tree(max_depth, min_leaf, min_split), with_balanced_weights(rows.part("train")))


def fit_random_forest(rows: FittedRows, splits: Sequence[str] = ("train", "val"), **params):
    return fit_trees(random_forest(**params), with_balanced_weights(rows.part(*splits)))


def fit_boosted_trees(rows: FittedRows, rounds: int = 34, seed: int = SEED, **settings) -> BoostedTreesModel:
    return fit_boosted(rows.part("train"), [BoostSettings(**settings)], rounds, seed)[0]


def run_fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    rows = FittedRows(spark, base)
    return positive_probability(fit_logistic(rows), rows.encoded)


def run_fit_decision_tree(spark: SparkSession, base: str) -> DataFrame:
    rows = FittedRows(spark, base)
    return positive_probability(fit_decision_tree(rows), rows.encoded)


def run_fit_random_forest(spark: SparkSession, base: str) -> DataFrame:
    rows = FittedRows(spark, base)
    return positive_probability(fit_random_forest(rows), rows.encoded)


def run_fit_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    rows = FittedRows(spark, base)
    return positive_probability(fit_boosted_trees(rows), rows.encoded)


def run_fit_feature_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return fit_feature_vocabulary(training_rows(spark, base))


def run_encode_features_long(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(spark, base)
    return encode_features_long(rows, fit_feature_vocabulary(rows))


def run_decode_features(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(spark, base)
    encoder = encoder_for(vocabulary_entries(rows.where(F.col("split") == "train")))
    return decode_features(encoder.transform(rows), encoder)
