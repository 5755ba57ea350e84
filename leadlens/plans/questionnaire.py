"""Scoring leads from their questionnaire answers alone, before they use the product.

Features are ``column=value`` for each answer and ``required_feature_<tag>`` for each
requested feature, 1 where the lead gave it.  Answers not seen in training count as
missing.  The vocabulary is a ``CountVectorizer``'s, so the plan has the same few
columns however many different answers there are.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.expressions import tag_array
from leadlens.plans.encoding import TAG_PREFIX
from leadlens.plans.models import fit_logistic_on, fit_ready, positive_probability
from leadlens.plans.training_set import DEFAULT_TRAIN_END, DEFAULT_VAL_END, distinct_leads, split_expr
from leadlens.sources.tables import QUESTIONNAIRE_COLUMNS, read_leads

ALL_ANSWERS = 2**31 - 1


def answer_names() -> Column:
    """The names of a lead's answers and requested features; a null answer has none."""
    answers = F.array(*[F.concat(F.lit(f"{c}="), F.col(c)) for c in QUESTIONNAIRE_COLUMNS])
    tags = F.transform(tag_array("required_features"), lambda t: F.concat(F.lit(TAG_PREFIX), t))
    return F.concat(F.filter(answers, lambda a: a.isNotNull()), tags)


def questionnaire_probabilities(
    leads: DataFrame, C: float = 1.0, penalty: str = "l2", train_end=DEFAULT_TRAIN_END, val_end=DEFAULT_VAL_END
) -> DataFrame:
    """Fit on the train leads and give every lead with a sign-up date its conversion probability."""
    rows = distinct_leads(leads).where(F.col("signup_date").isNotNull()).select(
        "user_id",
        split_expr(train_end, val_end).alias("split"),
        F.when(F.col("converted"), 1.0).otherwise(0.0).alias("label"),
        answer_names().alias("answers"),
    )
    encoder = CountVectorizer(inputCol="answers", outputCol="features", binary=True, vocabSize=ALL_ANSWERS)
    encoded = encoder.fit(rows.where("split = 'train'")).transform(rows).drop("answers")
    train = fit_ready(encoded.where("split = 'train'"), rows.count())
    model = fit_logistic_on(train, C, penalty)
    train.unpersist()
    return positive_probability(model, encoded)


def run_fit_questionnaire_logistic(spark: SparkSession, base: str) -> DataFrame:
    return questionnaire_probabilities(read_leads(spark, base))
