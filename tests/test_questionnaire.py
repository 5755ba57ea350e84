"""Scores from questionnaire answers alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.plans.questionnaire import answer_names, questionnaire_probabilities
from leadlens.sources.tables import read_leads


def test_equal_answers_get_equal_probabilities(spark, sf001):
    leads = read_leads(spark, sf001)
    scored = questionnaire_probabilities(leads).persist()
    assert scored.columns == ["user_id", "split", "label", "probability"]
    assert scored.where("probability <= 0 or probability >= 1 or probability is null").count() == 0
    assert scored.count() == leads.distinct().where("signup_date is not null").count()
    # At the optimum the free intercept makes the mean prediction equal the conversion rate.
    mean = scored.where("split = 'train'").agg(F.avg("probability"), F.avg("label")).first()
    assert abs(mean[0] - mean[1]) < 1e-6
    # The same lead under a new id, signed up later, is scored alike.
    some = leads.where("signup_date < '2024-03-01'").limit(1).persist()
    twin = some.withColumn("user_id", F.lit("twin")).withColumn("signup_date", F.lit("2024-04-01").cast("timestamp_ntz"))
    both = questionnaire_probabilities(leads.unionByName(twin)).where(F.col("user_id").isin("twin", some.first()["user_id"]))
    assert len({round(r["probability"], 12) for r in both.collect()}) == 1 and both.count() == 2


def test_null_answers_have_no_name(spark, sf001):
    names = read_leads(spark, sf001).withColumn("role_title", F.lit(None).cast("string")).select(answer_names().alias("a"))
    assert names.where(F.exists("a", lambda n: n.isNull() | n.startswith("role_title"))).count() == 0
