"""A questionnaire with more than 100,000 different answers is encoded whole, in a plan that stays small."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadlens.plans.encoding import decode_features, encode_features_long, encoder_for, fit_feature_vocabulary, vocabulary_entries
from leadlens.plans.training_set import build_training_set
from leadlens.sources.tables import read_activity, read_leads

TITLES = 100_001


def test_every_answer_gets_a_place(spark, sf001):
    few = build_training_set(read_leads(spark, sf001), read_activity(spark, sf001)).where("split = 'train'").limit(1)
    titles = spark.range(TITLES).select(F.format_string("Title %06d", "id").alias("role_title"), F.format_string("U%d", "id").alias("user_id"))
    rows = few.drop("role_title", "user_id").crossJoin(titles).select(*few.columns).persist()
    vocabulary = fit_feature_vocabulary(rows).persist()
    places = vocabulary.where("feature like 'role_title=%'").agg(F.count("*"), F.min("index"), F.max("index")).first()
    assert places[0] == TITLES and places[2] - places[1] == TITLES - 1
    assert encode_features_long(rows, vocabulary).where("feature like 'role_title=%'").count() == TITLES

    entries = vocabulary_entries(rows)
    assert [e[3] for e in entries] == [r["feature"] for r in vocabulary.orderBy("index").collect()]
    wide, narrow = encoder_for(entries), encoder_for(vocabulary_entries(rows.limit(10)))
    encoded = wide.transform(rows)
    plans = [e.transform(rows)._jdf.queryExecution().optimizedPlan().toString() for e in (wide, narrow)]
    assert encoded.columns == narrow.transform(rows).columns and len(plans[0]) < len(plans[1]) + 100
    last = decode_features(encoded.where(F.col("user_id") == f"U{TITLES - 1}"), wide).first()
    assert last["features"][f"role_title=Title {TITLES - 1:06d}"] == 1.0
