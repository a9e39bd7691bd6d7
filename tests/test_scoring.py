"""Monthly fraud scores learn only from the past and replace themselves when a month is scored again."""

import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from strata.plans import medallion, model, scoring
from strata.sources.parts import PartTable
from tests.test_laws import auc


def test_scoring_a_month_again_replaces_its_scores(spark, sf0001, scratch):
    gold = medallion.gold_table(spark, sf0001, rebuild=True)
    scores = PartTable(spark, f"{scratch}/scores")
    for month, known in (("2025-03-01", gold.where("not is_fraud")), ("2025-04-01", gold.limit(0)), ("2025-03-01", gold), ("2025-03-01", gold)):
        scoring.score_month(gold, known, month, scores, f"{scratch}/models", trees=3)
    rows = scores.read().collect()
    march, april = ([r for r in rows if r.month == datetime.date(2025, m, 1)] for m in (3, 4))
    assert len(march) == gold.where("trunc(transaction_date, 'month') = '2025-03-01'").count() > 0
    assert len({r.score for r in march}) > 1 and {r.score for r in april} <= {0.0} and len(march) + len(april) == len(rows)


def test_months_are_scored_by_what_was_known(spark, sf001):
    found = scoring.monthly_fraud_scoring(spark, sf001)
    rows = found.collect()
    gold = medallion.gold_plan(spark, sf001).where("transaction_date >= '2025-03-01'")
    want = gold.select(F.trunc("transaction_date", "month").alias("month"), "id", "is_fraud")
    assert sorted(map(str, want.collect())) == sorted(map(str, found.drop("score").collect()))
    assert all(0 <= r.score <= 1 for r in rows)
    assert auc([(r.score, r.is_fraud) for r in rows]) >= 0.8


def test_features_need_only_the_listed_columns(spark, sf0001):
    gold = medallion.gold_plan(spark, sf0001)
    few = gold.select(*model.GOLD_COLUMNS)
    found, want = (sorted(map(str, model.features(rows).collect())) for rows in (few, gold))
    assert "email" not in few.columns and found == want


def test_training_deals_out_the_rows_of_a_large_partition(spark, sf0001, monkeypatch):
    sizes = []

    class Watched(RandomForestClassifier):
        def fit(self, dataset, params=None):
            sizes.extend(row["count"] for row in dataset.groupBy(F.spark_partition_id()).count().collect())
            return super().fit(dataset, params)

    monkeypatch.setattr(model, "TASK_ROWS", 100)
    rows = model.features(medallion.gold_plan(spark, sf0001)).coalesce(1)
    fitted = model.fit(model.build_pipeline(classifier=Watched(featuresCol="features", labelCol="label", numTrees=2, seed=7)), rows)
    assert sum(sizes) == rows.count() > 500 and max(sizes) <= 110
    assert fitted.transform(rows).count() == sum(sizes)
