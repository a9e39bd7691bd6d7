"""Fraud scores as a bank gets them: each month is judged by a model of what was known when it began."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import medallion as M
from strata.plans import model
from strata.sources.parts import PartTable
from strata.sources.tables import COMPRESSION, path_exists
from strata.workspace import new_run_dir

SCORES_SCHEMA = "month date, id bigint, is_fraud boolean, score double"


def score_month(gold: DataFrame, known: DataFrame, month: str, scores: PartTable, models: str, trees: int = 20) -> None:
    """Score the rows of ``gold`` in ``month`` (its first day) by a model of all rows in ``known``.

    The month's scores replace those of an earlier run; the other months' files stay as they are. The model is saved in a
    new folder under ``models``. If ``known`` lacks frauds or rows without fraud, nothing can be learned: every score is then
    the share of frauds in it, 0 if it is empty, and no model is saved. The model is a forest of ``trees``, which grow
    together, so a month takes few passes over ``known``.
    """
    spark = gold.sparkSession
    of_month = gold.where(F.trunc("transaction_date", "month") == F.lit(month).cast("date"))
    labels = {row.is_fraud for row in known.select("is_fraud").distinct().collect()}
    if {True, False} <= labels:
        run = 1
        while path_exists(spark, path := f"{models}/{month}.{run}"):
            run += 1
        forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=6, seed=7)
        model.fit(model.build_pipeline(classifier=forest), model.features(known)).write().save(path)
        scored = model.score(PipelineModel.load(path), of_month)
    else:
        scored = of_month.select("id", "is_fraud", F.lit(float(True in labels)).alias("score"))
    rows = scored.select(F.lit(month).cast("date").alias("month"), "id", "is_fraud", "score")
    scores.commit(rows, F.lit(month), replaced=[month])


def monthly_fraud_scoring(spark: SparkSession, tables_dir: str, since: str = "2025-03-01") -> DataFrame:
    """Scores of all gold transactions from the month ``since`` on.

    For each month gold is built anew from the deliveries before its first day, so neither later transactions nor fraud
    reports that were still to come reach the model.
    """
    gold = M.gold_table(spark, tables_dir, rebuild=True)
    base = new_run_dir(spark, "monthly_scores")
    scores = PartTable(spark, f"{base}/scores")
    scores.create(spark.createDataFrame([], SCORES_SCHEMA).schema)
    month = F.trunc("transaction_date", "month")
    months = gold.select(month.alias("month")).where(F.col("month") >= F.lit(since).cast("date")).distinct().orderBy("month")
    for row in months.collect():  # one row per calendar month
        begin = row.month.isoformat()
        known = f"{base}/known/{begin}"
        # Fitting reads it many times, but only these columns; the others are neither joined nor stored.
        M.gold_plan(spark, tables_dir, before=begin).select(*model.GOLD_COLUMNS).write.parquet(known, compression=COMPRESSION)
        score_month(gold, spark.read.parquet(known), begin, scores, f"{base}/models")
    return scores.read()
