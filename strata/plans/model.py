"""Fraud classifier trained on gold transactions.

Features are derived with built-in expressions from the transaction columns
only (never the label or the report columns): amounts and balances, their
changes, whether the payment drains the origin account, type, channel,
tags and whether the transfer crosses a border. A gradient-boosted tree
model (Spark ML, trained on executors) is fitted on ids whose remainder
modulo 5 is not 0; every row of the remaining ids is scored. The fitted
pipeline is saved for later scoring.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import medallion as M
from strata.workspace import new_run_dir

HOLDOUT_MODULUS = 5
TASK_ROWS = 250_000  # about 150 MB once unpacked for training
NUMERIC_FEATURES = ("amount", "oldBalanceOrig", "newBalanceOrig", "oldBalanceDest", "newBalanceDest",
                    "diffOrig", "diffDest", "drain_ratio", "drains_origin", "empties_origin",
                    "dest_unchanged", "cross_border", "tag_count", "memo_length", "log_amount")
CATEGORICAL_FEATURES = ("type", "channel", "os")
# The gold columns that features and label are made of.
GOLD_COLUMNS = ("id", "is_fraud", "amount", "oldBalanceOrig", "newBalanceOrig", "oldBalanceDest", "newBalanceDest", "diffOrig", "diffDest",
                "countryOrig", "countryDest", "tags", "memo", "type", "device")


def _finite(c):
    return F.when(F.isnan(c) | c.isNull() | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def _category(c):
    """Category label; blank or missing values share one explicit level."""
    return F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit("unknown"))


def features(gold: DataFrame) -> DataFrame:
    """Model inputs derived from transaction columns only."""
    amount = _finite(F.col("amount"))
    old_orig = _finite(F.col("oldBalanceOrig"))
    return gold.select(
        "id", F.col("is_fraud").cast("double").alias("label"),
        amount.alias("amount"), old_orig.alias("oldBalanceOrig"),
        _finite(F.col("newBalanceOrig")).alias("newBalanceOrig"),
        _finite(F.col("oldBalanceDest")).alias("oldBalanceDest"),
        _finite(F.col("newBalanceDest")).alias("newBalanceDest"),
        _finite(F.col("diffOrig")).alias("diffOrig"), _finite(F.col("diffDest")).alias("diffDest"),
        _finite(amount / F.greatest(old_orig, F.lit(1.0))).alias("drain_ratio"),
        (F.abs(amount - old_orig) < 0.01).cast("double").alias("drains_origin"),
        (_finite(F.col("newBalanceOrig")) == 0).cast("double").alias("empties_origin"),
        (_finite(F.col("diffDest")) == 0).cast("double").alias("dest_unchanged"),
        (F.col("countryOrig") != F.col("countryDest")).cast("double").alias("cross_border"),
        F.coalesce(F.size("tags"), F.lit(0)).cast("double").alias("tag_count"),
        F.coalesce(F.length("memo"), F.lit(0)).cast("double").alias("memo_length"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        _category(F.col("type")).alias("type"),
        _category(F.col("device.channel")).alias("channel"),
        _category(F.col("device.os")).alias("os"),
    )


def build_pipeline(max_iter: int = 40, max_depth: int = 5, seed: int = 7, classifier: Estimator | None = None) -> Pipeline:
    """Feature stages and a classifier: gradient-boosted trees, unless another one is given."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
           for c in CATEGORICAL_FEATURES]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    asm = VectorAssembler(inputCols=list(NUMERIC_FEATURES) + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
                          outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter,
                        maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[*idx, enc, asm, classifier or gbt])


def fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit all stages of ``pipeline``, the classifier on partitions of at most about ``TASK_ROWS`` rows.

    Training keeps every partition's rows unpacked and reads them again in each pass, while a few compressed files can hold
    very many rows.
    """
    *prepare, classifier = pipeline.getStages()
    prepared = Pipeline(stages=prepare).fit(rows)
    points = prepared.transform(rows).select("features", "label")
    size = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("largest"), F.sum("count").alias("total")).first()
    if (size.largest or 0) > TASK_ROWS:
        points = points.repartition(-(-size.total // TASK_ROWS))
    return PipelineModel([*prepared.stages, classifier.fit(points)])


def is_holdout(id_col: str = "id"):
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MODULUS)) == 0


def train_and_score(gold: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training ids, save the model, score the held-out rows."""
    feats = features(gold)
    train = feats.where(~is_holdout())
    model = fit(build_pipeline(), train)
    model.write().save(model_path)
    return score(PipelineModel.load(model_path), gold.where(is_holdout()))


def score(model: PipelineModel, gold: DataFrame) -> DataFrame:
    """``(id, is_fraud, score)`` with score the predicted fraud probability."""
    scored = model.transform(features(gold))
    return scored.select("id", F.col("label").cast("boolean").alias("is_fraud"),
                         vector_to_array("probability")[1].alias("score"))


def fraud_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the fraud classifier on gold and score the held-out fifth of the ids."""
    gold = M.gold_table(spark, tables_dir, rebuild=True)
    return train_and_score(gold, f"{new_run_dir(spark, 'fraud_model')}/model")
