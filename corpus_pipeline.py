"""From raw documents to token ids: five stages, each over all that the one before kept.

``run(spark, tables_dir)`` reads ``documents`` (and ``labels``, to learn toxicity) from a folder of
Parquet tables and returns the encoded mixture. Every stage's result is a table in the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import merge_replay, minhash_groups, quality_votes, source_mix, toxicity_neighbours
from strata.llm.tables import renamed, saved
from strata.workspace import read_feed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose nearest labelled examples are toxic. Only documents still here serve as examples."""
    labels = read_feed(spark, sf_dir, "labels").select("doc_id", "toxic")
    index = toxicity_neighbours.learn(docs.select("doc_id", "text").join(labels, "doc_id"))
    docs, columns = renamed(docs, ["text"])
    return toxicity_neighbours.score(docs, index).where("predicted = 0").select(*columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are too short, repetitive, or bad by the weighted votes of the quality rules."""
    docs, columns = renamed(docs, ["text"])
    return quality_votes.judge(saved(quality_votes.measure(docs), "quality-measures")).where("kept").select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows that share an id are one document, of which one row stays; rows without an id all stay.
    """
    dropped = minhash_groups.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    docs, columns = renamed(docs, ["doc_id", "text"])
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    # Filtering on the first row alone lets each task reduce an id's rows before the shuffle; rows without an id skip it.
    identified = (docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti")
                  .withColumn("row_of_id", row).where("row_of_id = 1").select(*columns))
    return identified.union(docs.where("doc_id is null").select(*columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target weight."""
    return source_mix.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; ``round_trip`` tells that they decode to its text (NULL: empty)."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = merge_replay.encode(docs.select("doc_id", "source", "lang", "text"), ranks, and_decode=True)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "source", "lang", "ids", F.size("ids").cast("bigint").alias("n_tokens"), (F.col("decoded") == text).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_feed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus {name}")
    return docs
