"""Each operator over its whole table, with production settings: functions of (spark, tables folder)."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    embedding_graph, language_filters, merge_replay, minhash_groups, ngram_automaton, quality_votes, ranked_search,
    repeated_lines, source_mix, token_store, toxicity_neighbours, whitening)
from strata.llm.tables import saved
from strata.workspace import new_run_dir, read_feed


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as an ORC store, read it back and check each document's ids and place."""
    path = new_run_dir(spark, "token-store")
    token_store.write_token_store(read_feed(spark, sf_dir, "documents"), path, _tokenizer_file("byte_bpe_50k.json"))
    return token_store.with_checksums(token_store.read_token_store(spark, path))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents by merge replay, decode the ids, and digest both."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_feed(spark, sf_dir, "documents").select("doc_id", "text")
    return merge_replay.encode(docs, ranks, and_decode=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    docs = read_feed(spark, sf_dir, "documents")
    sizes = docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    return source_mix.plan_copies(saved(sizes, "document-sizes"), size="size").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = read_feed(spark, sf_dir, "documents").select("doc_id", "text")
    measured = saved(quality_votes.measure(docs).drop("text"), "quality-measures")
    return quality_votes.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def _fold(folds: int, of: int) -> Column:
    """Whether a document belongs to fold ``of`` by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == of, F.lit(False))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_feed(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language_filters.learn(docs.where(~_fold(5, 0)))
    return language_filters.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", _fold(5, 0).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_feed(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_feed(spark, sf_dir, "labels").select("doc_id", "toxic")
    index = toxicity_neighbours.learn(docs.join(labels.where(~_fold(3, 1)), "doc_id"))
    return toxicity_neighbours.score(docs, index).select(
        "doc_id", _fold(3, 1).alias("held_out"), "score", "predicted", "evidence")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose shingle sets overlap by 85 per cent or more."""
    return minhash_groups.near_duplicate_groups(read_feed(spark, sf_dir, "documents"), threshold=85)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.93 or more."""
    return embedding_graph.near_duplicate_vectors(read_feed(spark, sf_dir, "embeddings"), threshold=0.93)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them, beside a plain word-frequency score."""
    docs = read_feed(spark, sf_dir, "documents").select("doc_id", "text", (~_fold(5, 1)).alias("training"))
    return ngram_automaton.score_documents(docs).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses to others that hold them too, and a digest of what stays."""
    docs = read_feed(spark, sf_dir, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_feed(spark, sf_dir, "documents"), read_feed(spark, sf_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding in whole numbers, whitened along its eight leading components, one row per component.

    ``deviation`` is NULL where it doesn't fit 64 bits.
    """
    whole = F.transform("embedding", lambda c: F.try_add(F.floor(1024 * c.cast("double")), F.lit(100_000)))
    vectors = read_feed(spark, sf_dir, "embeddings").select("vec_id", F.when(F.expr(whitening.FINITE), whole).alias("embedding"))
    model = whitening.learn(vectors, components=8)
    white = saved(whitening.whiten(vectors, model), "whitened-embeddings")
    n = F.lit(model.rows).cast("bigint")
    from_mean = F.zip_with("embedding", F.lit([int(s) for s in model.sums]).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(from_mean, F.lit(0).cast("bigint"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    shares = F.lit([float(v / model.total) for v in model.values]).cast("array<double>")
    components = len(model.values)
    error = 0.0
    if components:
        _, _, matrix = whitening.covariance(white.select(F.col("whitened").alias("embedding")), components)
        error = float(abs(matrix - np.eye(components)).max())
    return (white.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(shares, "place").alias("explained"), F.lit(error).alias("identity_error")))
