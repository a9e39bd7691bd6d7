"""Every stage of the corpus pipeline on rows with NULLs, repeats and columns that clash with its own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id bigint, source string, lang string, text string, score string, kept string, size string, passed_0 string"
PASSED = ("a", "b", "c", "d")


def sentence(seed: int, words: int = 60) -> str:
    """A made-up clean text."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeilmnorstu", k=pick.randint(3, 8))) + (". The" if i % 12 == 11 else "")
                    for i in range(words)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 0) for i in range(40)] + [(None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def rows():
    clean = [(i, ("web", "books", None)[i % 3], "en", sentence(i), *PASSED) for i in range(40)]
    return clean + [
        clean[5],  # a repeated row
        (100, "web", None, clean[7][3] + " More.", *PASSED),  # a near copy
        (None, "web", "en", sentence(900), *PASSED), (None, "web", "en", sentence(900), *PASSED),  # no id
        (101, None, None, None, None, None, None, None), (102, "web", "en", "", *PASSED),
        (103, "books", "en", " ".join(sentence(i) for i in range(1000, 1400)), *PASSED)]


def test_odd_rows_pass_through_every_stage(spark, tables, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns, name
        assert out.where("score <> 'a' or kept <> 'b' or size <> 'c' or passed_0 <> 'd'").count() == 0, name
        kept[name] = sorted((row.doc_id for row in out.collect()), key=lambda i: (i is None, i))
        docs = spark.createDataFrame(out.collect(), COLUMNS)
    clean = [*range(40), 103]
    assert set(clean) <= set(kept["toxicity"])
    assert kept["quality rules"] == sorted([*clean, 5, 100]) + [None, None]  # empty texts go
    assert kept["near duplicates"] == clean + [None, None]  # one row an id; rows without an id stay
    assert set(kept["source mix"]) <= set(clean) | {None}

    encoded = corpus_pipeline.encode(spark, spark.createDataFrame(rows, COLUMNS), tables)
    assert encoded.count() == len(rows)
    assert encoded.where(~F.col("round_trip")).count() == 0
    assert {row.doc_id for row in encoded.where("n_tokens = 0").collect()} == {101, 102}


def test_every_stage_takes_an_empty_table(spark, tables):
    docs = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0, name
