"""Streamed results do not depend on how the input is split into files and micro-batches."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.sources.files import stream_table
from strata.streaming import bronze as B
from strata.streaming.silver import label_facts_stream, silver_facts, upsert_dimension_stream, dimension_batch
from strata.workspace import read_feed
from tests.compare import diff, rows_of_df


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=6), st.integers(min_value=0, max_value=10_000))
def test_silver_stream_equals_batch_for_any_split(spark, sf0001, tmp_path_factory, parts, seed):
    base = str(tmp_path_factory.mktemp("split"))
    tx = read_feed(spark, sf0001, "bank_transactions")
    rp = read_feed(spark, sf0001, "fraud_reports")
    bucketed = tx.withColumn("_part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)))
    for p in range(parts):
        bucketed.where(F.col("_part") == p).drop("_part").write.mode("append").parquet(f"{base}/bronze")
    silver = label_facts_stream(spark, stream_table(spark, f"{base}/bronze", max_files_per_trigger=1), rp,
                                f"{base}/silver", f"{base}/silver.ck")
    got = rows_of_df(silver.read())
    want = rows_of_df(silver_facts(tx, rp))
    assert not diff(got, want), diff(got, want)


def test_dimension_stream_equals_batch_with_one_file_per_batch(spark, sf0001, tmp_path):
    base = str(tmp_path)
    cust = read_feed(spark, sf0001, "bank_customers")
    days = sorted(r[0] for r in cust.select("ingestion_date").distinct().collect())
    for d in days:
        cust.where(F.col("ingestion_date") == F.lit(d)).coalesce(1).write.mode("append").parquet(f"{base}/bronze")
    table = upsert_dimension_stream(spark, stream_table(spark, f"{base}/bronze", max_files_per_trigger=1),
                                    f"{base}/silver", f"{base}/silver.ck", sequence=["last_update_date"])
    got = rows_of_df(table.read())
    want = rows_of_df(dimension_batch(cust, sequence=["last_update_date"]))
    assert not diff(got, want), diff(got, want)


def test_csv_semicolon_and_doubled_quotes_round_trip(spark, tmp_path):
    land = f"{tmp_path}/landing/2025-02-01"
    os.makedirs(land)
    with open(f"{land}/a.csv", "w", encoding="utf-8") as fh:
        # Made-up rows: a quoted newline, a doubled quote and a semicolon inside quotes.
        fh.write('code;note\nA;"say ""hi"""\nB;"two\nlines"\nC;"x;y"\n')
    B.ingest_csv(spark, f"{tmp_path}/landing", f"{tmp_path}/bronze", f"{tmp_path}/bronze.ck", delimiter=";")
    got = {r.code: r.note for r in spark.read.parquet(f"{tmp_path}/bronze").collect()}
    assert got == {"A": 'say "hi"', "B": "two\nlines", "C": "x;y"}
