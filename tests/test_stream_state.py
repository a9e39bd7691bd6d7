"""State of streams that follow many small deliveries. All rows are made up for the tests."""

import datetime

from strata.plans.steps import distinct_transaction_stream

SCHEMA = ("id bigint, customer_id bigint, type string, amount double, countryOrig string, countryDest string, "
          "transaction_date string, memo string, ingestion_date date")


def test_deduplication_keeps_few_state_partitions_and_its_state_over_runs(spark, scratch):
    row = (1, 7, "PAYMENT", 0.0, "FRA", None, "01-01-2025 00:00:00", "")
    other = row[:-1] + (None,)
    days = [datetime.date(2025, 1, day) for day in (1, 2, 3)]

    def deliver(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/bronze")

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        deliver(row + (days[0],), row + (days[0],))
        assert distinct_transaction_stream(spark, f"{scratch}/bronze", scratch).count() == 1
        deliver(row + (days[1],), other + (days[1],))
        deliver(other + (days[2],))
        got = distinct_transaction_stream(spark, f"{scratch}/bronze", scratch, max_files_per_trigger=1).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r.id, r.memo) for r in got if r.memo is not None) == [(1, "")] and len(got) == 2
    with open(f"{scratch}/dedup.checkpoint/offsets/0", encoding="utf-8") as log:
        assert f'"spark.sql.shuffle.partitions":"{spark.sparkContext.defaultParallelism}"' in log.read()
