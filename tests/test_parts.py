"""Tables in parts: what a micro-batch reads, writes and leaves alone. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.changes import bag_changes
from strata.sources import tables
from strata.sources.files import stream_table
from strata.sources.parts import ROW_HASHES, PartTable, distinct_by_key, frequent_keys, row_hashes
from strata.streaming.silver import add_batch, append_unseen, label_facts_stream, merge_batch, merge_waiting, reduce_dimension, upsert_dimension_stream
from tests.test_plans import plan

DAY = dt.date(2025, 3, 1)
CUSTOMERS = "id bigint, name string, ingestion_date date"


def test_one_customer_rewrites_one_part_and_a_replay_nothing(spark, scratch):
    table = PartTable(spark, f"{scratch}/dim", hidden=("ingestion_date",))
    rows = spark.createDataFrame([(i, "a", DAY) for i in range(200)], CUSTOMERS)
    table.create(rows.schema)
    merge_batch(table, rows, 1, "id", (), 8)
    before = table._newest()["parts"]
    assert len(before) == 8 and not table.superseded()
    merge_batch(table, spark.createDataFrame([(7, "b", DAY)], CUSTOMERS), 2, "id", (), 32)
    after = PartTable(spark, f"{scratch}/dim")._newest()["parts"]
    changed = [part for part in before if before[part] != after[part]]
    assert len(changed) == 1 and len(after) == 8 and len(table.superseded()) == 1
    assert {r.id: r.name for r in table.read().collect()} == {i: "b" if i == 7 else "a" for i in range(200)}
    assert table.is_done(rows, 2) and not table.is_done(rows, 3)
    with pytest.raises(ValueError, match="don't belong together"):
        table.is_done(rows, 1)


def test_many_small_batches_rewrite_a_dimension_a_few_times(spark, scratch):
    table = PartTable(spark, f"{scratch}/dim", hidden=("ingestion_date",), merge=lambda rows: reduce_dimension(rows, keep_day=True))
    table.create(spark.createDataFrame([], CUSTOMERS).schema)
    merges, expected = 0, {}
    for version in range(1, 13):
        day = DAY + dt.timedelta(version)
        new = {i: f"{version}" for i in (*range(20), 100 + version)}
        before = {part: table._newest()["parts"][part] for part in table.parts() if part not in table.waiting()}
        add_batch(table, spark.createDataFrame([(i, name, day) for i, name in new.items()], CUSTOMERS), version, "id", (), 4)
        merges += any(table._newest()["parts"].get(part) != folder for part, folder in before.items()) or not before
        expected |= new
        assert {r.id: r.name for r in table.read().collect()} == expected and table.read().count() == len(expected)
    assert merges == 3 and len(table.waiting()) == 5
    merge_waiting(table, "id", (), 4)
    assert not table.waiting() and len(table.parts()) == 4 and table.version() == 12
    assert {r.id: r.name for r in PartTable(spark, f"{scratch}/dim").read().collect()} == expected


def test_dimension_goes_on_after_bronze_gains_a_column(spark, scratch):
    tables.ensure_database(spark, "growth_test", f"{scratch}/db")
    day2 = DAY + dt.timedelta(1)

    def run():
        stream = stream_table(spark, f"{scratch}/bronze", schema=spark.read.option("mergeSchema", "true").parquet(f"{scratch}/bronze").schema)
        upsert_dimension_stream(spark, stream, f"{scratch}/dim", f"{scratch}/ck", "growth_test.customers")
        return sorted(map(tuple, spark.table("growth_test.customers").collect()))

    spark.createDataFrame([(1, "a", DAY), (2, "b", DAY)], CUSTOMERS).write.parquet(f"{scratch}/bronze")
    assert run() == [(1, "a"), (2, "b")]
    spark.createDataFrame([(2, "c", day2, "X")], f"{CUSTOMERS}, residence string").write.mode("append").parquet(f"{scratch}/bronze")
    for _ in range(2):
        assert run() == [(1, "a", None), (2, "c", "X")]
    assert spark.table("growth_test.customers").columns == ["id", "name", "residence"]


def test_repeated_rows_are_reduced_before_they_are_shuffled(spark, scratch):
    rows = spark.range(0, 30_000, 1, 8).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id"))
    table = PartTable(spark, scratch, hidden=ROW_HASHES)
    empty = rows.where("false")
    table.create(empty.select("*", *row_hashes(empty)).schema)
    append_unseen(table, rows.distinct(), 1)
    append_unseen(table, rows.distinct(), 2)
    assert table.read().count() == rows.distinct().count() == 20_001
    # The exchange carries one copy per task of the row that makes up a third of the input.
    plan = rows.distinct()._jdf.queryExecution().executedPlan().toString()
    assert plan.index("HashAggregate") < plan.index("Exchange") < plan.rindex("HashAggregate")


def test_hashes_tell_null_from_missing_and_other_places(spark):
    schema = "a string, b string, c struct<x:string,y:string>, d array<string>, e double"
    nan = float("nan")
    rows = [(None, "1", None, None, 0.0), ("1", None, None, None, 0.0), (None, None, ("1", None), None, 0.0), (None, None, (None, "1"), None, 0.0),
            (None, None, None, ["1", None], nan), (None, None, None, [None, "1"], nan), (None, None, None, ["1", None], nan)]
    frame = spark.createDataFrame(rows, schema)
    assert frame.select(*row_hashes(frame)).distinct().count() == 6
    wider = frame.select("e", *"dcba", F.lit(None).cast("string").alias("later"))
    assert frame.select(*row_hashes(frame)).exceptAll(wider.select(*row_hashes(wider))).count() == 0


def test_labels_come_from_reports_that_land_during_the_run(spark, scratch):
    facts = ("id bigint, transaction_date string, oldBalanceOrig double, newBalanceOrig double, oldBalanceDest double, "
             "newBalanceDest double, ingestion_date date")
    reports = "id bigint, is_fraud double, report_date string, reporter string, case_ref string, ingestion_date date"
    date = "03-01-2025 00:00:00"

    def land(ids, reported):
        spark.createDataFrame([(i, 1.0, date, "r", "c", DAY) for i in reported], reports).write.mode("append").parquet(f"{scratch}/reports")
        spark.createDataFrame([(i, date, 0.0, 0.0, 0.0, 0.0, DAY) for i in ids], facts).write.mode("append").parquet(f"{scratch}/facts")

    land([1, 2], [1])
    steps = [([2, 3, 4], [2, 3])]

    def more():
        return bool(steps) and (land(*steps.pop()) or True)

    silver = label_facts_stream(spark, stream_table(spark, f"{scratch}/facts"), f"{scratch}/reports", f"{scratch}/silver",
                                f"{scratch}/ck", trigger="1 second", more=more)
    assert sorted((r.id, r.is_fraud) for r in silver.read().collect()) == [(1, 1.0), (2, None), (3, 1.0), (4, None)]
    seen = []
    for _ in range(2):  # a follower gets every row once
        silver.follow(lambda rows, _: seen.extend(r.id for r in rows.collect()), "follower", f"{scratch}/follower")
    assert sorted(seen) == [1, 2, 3, 4]


def test_copies_within_a_batch_are_reduced_by_the_hashes_that_find_known_rows(spark, scratch):
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, float("nan"), "a"), (2, float("nan"), "a"), (1, 0.0, "a")], "id int, x double, s string")
    table = PartTable(spark, f"{scratch}/facts", hidden=ROW_HASHES)
    append_unseen(table, rows, 1)
    append_unseen(table, rows.union(spark.createDataFrame([(3, 1.0, "b"), (3, 1.0, "b")], rows.schema)), 2)
    assert sorted((r.id, r.s) for r in table.read().collect()) == [(1, "a"), (1, "a"), (2, "a"), (3, "b")]


def test_copies_of_a_frequent_key_are_reduced_and_unknown_rows_appended_once(spark, scratch):
    rows = spark.createDataFrame([(7, "a")] * 300 + [(7, "b")] + [(i, "a") for i in range(100, 400)] * 2, "id bigint, memo string")
    hot, _ = frequent_keys(rows, "id")
    assert hot == [7]
    for keys in (hot, []):
        found = sorted(map(tuple, distinct_by_key(rows, keys).select("id", "memo").collect()))
        assert found == sorted(map(tuple, rows.distinct().collect())) and len(found) == 302
    table = PartTable(spark, f"{scratch}/facts", hidden=ROW_HASHES)
    for version in (1, 2):
        append_unseen(table, rows if version == 2 else rows.where("id < 200"), version, key="id")
    assert table.read().count() == 302


def test_stored_tables_are_compressed_well(spark, scratch):
    table = PartTable(spark, f"{scratch}/packed")
    table.commit(spark.range(3), F.lit("all"), 1)
    assert all("zstd" in file for file in tables.list_files(spark, f"{scratch}/packed/data"))


def test_changes_between_two_tables(spark):
    schema = "id bigint, memo string"
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], schema)
    after = spark.createDataFrame([(1, "a"), (2, None), (3, "d"), (3, "d")], schema)
    for many in (1, 60):  # with few rows every key is a frequent one
        others = spark.range(10, 10 + 10 * many).selectExpr("id", "'same' AS memo")
        changes = bag_changes(before.union(others), after.union(others))
        assert plan(changes).count("Exchange hashpartitioning") == 1
        assert sorted(map(tuple, changes.collect())) == [("added", 2, 3, "d"), ("removed", 1, 1, "a"), ("removed", 1, 3, "c")]
