"""Results that must not depend on the order or the split of deliveries. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans.landing import malformed_json_lines
from strata.plans.quality import version_history
from strata.sources import tables
from strata.sources.files import stream_table
from strata.streaming.bronze import ingest_json
from strata.streaming.reports import hourly_volume_stream
from strata.streaming.silver import dimension_batch, upsert_dimension_stream

DAY = dt.date(2025, 3, 1)


def _days(spark, path, rows, schema):
    """One file per row, written in the given order, so each becomes a micro-batch of its own."""
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)
    return stream_table(spark, path, max_files_per_trigger=1)


def test_late_older_delivery_does_not_replace_a_newer_one(spark, scratch):
    rows = [(1, "new", DAY + dt.timedelta(2)), (1, "old", DAY), (2, "only", DAY)]
    schema = "id bigint, name string, ingestion_date date"
    stream = _days(spark, f"{scratch}/in", rows, schema)
    table = upsert_dimension_stream(spark, stream, f"{scratch}/out", f"{scratch}/ck")
    batch = dimension_batch(spark.createDataFrame(rows, schema))
    assert table.read().columns == ["id", "name"]
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, batch.collect())) == [(1, "new"), (2, "only")]


def test_hourly_volume_counts_rows_after_a_future_date(spark, scratch):
    noon = dt.datetime(2025, 3, 1, 12)
    rows = [(noon, 1.0, None), (noon + dt.timedelta(3650), 2.0, 1.0), (noon, 4.0, 1.0), (noon - dt.timedelta(90), 8.0, 0.0)]
    stream = _days(spark, f"{scratch}/in", rows, "transaction_date timestamp, amount double, is_fraud double")
    got = hourly_volume_stream(spark, stream, f"{scratch}/out", f"{scratch}/ck").orderBy("window_start").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 8.0, 0), (2, 5.0, 1), (1, 2.0, 1)]


def test_a_version_that_returns_is_current_again(spark):
    rows = [(1, name, "x", DAY + dt.timedelta(i)) for i, name in enumerate("ABA")]
    history = version_history(spark.createDataFrame(rows, "id bigint, name string, last_update_date string, ingestion_date date")
                              .withColumn("last_update_date", F.lit("01-01-2025 00:00:00")))
    assert [(r.name, r.is_current) for r in history.orderBy("version").collect()] == [("A", False), ("B", False), ("A", True)]


def test_only_single_json_objects_are_well_formed(spark):
    good = ['{"a":1}', ' {"a": {"b": [1, null]}} ', "{}", "", '\t{"a":1}\t', " \t"]
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":NaN}', "[1]", '{"a":', "7", '{"a":1}]', '{"a":1}] x', '{"a":1}}', '{"a":1}}]', '{"a":1}]}']
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(good + bad)], "file_name string, line_no int, line string")
    assert {r.line for r in malformed_json_lines(lines).collect()} == set(bad)


def test_json_structs_may_gain_fields_and_clean_files_have_a_corrupt_column(spark, scratch):
    import os
    for day, line in (("2025-03-01", '{"id": 1, "device": {"os": "a"}}'), ("2025-03-02", '{"id": 2, "device": {"os": "b", "app": "c"}}')):
        os.makedirs(f"{scratch}/land ing/{day}")
        with open(f"{scratch}/land ing/{day}/x.json", "w") as f:
            f.write(line + "\n")
        ingest_json(spark, f"{scratch}/land ing", f"{scratch}/bronze", f"{scratch}/ck")
    rows = spark.read.option("mergeSchema", "true").parquet(f"{scratch}/bronze")
    assert "_corrupt_record" in rows.columns
    assert sorted((r.id, r.device.os, r.device.app) for r in rows.collect()) == [(1, "a", None), (2, "b", "c")]


def test_partitioned_tables_keep_rows_and_schema(spark, scratch):
    database = "partition_test"
    tables.ensure_database(spark, database, f"{scratch}/db")
    rows = spark.createDataFrame([(1, "07"), (2, "08")], "id bigint, part string")
    tables.ensure_table(spark, f"{database}.made", rows.schema, f"{scratch}/made", ["part"])
    assert spark.table(f"{database}.made").dtypes == rows.dtypes and spark.table(f"{database}.made").count() == 0
    for _ in range(2):
        out = tables.replace_table(spark, f"{database}.put", rows, ["part"], f"{scratch}/db")
    assert out.dtypes == rows.dtypes and sorted(map(tuple, out.collect())) == [(1, "07"), (2, "08")]
