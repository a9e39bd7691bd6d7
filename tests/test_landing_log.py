"""Ingest runs that look only into files no earlier run has met. All rows are made up for the tests."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import types as T

from strata.sources.landed import LandingLog, merged_type
from strata.streaming import bronze
from strata.streaming.bronze import ingest_csv, ingest_json, ingest_json_batches, read_batches


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_rerun_opens_only_new_files(spark, scratch):
    land, args = f"{scratch}/land {{x}}", (f"{scratch}/bronze", f"{scratch}/ck")
    write(f"{land}/2025-01-01/a.json", '{"id": 1, "n": 1.5, "s": {"x": 1}, "t": "1"}\n')
    write(f"{land}/2025-01-01/b [1].json", '{"id": 2, "n": null}\n')
    assert ingest_json(spark, land.replace("{", "\\{").replace("}", "\\}"), *args).inspected_files == 2
    # A field without a value, whole numbers among fractions and numbers among texts keep their types.
    write(f"{land}/2025-01-02/c.json", '{"id": null, "n": 2, "s": {"y": "new"}, "t": 7, "late": true}\n')
    for want in (1, 0):
        assert ingest_json(spark, land.replace("{", "\\{").replace("}", "\\}"), *args).inspected_files == want
    rows = spark.read.option("mergeSchema", "true").parquet(args[0])
    assert sorted((r.n or 0, r.t, r.s and r.s.y, r.late) for r in rows.collect()) == [
        (0, None, None, None), (1.5, "1", None, None), (2.0, "7", "new", True)]


def test_csv_feed_gains_a_column_and_other_headers_stay_out(spark, scratch):
    land, args = f"{scratch}/land", (f"{scratch}/bronze", f"{scratch}/ck")
    write(f"{land}/2025-01-01/a.csv", "id,my name\n1,a\n")
    assert ingest_csv(spark, land, *args).inspected_files == 1
    write(f"{land}/2025-01-02/b.csv", "id,my name,home (code)\n2,b,X\n")
    write(f"{land}/2025-01-02/c.csv", "my name,id\nc,3\n")
    write(f"{land}/2025-01-02/d.csv", "id\n4\n")
    result = ingest_csv(spark, land, *args)
    assert result.inspected_files == 3 and sorted(f[-5:] for f in result.rejected_files) == ["c.csv", "d.csv"]
    write(f"{land}/2025-01-03/e.csv", "id,my name\n,e\n")  # an old layout, with a number missing
    assert ingest_csv(spark, land, *args).rejected_files == []
    rows = spark.read.option("mergeSchema", "true").parquet(args[0])
    assert sorted((r.my_name, r.id, r.home_code) for r in rows.collect()) == [("a", 1, None), ("b", 2, "X"), ("e", None, None)]
    log = LandingLog(spark, f"{args[1]}.landing").read()
    assert {(r.file_name[-5:], r.run, r.status) for r in log.collect()} == {
        ("a.csv", 1, "loaded"), ("b.csv", 2, "loaded"), ("c.csv", 2, "rejected"), ("d.csv", 2, "rejected"), ("e.csv", 3, "loaded")}


def test_stored_types_hold_narrower_values():
    whole, real, text = T.LongType(), T.DoubleType(), T.StringType()
    assert merged_type(real, whole) == real and merged_type(text, real) == text and merged_type(whole, real) == real
    assert merged_type(T.ArrayType(real), T.ArrayType(whole)) == T.ArrayType(real)


def test_rows_per_file_are_counted_without_reading_files_again(spark, scratch):
    for i in range(3):
        write(f"{scratch}/land/2025-01-0{i + 1}/{i}.json", '{"id": 1}\n' * (i + 1))
    schema = T.StructType().add("id", "long")
    ingest_json_batches(spark, f"{scratch}/land", f"{scratch}/out", f"{scratch}/log", f"{scratch}/ck", schema)
    log, rows = read_batches(spark, f"{scratch}/log")
    assert sorted(r.rows for r in log.collect()) == [1, 2, 3] and rows.count() == 6 and rows.columns == ["id", "ingestion_date"]


def test_tasks_can_share_a_bronze_file(spark, scratch, monkeypatch):
    monkeypatch.setattr(bronze, "ROW_GROUP", 100_000)
    spark.range(50_000).selectExpr("id", "uuid() AS memo").coalesce(1).write.json(f"{scratch}/landing/ingestion_date=2025-03-01")
    bronze.ingest_json(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ck")
    files = [pq.ParquetFile(file) for file in glob.glob(f"{scratch}/bronze/*.parquet")]
    assert sum(file.metadata.num_rows for file in files) == 50_000
    assert max(file.metadata.num_row_groups for file in files) > 1
