"""Multi-run streaming behaviour on small landing folders written by the tests.

All rows below are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from strata.sources import files as SF
from strata.sources.parts import PartTable
from strata.sources.tables import SnapshotTable
from strata.streaming import bronze as B
from strata.streaming.silver import label_facts_stream, upsert_dimension_stream


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


HEADER = "GHO (CODE),Display Value,YEAR (CODE),Comments\n"
TAGS = "#indicator+code,#value,,#note\n"


def test_csv_ingest_keeps_tag_row_rejects_other_header_and_reruns_empty(spark, scratch):
    land = f"{scratch}/landing"
    write(f"{land}/2025-01-01/a.csv", HEADER + TAGS + 'X1,"1,234",2020,"line one\nline ""two"""\nX2,,2021,\n')
    write(f"{land}/2025-01-02/b.csv", "Display Value,GHO (CODE),YEAR (CODE),Comments\nv,X3,2022,\n")
    target, ck = f"{scratch}/bronze", f"{scratch}/bronze.ck"
    res = B.ingest_csv(spark, land, target, ck)
    assert len(res.rejected_files) == 1 and res.rejected_files[0].endswith("b.csv")
    df = spark.read.parquet(target)
    assert df.columns == ["GHO_CODE", "Display_Value", "YEAR_CODE", "Comments", "ingestion_date"]
    rows = sorted(df.collect(), key=lambda r: r.GHO_CODE)
    assert [r.GHO_CODE for r in rows] == ["#indicator+code", "X1", "X2"]
    x1 = rows[1]
    assert x1.Display_Value == "1,234" and x1.Comments == 'line one\nline "two"'
    assert str(x1.ingestion_date) == "2025-01-01"
    B.ingest_csv(spark, land, target, ck)
    assert spark.read.parquet(target).count() == 3


def test_json_ingest_keeps_corrupt_lines_and_widens(spark, scratch):
    land = f"{scratch}/landing"
    write(f"{land}/2025-01-01/a.json", '{"id": 1, "amount": 2.5}\n{"id": 2, "amou\n')
    target, ck = f"{scratch}/bronze", f"{scratch}/bronze.ck"
    B.ingest_json(spark, land, target, ck, table=None)
    write(f"{land}/2025-04-01/b.json", '{"id": 3, "amount": 1.0, "fee (usd)": 0.5}\n')
    B.ingest_json(spark, land, target, ck)
    df = spark.read.option("mergeSchema", "true").parquet(target)
    got = {r.id: (r.fee_usd, r._corrupt_record) for r in df.collect()}
    assert got[1] == (None, None) and got[3] == (0.5, None)
    assert got[None][1].startswith('{"id": 2')


def test_json_type_conflict_fails_before_writing(spark, scratch):
    land = f"{scratch}/landing"
    write(f"{land}/2025-01-01/a.json", '{"id": 1, "n": 2}\n')
    target, ck = f"{scratch}/bronze", f"{scratch}/bronze.ck"
    B.ingest_json(spark, land, target, ck)
    write(f"{land}/2025-01-02/b.json", '{"id": 2, "n": "text"}\n')
    with pytest.raises(ValueError, match="refusing"):
        B.ingest_json(spark, land, target, ck)


def test_file_limit_gives_one_batch_per_file(spark, scratch):
    land = f"{scratch}/landing"
    for i in range(3):
        write(f"{land}/2025-01-0{i + 1}/f{i}.json", f'{{"id": {i}}}\n')
    res = B.ingest_json(spark, land, f"{scratch}/b1", f"{scratch}/b1.ck")
    assert len([b for b in res.batches if b["numInputRows"]]) == 1
    res = B.ingest_json(spark, land, f"{scratch}/b2", f"{scratch}/b2.ck", max_files_per_trigger=1)
    assert len([b for b in res.batches if b["numInputRows"]]) == 3


def _customers(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, country string, last_update_date string, "
                                       "ingestion_date date")


def test_dimension_upsert_last_delivery_wins_and_replay_is_stable(spark, scratch):
    src = f"{scratch}/bronze"
    d = __import__("datetime").date
    a = (1, "A", "X", "01-01-2025 00:00:00")
    b = (1, "B", "X", "01-02-2025 00:00:00")
    for day, row in ((d(2025, 1, 1), a), (d(2025, 1, 2), b), (d(2025, 1, 3), a)):
        _customers(spark, [row + (day,)]).write.mode("append").parquet(src)
    stream = SF.stream_table(spark, src, max_files_per_trigger=1)
    table = upsert_dimension_stream(spark, stream, f"{scratch}/silver", f"{scratch}/silver.ck",
                                    sequence=["last_update_date"])
    assert [r.name for r in table.read().collect()] == ["A"]
    stateful = upsert_dimension_stream(spark, SF.stream_table(spark, src, max_files_per_trigger=1),
                                       f"{scratch}/silver2", f"{scratch}/silver2.ck",
                                       sequence=["last_update_date"], stateful_dedup=True)
    assert [r.name for r in stateful.read().collect()] == ["B"]


def test_fact_dedup_across_runs_and_failure_reaches_caller(spark, scratch):
    src, reports = f"{scratch}/bronze", f"{scratch}/reports"
    d = __import__("datetime").date
    schema = ("id bigint, amount double, oldBalanceOrig double, newBalanceOrig double, "
              "oldBalanceDest double, newBalanceDest double, transaction_date string, ingestion_date date")
    bal = (10.0, 5.0, 0.0, 5.0)
    spark.createDataFrame([(1, 5.0, *bal, "01-01-2025 00:00:00", d(2025, 1, 1))], schema).write.parquet(src)
    spark.createDataFrame([(1, 1.0, "x", d(2025, 1, 1))],
                          "id bigint, is_fraud double, reporter string, ingestion_date date").write.parquet(reports)
    out, ck = f"{scratch}/silver", f"{scratch}/silver.ck"
    label_facts_stream(spark, SF.stream_table(spark, src), spark.read.parquet(reports), out, ck)
    spark.createDataFrame([(1, 5.0, *bal, "01-01-2025 00:00:00", d(2025, 1, 5))], schema).write.mode("append").parquet(src)
    label_facts_stream(spark, SF.stream_table(spark, src), spark.read.parquet(reports), out, ck)
    silver = PartTable(spark, out)
    first = silver.read().collect()
    assert len(first) == 1 and first[0].is_fraud == 1.0 and first[0].diffOrig == -5.0
    spark.createDataFrame([(2, 1.0, *bal, "01-01-2025 00:00:00", d(2025, 1, 6))], schema).write.mode("append").parquet(src)
    boom = lambda df: df.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("bad batch")).cast("bigint"))
                                    .otherwise(F.col("id")))
    with pytest.raises(Exception, match="bad batch"):
        label_facts_stream(spark, SF.stream_table(spark, src), spark.read.parquet(reports), out, ck,
                           before_sink=boom)
    label_facts_stream(spark, SF.stream_table(spark, src), spark.read.parquet(reports), out, ck)
    assert sorted(r.id for r in silver.read().collect()) == [1, 2]


def test_snapshot_table_replay_rewrites_only_its_version(spark, scratch):
    t = SnapshotTable(spark, f"{scratch}/t")
    t.write(spark.createDataFrame([(1,)], "id int"), 0)
    t.write(spark.createDataFrame([(1,), (2,)], "id int"), 1)
    t.write(spark.createDataFrame([(1,), (3,)], "id int"), 1)
    assert sorted(r.id for r in t.read().collect()) == [1, 3]
    assert t.read(below=1).count() == 1
