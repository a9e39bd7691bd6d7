"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

from strata.operators.clean import drop_marker_rows
from strata.operators.enrich import join_countries
from strata.operators.upsert import latest_per_key
from strata.plans import analytics
from strata.plans.quality import backfill_reports, daily_silver
from strata.streaming.silver import clean_reports, silver_facts
from strata.workspace import read_feed


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_marker_filter_reaches_the_parquet_scan(spark, sf0001):
    text = plan(drop_marker_rows(read_feed(spark, sf0001, "bank_transactions")))
    assert "PushedFilters: [IsNotNull(id)" in text
    assert "StringStartsWith(type,#)" in text


def test_version_choice_is_a_partial_hash_aggregate(spark, sf0001):
    df = latest_per_key(read_feed(spark, sf0001, "bank_customers"), "id", ["ingestion_date"])
    text = plan(df)
    assert "partial_max" in text and "Window" not in text


def test_country_dimension_is_broadcast_after_its_size_check(spark, sf0001):
    facts = read_feed(spark, sf0001, "bank_transactions")
    countries = read_feed(spark, sf0001, "country_codes")
    text = plan(join_countries(facts, countries))
    assert text.count("BroadcastHashJoin") == 2


def test_reports_over_gold_scan_the_transactions_once(spark, sf0001):
    text = plan(analytics.fraud_rate_by_type(spark, sf0001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert sum("oldBalanceOrig" in line for line in scans) == 1


def shuffles(df) -> int:
    return plan(df).count("Exchange hashpartitioning")


def test_silver_shuffles_transactions_once_for_copies_and_labels(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        transactions, reports = read_feed(spark, sf0001, "bank_transactions"), read_feed(spark, sf0001, "fraud_reports")
        alone = shuffles(clean_reports(reports))
        assert shuffles(silver_facts(transactions, reports)) == alone + 2
        assert shuffles(daily_silver(transactions, reports)) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_backfill_reads_whole_silver_rows_once(spark, scratch):
    schema = "id bigint, memo string, is_fraud double, report_date timestamp, reporter string, case_ref string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/silver")
    silver = spark.read.parquet(f"{scratch}/silver")
    reports = spark.createDataFrame([], silver.drop("memo").schema)
    scans = [line for line in plan(backfill_reports(silver, reports)).splitlines() if "FileScan" in line]
    assert len([line for line in scans if "memo#" in line]) == 1
