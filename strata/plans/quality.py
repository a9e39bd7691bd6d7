"""Data-quality and reconciliation reports over the feeds and silver tables.

They make the pipeline's silent behaviours visible: rows the cleaner drops,
transactions that never reach gold, redeliveries, contradicting fraud
reports, ambiguous country codes, late arrivals and labels that came too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import is_marker_or_null, parse_text_timestamp, utc_date
from strata.operators.clean import AUDIT_COLUMN, clean_records, date_columns, drop_marker_rows
from strata.operators.enrich import REPORT_COLUMNS, balance_deltas, hot_keys, skew_split_join
from strata.plans import medallion as M
from strata.plans import steps
from strata.sources.parts import ROW_HASHES, frequent_keys, row_hashes
from strata.streaming.silver import clean_reports, silver_facts
from strata.workspace import read_feed

# Feeds whose rows are dimension versions: a date that fails to parse removes the row.
DIMENSION_FEEDS = ("country_codes", "bank_customers")
FEEDS = ("country_codes", "bank_customers", "bank_transactions", "fraud_reports")
# A transaction arriving more than this many days after it happened counts as late.
LATE_AFTER_DAYS = 7


def cleaning_loss(df: DataFrame, feed: str, dimension: bool) -> DataFrame:
    """One row describing how many rows of ``df`` the cleaner removes and why."""
    body = df.drop(AUDIT_COLUMN)
    any_marker, any_null = is_marker_or_null(body)
    dates = [c for c in date_columns(body) if isinstance(body.schema[c].dataType, T.StringType)]
    bad_date = F.lit(False)
    if dimension:
        for c in dates:
            bad_date = bad_date | parse_text_timestamp(F.col(c)).isNull()
    flagged = df.select(any_marker.alias("m"), any_null.alias("n"), bad_date.alias("b"))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(F.col("m"), 1)).alias("marker_rows"),
        F.count(F.when(F.col("n"), 1)).alias("null_rows"),
        F.count(F.when(~F.col("m") & ~F.col("n") & F.col("b"), 1)).alias("bad_date_rows"),
        F.count(F.when(~F.col("m") & ~F.col("n") & ~F.col("b"), 1)).alias("_survivors"),
    ).withColumn("feed", F.lit(feed))
    kind = "dimension" if dimension else "fact"
    output = clean_records(df, nulls="drop", kind=kind).agg(F.count(F.lit(1)).alias("output_rows")) \
        .withColumn("feed", F.lit(feed))
    return counts.join(output, on="feed").select(
        "feed", "input_rows", "marker_rows", "null_rows", "bad_date_rows",
        (F.col("_survivors") - F.col("output_rows")).alias("duplicate_rows"), "output_rows")


def cleaning_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: input rows, rows removed as markers, NULL rows, bad dates, duplicates."""
    parts = [cleaning_loss(read_feed(spark, tables_dir, f), f, f in DIMENSION_FEEDS) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_references(silver: DataFrame, countries: DataFrame, customers: DataFrame, hot_customers=None) -> DataFrame:
    """Silver rows with at least one failed lookup, and which ones failed. ``hot_customers`` are counted if not given."""
    codes = countries.select(F.col("alpha3_code").alias("_code")).distinct()
    ids = customers.select(F.col("id").alias("_cid")).distinct()
    o = codes.select(F.col("_code").alias("_o"))
    d = codes.select(F.col("_code").alias("_d"))
    t = silver.select("id", "customer_id", "countryOrig", "countryDest")
    t = skew_split_join(t, ids, "customer_id", "_cid", "left", hot=hot_customers, spread_by=["id"])
    t = t.join(o, t["countryOrig"] == o["_o"], "left")
    t = t.join(d, t["countryDest"] == d["_d"], "left")
    flags = t.select("id", "customer_id", "countryOrig", "countryDest",
                     F.col("_o").isNull().alias("unknown_origin"),
                     F.col("_d").isNull().alias("unknown_destination"),
                     F.col("_cid").isNull().alias("unknown_customer"))
    return flags.where(F.col("unknown_origin") | F.col("unknown_destination") | F.col("unknown_customer"))


def silver_batch(spark: SparkSession, tables_dir: str, nulls: str = "drop") -> DataFrame:
    """Batch form of silver transactions over the feed tables (one run over all deliveries)."""
    return silver_facts(read_feed(spark, tables_dir, "bank_transactions"),
                        read_feed(spark, tables_dir, "fraud_reports"), nulls)


def unmatched_reference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver transactions that never reach gold, with the failed reference."""
    return unmatched_references(silver_batch(spark, tables_dir),
                                steps.countries_dimension(spark, tables_dir),
                                steps.customers_dimension(spark, tables_dir),
                                hot_keys(read_feed(spark, tables_dir, "bank_transactions"), "customer_id", 0.01))


def duplicate_deliveries(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys delivered more than once: deliveries, distinct versions, first and last day."""
    body = [c for c in df.columns if c != AUDIT_COLUMN]
    versions = df.groupBy(*body).agg(F.count(F.lit(1)).alias("_n"),
                                     F.min(AUDIT_COLUMN).alias("_first"),
                                     F.max(AUDIT_COLUMN).alias("_last"))
    per_key = versions.groupBy(key).agg(
        F.sum("_n").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_delivery"), F.max("_last").alias("last_delivery"))
    return per_key.where(F.col("deliveries") > 1)


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions delivered more than once and whether the copies agree."""
    return duplicate_deliveries(read_feed(spark, tables_dir, "bank_transactions"))


def conflicting_reports(reports: DataFrame) -> DataFrame:
    """Ids with both a fraud and a cleared clean report."""
    out = reports.groupBy("id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("is_fraud") != 0, 1)).alias("fraud_reports"),
        F.count(F.when(F.col("is_fraud") == 0, 1)).alias("cleared_reports"),
        F.min("report_date").alias("first_report"), F.max("report_date").alias("last_report"))
    return out.where((F.col("fraud_reports") > 0) & (F.col("cleared_reports") > 0))


def conflicting_fraud_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose cleaned fraud reports disagree."""
    return conflicting_reports(clean_reports(read_feed(spark, tables_dir, "fraud_reports")))


def code_conflicts(countries: DataFrame) -> DataFrame:
    """Three-letter codes held by two or more dimension rows.

    The lists are per code over the (small, bounded) country dimension.
    """
    out = countries.groupBy("alpha3_code").agg(
        F.count(F.lit(1)).alias("ids"),
        F.sort_array(F.collect_list("numeric_code")).alias("numeric_codes"),
        F.sort_array(F.collect_list("country")).alias("names"))
    return out.where(F.col("ids") >= 2)


def country_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes that would multiply gold rows in the country joins."""
    return code_conflicts(steps.countries_dimension(spark, tables_dir))


def arrival_profile(transactions: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    happened = utc_date(parse_text_timestamp(F.col("transaction_date")))
    late = F.datediff(F.col(AUDIT_COLUMN), happened)
    rows = transactions.select(AUDIT_COLUMN, late.alias("days_late"))
    return rows.groupBy(AUDIT_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"), F.count("days_late").alias("dated_rows"),
        F.max("days_late").cast("int").alias("max_days_late"),
        F.count(F.when(F.col("days_late") > late_after_days, 1)).alias("late_rows"))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: how late transactions arrive relative to when they happened."""
    return arrival_profile(read_feed(spark, tables_dir, "bank_transactions"))


def first_arrivals(clean: DataFrame, key: str = "id") -> DataFrame:
    """Each distinct clean row once, with the day it was first delivered.

    The rows are dealt out by ``key``, so a join by it that follows needs no further shuffle. Only if some key has much of all
    rows are copies reduced before.
    """
    body = [c for c in clean.columns if c != AUDIT_COLUMN]
    hot, _ = frequent_keys(clean, key)
    rows = clean if hot else clean.repartition(key)
    return rows.groupBy(*body).agg(F.min(AUDIT_COLUMN).alias(AUDIT_COLUMN))


def clean_with_day(df: DataFrame, kind: str = "fact", nulls: str = "drop") -> DataFrame:
    return clean_records(df, nulls=nulls, kind=kind, keep_audit=True, dedup=False)


def daily_silver(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Silver as daily runs leave it: each distinct clean transaction, processed on
    the day it first arrived, labelled only with reports delivered by that day."""
    txn = first_arrivals(clean_with_day(transactions)).withColumnRenamed(AUDIT_COLUMN, "_txn_day")
    rep = first_arrivals(clean_with_day(reports)).withColumnRenamed(AUDIT_COLUMN, "_rep_day") \
        .withColumnRenamed("id", "_rid")
    joined = txn.join(rep, (txn["id"] == rep["_rid"]) & (rep["_rep_day"] <= txn["_txn_day"]), "left")
    cols = [c for c in txn.columns if c != "_txn_day"] + list(REPORT_COLUMNS)
    return balance_deltas(joined.select(*cols, "_txn_day"))


def report_gaps(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Ids first processed with no report, for which a fraud report exists."""
    txn = clean_with_day(transactions).groupBy("id") \
        .agg(F.min(AUDIT_COLUMN).alias("txn_ingestion_date"))
    rep = clean_with_day(reports).groupBy("id").agg(
        F.min(AUDIT_COLUMN).alias("_any_day"),
        F.min(F.when(F.col("is_fraud") != 0, F.col(AUDIT_COLUMN))).alias("report_ingestion_date"))
    j = txn.join(rep, "id")
    gap = j.where(F.col("report_ingestion_date").isNotNull()
                  & (F.col("_any_day") > F.col("txn_ingestion_date")))
    return gap.select("id", "txn_ingestion_date", "report_ingestion_date",
                      F.datediff("report_ingestion_date", "txn_ingestion_date").cast("int").alias("days_late"))


def late_report_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions left unlabelled in silver because their report came later."""
    return report_gaps(read_feed(spark, tables_dir, "bank_transactions"),
                       read_feed(spark, tables_dir, "fraud_reports"))


def backfill_reports(silver: DataFrame, reports: DataFrame, key: str = "id") -> DataFrame:
    """Relabel silver rows whose key has clean reports not yet applied.

    Affected keys are those of report rows missing from silver (a null-safe
    anti join on the key and the report columns). Their rows are rebuilt as
    one row per matching report; every other row is kept as it is. Applying
    the backfill again finds no affected key and changes nothing. Silver is shuffled once, by the key.
    """
    rcols = list(REPORT_COLUMNS)
    applied = silver.select(key, *rcols).where(F.col(rcols[0]).isNotNull() | F.col(rcols[1]).isNotNull()
                                               | F.col(rcols[2]).isNotNull() | F.col(rcols[3]).isNotNull())
    r = reports.alias("r")
    a = applied.alias("a")
    cond = F.col(f"r.{key}") == F.col(f"a.{key}")
    for c in rcols:
        cond = cond & F.col(f"r.{c}").eqNullSafe(F.col(f"a.{c}"))
    affected = r.join(a, cond, "left_anti").select(key).distinct().withColumn("_late", F.lit(True))
    txn_cols = [c for c in silver.columns if c not in rcols]
    marked = silver.join(affected, key, "left").select("*", *row_hashes(silver.select(*txn_cols)))
    # Of a transaction that has several reports so far, one row is relabelled.
    copy = F.row_number().over(Window.partitionBy(key, "_late", *ROW_HASHES).orderBy(F.lit(1)))
    rows = marked.withColumn("_copy", copy).where(F.col("_late").isNull() | (F.col("_copy") == 1))
    new = reports.select(F.col(key).alias("_key"), *(F.col(c).alias(f"_new_{c}") for c in rcols))
    out = rows.join(new, (rows[key] == new["_key"]) & rows["_late"], "left")
    return out.select(*(F.when(F.col("_late"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in rcols else F.col(f"`{c}`")
                        for c in silver.columns))


def late_report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after daily runs, with late fraud reports applied by the backfill.

    The relabelled silver is written as a new snapshot version and gold is
    rebuilt from it, so gold labels become current without rerunning silver.
    """
    from strata.operators.enrich import gold_transactions
    from strata.sources.tables import SnapshotTable, replace_table
    layout = M.Layout.fresh(spark, "late_report_backfill")
    tx = read_feed(spark, tables_dir, "bank_transactions")
    rp = read_feed(spark, tables_dir, "fraud_reports")
    table = SnapshotTable(spark, layout.data(M.SILVER_TRANSACTIONS), layout.table(M.SILVER_TRANSACTIONS))
    start = table.write(daily_silver(tx, rp).drop("_txn_day"), 0)
    filled = table.write(backfill_reports(start, clean_reports(rp)), 1)
    replace_table(spark, layout.table(M.GOLD),
                  gold_transactions(filled, steps.customers_dimension(spark, tables_dir),
                                    steps.countries_dimension(spark, tables_dir)))
    return filled.select("id", "customer_id", "amount", "is_fraud", "report_date", "reporter", "case_ref")


def version_history(customers: DataFrame, key: str = "id", sequence=("last_update_date",)) -> DataFrame:
    """Every distinct clean version of each key with its validity interval.

    A version is valid from the day of its delivery until the next different one (``valid_to`` NULL for the current
    one; equal days give an empty interval), so a version that returns opens a new interval. Versions of one day are
    ordered by ``sequence``, then the remaining columns; the last of all is current. The window is per key over its
    few deliveries.
    """
    clean = clean_with_day(customers, kind="dimension").distinct()
    body = [c for c in clean.columns if c not in (key, AUDIT_COLUMN)]
    rest = [c for c in body if c not in sequence]
    w = Window.partitionBy(key).orderBy(AUDIT_COLUMN, *sequence, *rest)
    changed = clean.withColumn("_same", F.struct(*body).eqNullSafe(F.lag(F.struct(*body)).over(w))).where(~F.col("_same"))
    following = F.lead(AUDIT_COLUMN).over(w)
    return changed.select(key, *body, F.col(AUDIT_COLUMN).alias("valid_from"), F.row_number().over(w).alias("version"),
                          following.alias("valid_to"), (F.lead(F.lit(True)).over(w).isNull()).alias("is_current"))


def customer_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of customer versions from the bronze customer feed."""
    return version_history(read_feed(spark, tables_dir, "bank_customers"))


# Balances and amounts are in hundredths, so a larger gap is no rounding error.
GAP_TOLERANCE = 0.005


def balance_gaps(transactions: DataFrame) -> DataFrame:
    """``id``, ``type`` and how far each balance change is from the amount; a gap that cannot be computed is NULL."""
    unknown = F.lit(None).cast("double")
    rows = balance_deltas(drop_marker_rows(transactions, nulls="keep"))
    return rows.select("id", "type", F.nanvl(F.abs(F.col("diffOrig") + F.col("amount")), unknown).alias("origin_gap"),
                       F.nanvl(F.abs(F.col("diffDest") - F.col("amount")), unknown).alias("destination_gap"))


def balance_anomalies(gaps: DataFrame) -> DataFrame:
    """Per type: transactions, those with an anomalous gap, those that could not be checked, and the largest gaps.

    Redelivered ids count once per type, by an aggregate per id before the one per type.
    """
    sides = {"origin": F.col("origin_gap"), "destination": F.col("destination_gap")}
    per = gaps.groupBy("type", "id").agg(
        *(F.max(F.when(gap > GAP_TOLERANCE, gap)).alias(side) for side, gap in sides.items()),
        F.max(F.col("origin_gap").isNull() | F.col("destination_gap").isNull()).alias("unchecked"))
    return per.groupBy("type").agg(
        F.count(F.lit(1)).alias("transactions"), F.count("origin").alias("origin_anomalies"),
        F.count("destination").alias("destination_anomalies"), F.count(F.coalesce("origin", "destination")).alias("anomalies"),
        F.count_if("unchecked").alias("unchecked"), F.max("origin").alias("largest_origin_gap"),
        F.max("destination").alias("largest_destination_gap"))


def balance_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose balance changes disagree with their amount, per type; they are kept in a table of their own."""
    from strata.sources.tables import SnapshotTable
    layout = M.Layout.fresh(spark, "balance_anomalies")
    gaps = balance_gaps(read_feed(spark, tables_dir, "bank_transactions"))
    anomalous = (F.col("origin_gap") > GAP_TOLERANCE) | (F.col("destination_gap") > GAP_TOLERANCE)
    SnapshotTable(spark, layout.data("balance_anomalies"), layout.table("balance_anomalies")).write(gaps.where(anomalous), 0)
    return balance_anomalies(gaps)
