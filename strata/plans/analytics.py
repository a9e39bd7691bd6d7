"""Reports over the gold and silver tables.

Each ``*_report`` function takes a DataFrame (gold or silver) so it can run
on a published copy as well; the ``(spark, tables_dir)`` entry points compose
gold lazily over the feed tables, so unused columns are never joined. All are single hash aggregations with
partial aggregation before the shuffle, so a customer or country holding a
large share of rows is pre-aggregated in every task rather than gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.plans import medallion as M
from strata.plans import steps

# approx_count_distinct relative standard deviation: 1% keeps every group
# within the larger of 2 rows and 10% (about five standard deviations).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def _fraud_count(flag: str = "is_fraud"):
    return F.count(F.when(F.col(flag), 1))


def _rate(num: str, den: str):
    return (F.col(num) / F.col(den)).cast("double")


def fraud_rate_by_corridor_report(gold: DataFrame) -> DataFrame:
    out = gold.groupBy("countryOrig", "countryDest").agg(
        F.count(F.lit(1)).alias("transactions"),
        _fraud_count().alias("frauds"),
        F.sum("amount").alias("amount_total"),
        F.coalesce(F.sum(F.when(F.col("is_fraud"), F.col("amount"))), F.lit(0.0)).alias("fraud_amount"))
    return out.select("countryOrig", "countryDest", "transactions", "frauds",
                      _rate("frauds", "transactions").alias("fraud_rate"), "amount_total", "fraud_amount")


def fraud_rate_by_type_report(gold: DataFrame) -> DataFrame:
    out = gold.groupBy("type").agg(
        F.count(F.lit(1)).alias("transactions"), _fraud_count().alias("frauds"),
        F.sum("amount").alias("amount_total"), F.avg("amount").alias("mean_amount"))
    return out.select("type", "transactions", "frauds", _rate("frauds", "transactions").alias("fraud_rate"),
                      "amount_total", "mean_amount")


def fraud_rate_by_segment_report(gold: DataFrame) -> DataFrame:
    out = gold.groupBy("segment").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("transactions"),
        _fraud_count().alias("frauds"), F.sum("amount").alias("amount_total"))
    return out.select("segment", "customers", "transactions", "frauds",
                      _rate("frauds", "transactions").alias("fraud_rate"), "amount_total")


def daily_fraud_summary_report(gold: DataFrame) -> DataFrame:
    return gold.groupBy(utc_date(F.col("transaction_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), _fraud_count().alias("frauds"),
        F.sum("amount").alias("amount_total"), F.countDistinct("customer_id").alias("customers"))


def customer_risk_profile_report(gold: DataFrame) -> DataFrame:
    return gold.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), _fraud_count().alias("frauds"),
        F.sum("amount").alias("amount_total"), F.max("amount").alias("max_amount"),
        F.countDistinct("countryDest").alias("dest_countries"),
        F.min("transaction_date").alias("first_seen"), F.max("transaction_date").alias("last_seen"))


def top_customers_by_volume_report(gold: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest total amount (ties: smaller id first).

    Totals are aggregated per customer first; the top-n is then a bounded
    ``limit`` after a global sort of one row per customer.
    """
    per = gold.groupBy("customer_id").agg(
        F.sum("amount").alias("amount_total"), F.count(F.lit(1)).alias("transactions"),
        F.max("name").alias("name"), F.max("segment").alias("segment"))
    top = per.orderBy(F.col("amount_total").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("amount_total").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "name",
                      "segment", "amount_total", "transactions")


def approx_distinct_customers_by_country_report(gold: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return gold.groupBy("countryOrig").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
        F.count(F.lit(1)).alias("transactions"))


def amount_quantiles_by_type_report(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = silver.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def fraud_rate_by_corridor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds and amounts per origin/destination country pair."""
    return fraud_rate_by_corridor_report(M.gold_plan(spark, tables_dir))


def fraud_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds and amounts per transaction type."""
    return fraud_rate_by_type_report(M.gold_plan(spark, tables_dir))


def fraud_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, transactions and frauds per customer segment."""
    return fraud_rate_by_segment_report(M.gold_plan(spark, tables_dir))


def daily_fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, amount, frauds and customers per UTC day of the transaction."""
    return daily_fraud_summary_report(M.gold_plan(spark, tables_dir))


def customer_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity profile of each customer in gold."""
    return customer_risk_profile_report(M.gold_plan(spark, tables_dir))


def top_customers_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred customers with the largest total amount."""
    return top_customers_by_volume_report(M.gold_plan(spark, tables_dir))


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paying customers per origin country."""
    return approx_distinct_customers_by_country_report(M.gold_plan(spark, tables_dir))


def amount_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per type in silver."""
    return amount_quantiles_by_type_report(steps.silver_transactions(spark, tables_dir))


def corridor_fraud_trend_report(gold: DataFrame) -> DataFrame:
    """Weekly (Monday-start, UTC) volume and fraud rate per origin/destination pair.

    Rows without a transaction date are left out; a corridor appears in every
    week it has transactions.
    """
    day = utc_date(F.col("transaction_date"))
    rows = gold.where(F.col("transaction_date").isNotNull()).withColumn("week", F.date_trunc("week", day).cast("date"))
    out = rows.groupBy("countryOrig", "countryDest", "week").agg(
        F.count(F.lit(1)).alias("transactions"), _fraud_count().alias("frauds"),
        F.sum("amount").alias("amount_total"))
    return out.select("countryOrig", "countryDest", "week", "transactions", "frauds",
                      _rate("frauds", "transactions").alias("fraud_rate"), "amount_total")


def corridor_fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly fraud rate per corridor, to spot corridors turning risky."""
    return corridor_fraud_trend_report(M.gold_plan(spark, tables_dir))


def device_fraud_profile_report(gold: DataFrame) -> DataFrame:
    """Volume and fraud rate per device channel and operating system.

    A transaction without a device (or without one of its fields) forms its
    own group with NULL in that field.
    """
    out = gold.groupBy(F.col("device.channel").alias("channel"), F.col("device.os").alias("os")).agg(
        F.count(F.lit(1)).alias("transactions"), _fraud_count().alias("frauds"),
        F.sum("amount").alias("amount_total"))
    return out.select("channel", "os", "transactions", "frauds",
                      _rate("frauds", "transactions").alias("fraud_rate"), "amount_total")


def device_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per device channel and operating system in gold."""
    return device_fraud_profile_report(M.gold_plan(spark, tables_dir))


def report_latency_report(silver: DataFrame) -> DataFrame:
    """Per reporter: labelled silver rows and the days from transaction to report.

    Only rows with both dates count towards the day statistics; all labelled
    rows count in ``reports``.
    """
    rows = silver.where(F.col("reporter").isNotNull())
    days = F.datediff(utc_date(F.col("report_date")), utc_date(F.col("transaction_date")))
    out = rows.select("reporter", days.alias("_d")).groupBy("reporter").agg(
        F.count(F.lit(1)).alias("reports"), F.count("_d").alias("dated_reports"),
        F.avg("_d").alias("mean_days"), F.min("_d").cast("int").alias("min_days"),
        F.max("_d").cast("int").alias("max_days"))
    return out


def report_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after a transaction each reporter's fraud reports arrive."""
    from strata.plans.quality import silver_batch
    return report_latency_report(silver_batch(spark, tables_dir))


def chargeback_report(silver: DataFrame) -> DataFrame:
    """Confirmed fraud amounts per reporter and UTC month of the transaction.

    A reporter's transaction counts once, with its greatest amount and earliest date, however often it was reported or
    re-sent. Transactions without a date, and reports without a reporter, form groups of their own.
    """
    per = silver.where("is_fraud <> 0").groupBy("reporter", "id").agg(
        F.max("amount").alias("amount"), F.min("transaction_date").alias("happened"))
    month = F.trunc(utc_date(F.col("happened")), "month")
    return per.groupBy("reporter", month.alias("month")).agg(
        F.count(F.lit(1)).alias("frauds"), F.sum("amount").alias("amount_total"))


def chargeback_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each detection channel's confirmed frauds amount to per month, rows with empty fields included."""
    from strata.plans.quality import silver_batch
    return chargeback_report(silver_batch(spark, tables_dir, nulls="keep"))
