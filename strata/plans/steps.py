"""Each operator of the flow on its own, run over the feed tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
feed tables as ``<name>.parquet`` (``country_codes``, ``bank_customers``,
``bank_transactions``, ``fraud_reports``, ...), and returns a DataFrame.
They let a data team inspect one step's effect on real deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import clean as C
from strata.operators import enrich as E
from strata.operators.upsert import merge_by_key
from strata.plans import medallion as M
from strata.sources import shares
from strata.sources.files import stream_table
from strata.sources.parts import ROW_HASHES, row_hashes
from strata.sources.tables import ensure_table as create_if_absent
from strata.sources.tables import replace_table as replace
from strata.streaming import runner
from strata.streaming.silver import (clean_dimension, clean_reports, dimension_batch,
                                     label_facts_stream, reduce_dimension,
                                     replay_dimension_stateful)
from strata.workspace import new_run_dir, read_feed

# Deliveries on or after this day form the second half of a split replay.
SPLIT_DAY = "2025-04-01"


def countries_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of silver_country_coordinates (current row per id)."""
    return dimension_batch(read_feed(spark, tables_dir, "country_codes"))


def customers_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of silver_customers (current version per id)."""
    return dimension_batch(read_feed(spark, tables_dir, "bank_customers"), sequence=M.CUSTOMER_SEQUENCE)


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard cleaner on the customer feed (a dimension, NULL rows dropped)."""
    return C.clean_records(read_feed(spark, tables_dir, "bank_customers"), nulls="drop", kind="dimension")


def clean_fraud_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud reports cleaned as the silver transaction job cleans them."""
    return clean_reports(read_feed(spark, tables_dir, "fraud_reports"))


def drop_marker_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions without marker rows, also dropping rows that hold a NULL."""
    return C.drop_marker_rows(read_feed(spark, tables_dir, "bank_transactions"), nulls="drop")


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries that have a value in ``country``."""
    return C.require_columns(read_feed(spark, tables_dir, "country_codes"), ["country"])


def parse_date_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with every ``*date*`` text column parsed to a timestamp."""
    return C.parse_date_columns(C.drop_audit_column(read_feed(spark, tables_dir, "bank_customers")))


def ensure_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries with ``id`` appended as a copy of ``numeric_code``."""
    return C.ensure_key(read_feed(spark, tables_dir, "country_codes"))


def fill_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with NULL and NaN numbers replaced by zero."""
    return C.fill_numeric(read_feed(spark, tables_dir, "bank_transactions"))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transaction rows, ignoring the delivery day."""
    return C.distinct_rows(C.drop_audit_column(read_feed(spark, tables_dir, "bank_transactions")))


def balance_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction row: how the origin and destination balances changed."""
    return E.balance_deltas(read_feed(spark, tables_dir, "bank_transactions")) \
        .select("id", "diffOrig", "diffDest")


def fraud_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report row: the boolean fraud flag."""
    return E.fraud_flag(read_feed(spark, tables_dir, "fraud_reports")).select("id", "is_fraud")


def role_playing_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with origin and destination country attributes."""
    joined = E.join_countries(read_feed(spark, tables_dir, "bank_transactions"),
                              countries_dimension(spark, tables_dir))
    return joined.select("id", "countryOrig", "countryOrig_name", "countryLongOrig_long",
                         "countryLatOrig_lat", "countryDest", "countryDest_name",
                         "countryLongDest_long", "countryLatDest_lat")


def dimension_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the current attributes of their known customer."""
    txn = read_feed(spark, tables_dir, "bank_transactions").select("id", "customer_id")
    cust = customers_dimension(spark, tables_dir).select(
        F.col("id").alias("_c_id"), "name", "segment", "country")
    joined = E.skew_split_join(txn, cust, "customer_id", "_c_id", "inner")
    return joined.select("id", "customer_id", "name", "segment", "country")


def upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers delivered before the split day, updated by the later deliveries."""
    feed = read_feed(spark, tables_dir, "bank_customers")
    early = feed.where(F.col("ingestion_date") < F.lit(SPLIT_DAY).cast("date"))
    late = feed.where(F.col("ingestion_date") >= F.lit(SPLIT_DAY).cast("date"))
    target = dimension_batch(early, sequence=M.CUSTOMER_SEQUENCE)
    updates = reduce_dimension(clean_dimension(late), sequence=M.CUSTOMER_SEQUENCE)
    return merge_by_key(target, updates, "id")


def dimension_replay_stateful(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers replayed day by day with deduplication state kept across days."""
    return replay_dimension_stateful(read_feed(spark, tables_dir, "bank_customers"),
                                     sequence=M.CUSTOMER_SEQUENCE)


def _layout(spark: SparkSession, job: str) -> M.Layout:
    return M.Layout.fresh(spark, job)


def silver_country_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver country dimension, built by the streaming upsert job."""
    bronze = M.bronze_from_tables(tables_dir)
    return M.silver_countries_job(spark, bronze.countries, _layout(spark, "silver_countries"))


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver customer dimension, built by the streaming upsert job."""
    bronze = M.bronze_from_tables(tables_dir)
    return M.silver_customers_job(spark, bronze.customers, _layout(spark, "silver_customers"))


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled silver fact table, built by the streaming job."""
    bronze = M.bronze_from_tables(tables_dir)
    return M.silver_transactions_job(spark, bronze.transactions, bronze.reports,
                                     _layout(spark, "silver_transactions"))


def silver_transactions_keep_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver transactions keeping rows with NULL fields."""
    bronze = M.bronze_from_tables(tables_dir)
    return M.silver_transactions_job(spark, bronze.transactions, bronze.reports,
                                     _layout(spark, "silver_keep_nulls"), nulls="keep",
                                     table_name="silver_transactions_keep_nulls")


def gold_aggregated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table rebuilt from the silver tables."""
    return M.gold_table(spark, tables_dir)


def stream_static_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A cleaned transaction stream labelled with a report snapshot taken before it starts."""
    base = new_run_dir(spark, "stream_static_join")
    snapshot = f"{base}/clean_reports.parquet"
    clean_reports(read_feed(spark, tables_dir, "fraud_reports")).write.parquet(snapshot)
    bronze = M.bronze_from_tables(tables_dir)
    labelled = label_facts_stream(spark, stream_table(spark, bronze.transactions), spark.read.parquet(snapshot),
                                  f"{base}/labelled.parquet", f"{base}/labelled.checkpoint", reports_cleaned=True)
    return labelled.read().select(
        "id", "customer_id", "amount", "is_fraud", "reporter", "case_ref")


def distinct_transaction_stream(spark: SparkSession, bronze: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass every distinct row of the ``bronze`` transactions on exactly once, over all micro-batches and runs.

    Output and checkpoint live under ``base``; a later run with the same ``base`` goes on where the last one ended.
    """
    stream = C.drop_audit_column(stream_table(spark, bronze, max_files_per_trigger))
    # The state keeps two hashes of every row met so far instead of the row.
    stream = C.distinct_rows(stream.select("*", *row_hashes(stream)), ROW_HASHES).drop(*ROW_HASHES)
    writer = stream.writeStream.format("parquet").outputMode("append")
    with runner.lean_state(spark):
        runner.run(writer, "distinct_transactions", f"{base}/dedup.checkpoint", path=f"{base}/dedup.parquet")
    return spark.read.parquet(f"{base}/dedup.parquet").select(
        "id", "customer_id", "type", "amount", "countryOrig", "countryDest", "transaction_date", "memo")


def ensure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create-if-absent on a new table (stays empty) and on one holding silver customers."""
    layout = _layout(spark, "ensure_table")
    dim = customers_dimension(spark, tables_dir)
    fresh = layout.table("new_customers")
    create_if_absent(spark, fresh, dim.schema, layout.data("new_customers"))
    existing = layout.table("silver_customers")
    dim.write.parquet(layout.data("silver_customers"))
    spark.sql(f"CREATE TABLE {existing} USING parquet LOCATION '{layout.data('silver_customers')}'")
    create_if_absent(spark, existing, dim.schema, layout.data("other_location"))
    return spark.table(fresh).unionByName(spark.table(existing))


def replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a table holding other rows and columns with the gold query's result."""
    layout = _layout(spark, "replace_table")
    bronze = M.bronze_from_tables(tables_dir)
    M.build_silver(spark, bronze, layout)
    target = layout.table(M.GOLD)
    spark.createDataFrame([(1, "old")], "legacy_id bigint, note string").write \
        .saveAsTable(target)
    gold = E.gold_transactions(spark.table(layout.table(M.SILVER_TRANSACTIONS)),
                               spark.table(layout.table(M.SILVER_CUSTOMERS)),
                               spark.table(layout.table(M.SILVER_COUNTRIES)))
    return replace(spark, target, gold).select("id", "customer_id", "is_fraud", "countryOrig",
                                               "countryDest")


def publish_gold(spark: SparkSession, tables_dir: str, share: str = "fraud_share") -> DataFrame:
    """Build gold and publish it to a share; return the published copy."""
    layout = _layout(spark, "publish_gold")
    M.gold_from_bronze(spark, M.bronze_from_tables(tables_dir), layout)
    M.publish_gold(spark, layout, share)
    return spark.table(f"{share}.{M.GOLD}").select("id", "customer_id", "amount", "is_fraud",
                                                   "countryOrig", "countryDest")


def published_listing(spark: SparkSession, tables_dir: str, share: str = "fraud_share") -> DataFrame:
    """Publish gold and silver customers, withdraw the customers, list the shares."""
    layout = _layout(spark, "published_listing")
    M.gold_from_bronze(spark, M.bronze_from_tables(tables_dir), layout)
    M.publish_gold(spark, layout, share)
    shares.publish(spark, share, layout.table(M.SILVER_CUSTOMERS), f"{layout.base}/shares/{share}")
    shares.withdraw(spark, share, M.SILVER_CUSTOMERS)
    return shares.listing(spark)


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first rows of silver transactions in a fixed order, as a stage preview."""
    silver = silver_transactions(spark, tables_dir)
    order = [F.col(c).asc_nulls_first() for c in silver.columns]
    return silver.orderBy(*order).limit(n).select("id", "customer_id", "amount", "is_fraud",
                                                  "diffOrig", "diffDest")
