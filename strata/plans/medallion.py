"""The silver and gold stages run over bronze tables.

``Layout`` fixes where each table of one run lives: every table has its own
data folder and checkpoint under a base path, and names in one database.
``build_silver`` runs the three silver jobs (countries, customers,
transactions) as streams over bronze locations; ``build_gold`` replaces the
gold table from the silver tables; ``publish_gold`` copies it to a share.

Bronze locations may be folders written by the bronze ingest jobs or any
Parquet table holding the feed rows with their ``ingestion_date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.clean import AUDIT_COLUMN
from strata.operators.enrich import gold_transactions, hot_keys
from strata.sources import shares
from strata.sources.files import stream_table
from strata.sources.tables import ensure_database, replace_table
from strata.streaming.silver import label_facts_stream, upsert_dimension_stream
from strata.workspace import new_database_name, new_run_dir, read_feed

SILVER_COUNTRIES = "silver_country_coordinates"
SILVER_CUSTOMERS = "silver_customers"
SILVER_TRANSACTIONS = "silver_transactions"
GOLD = "gold_aggregated_transactions"
# Version order of customers after the delivery day.
CUSTOMER_SEQUENCE = ("last_update_date",)


@dataclass
class Layout:
    """Locations and names of one pipeline instance."""
    base: str
    database: str

    def data(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/{name}.checkpoint"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Layout":
        layout = cls(new_run_dir(spark, job), new_database_name())
        ensure_database(spark, layout.database, f"{layout.base}/{layout.database}.db")
        return layout


@dataclass
class BronzeLocations:
    countries: str
    customers: str
    transactions: str
    reports: str


def bronze_stream(spark: SparkSession, location: str, layout: Layout, max_files_per_trigger: int | None = None) -> DataFrame:
    """A bronze table as a stream, with all columns its name shows: single files may lack those added later."""
    table = layout.table(location.rsplit("/", 1)[-1].removesuffix(".parquet"))
    schema = spark.table(table).schema if spark.catalog.tableExists(table) else None
    return stream_table(spark, location, max_files_per_trigger, schema)


def silver_countries_job(spark: SparkSession, bronze: str, layout: Layout,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean bronze countries and upsert them by ``id`` into the silver dimension."""
    upsert_dimension_stream(spark, bronze_stream(spark, bronze, layout, max_files_per_trigger),
                            layout.data(SILVER_COUNTRIES), layout.checkpoint(SILVER_COUNTRIES),
                            layout.table(SILVER_COUNTRIES), key="id")
    return spark.table(layout.table(SILVER_COUNTRIES))


def silver_customers_job(spark: SparkSession, bronze: str, layout: Layout,
                         max_files_per_trigger: int | None = None,
                         stateful_dedup: bool = False) -> DataFrame:
    """Clean bronze customers and upsert the current version of each into silver."""
    upsert_dimension_stream(spark, bronze_stream(spark, bronze, layout, max_files_per_trigger),
                            layout.data(SILVER_CUSTOMERS), layout.checkpoint(SILVER_CUSTOMERS),
                            layout.table(SILVER_CUSTOMERS), key="id",
                            sequence=CUSTOMER_SEQUENCE, stateful_dedup=stateful_dedup)
    return spark.table(layout.table(SILVER_CUSTOMERS))


def silver_transactions_job(spark: SparkSession, bronze_transactions: str, bronze_reports: str,
                            layout: Layout, nulls: str = "drop",
                            max_files_per_trigger: int | None = None,
                            table_name: str = SILVER_TRANSACTIONS) -> DataFrame:
    """Clean, deduplicate and label bronze transactions; append them to silver."""
    label_facts_stream(spark, bronze_stream(spark, bronze_transactions, layout, max_files_per_trigger),
                       bronze_reports, layout.data(table_name), layout.checkpoint(table_name),
                       layout.table(table_name), nulls=nulls)
    return spark.table(layout.table(table_name))


def build_silver(spark: SparkSession, bronze: BronzeLocations, layout: Layout) -> None:
    """The three silver jobs, reports before transactions."""
    silver_countries_job(spark, bronze.countries, layout)
    silver_customers_job(spark, bronze.customers, layout)
    silver_transactions_job(spark, bronze.transactions, bronze.reports, layout)


def build_gold(spark: SparkSession, layout: Layout, max_broadcast_rows: int = 100_000,
               hot_key_fraction: float | None = 0.01) -> DataFrame:
    """Replace the gold table from the three silver tables and return it."""
    gold = gold_transactions(spark.table(layout.table(SILVER_TRANSACTIONS)),
                             spark.table(layout.table(SILVER_CUSTOMERS)),
                             spark.table(layout.table(SILVER_COUNTRIES)),
                             max_broadcast_rows, hot_key_fraction)
    return replace_table(spark, layout.table(GOLD), gold)


def publish_gold(spark: SparkSession, layout: Layout, share: str) -> DataFrame:
    """Publish the gold table to ``share`` as a snapshot copy."""
    return shares.publish(spark, share, layout.table(GOLD), f"{layout.base}/shares/{share}")


def gold_from_bronze(spark: SparkSession, bronze: BronzeLocations, layout: Layout) -> DataFrame:
    build_silver(spark, bronze, layout)
    return build_gold(spark, layout)


# Feed tables that hold each bronze feed's rows, as ``<tables_dir>/<name>.parquet``.
FEED_TABLES = {
    "countries": "country_codes",
    "customers": "bank_customers",
    "transactions": "bank_transactions",
    "reports": "fraud_reports",
}


def bronze_from_tables(tables_dir: str) -> BronzeLocations:
    """Bronze locations for feed tables kept under one folder."""
    from strata.workspace import feed_path
    return BronzeLocations(**{k: feed_path(tables_dir, v) for k, v in FEED_TABLES.items()})


def rebuild_silver(spark: SparkSession, bronze: BronzeLocations, layout: Layout) -> None:
    """Batch reprocessing: recompute the three silver tables from all bronze rows.

    The same operators as the streaming jobs run on batch frames, giving the
    tables a single streaming run over the same bronze would give, without
    per-query streaming overhead. The tables are written for batch readers; a
    layout rebuilt this way is not resumed by the streaming jobs.
    """
    from strata.sources.tables import SnapshotTable
    from strata.streaming.silver import dimension_batch, silver_facts
    SnapshotTable(spark, layout.data(SILVER_COUNTRIES), layout.table(SILVER_COUNTRIES)).write(
        dimension_batch(spark.read.parquet(bronze.countries)), 0)
    SnapshotTable(spark, layout.data(SILVER_CUSTOMERS), layout.table(SILVER_CUSTOMERS)).write(
        dimension_batch(spark.read.parquet(bronze.customers), sequence=CUSTOMER_SEQUENCE), 0)
    SnapshotTable(spark, layout.data(SILVER_TRANSACTIONS), layout.table(SILVER_TRANSACTIONS)).write(
        silver_facts(spark.read.parquet(bronze.transactions), spark.read.parquet(bronze.reports)), 0)


def gold_table(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Silver and gold over the feed tables in ``tables_dir``; returns the gold table.

    By default silver is built by the streaming jobs; ``rebuild=True`` recomputes
    it in batch (same result for one run over all deliveries, less overhead).
    """
    layout = Layout.fresh(spark, "gold")
    bronze = bronze_from_tables(tables_dir)
    if rebuild:
        rebuild_silver(spark, bronze, layout)
        return build_gold(spark, layout)
    return gold_from_bronze(spark, bronze, layout)


def gold_plan(spark: SparkSession, tables_dir: str, customers: DataFrame | None = None, before: str | None = None) -> DataFrame:
    """Gold as one lazy plan over the feed tables, nothing written.

    ``customers`` replaces the dimension of current customers. With ``before``, only deliveries of earlier days count.

    A report over it joins and shuffles only the columns it uses. Hot customers are counted on the feed's one
    column before anything is cleaned; which keys count as hot never changes the rows.
    """
    from strata.streaming.silver import dimension_batch, silver_facts
    feed = {name: read_feed(spark, tables_dir, table) for name, table in FEED_TABLES.items()}
    if before:
        feed = {name: rows.where(F.col(AUDIT_COLUMN) < F.lit(before).cast("date")) for name, rows in feed.items()}
    if customers is None:
        customers = dimension_batch(feed["customers"], sequence=CUSTOMER_SEQUENCE)
    return gold_transactions(
        silver_facts(feed["transactions"], feed["reports"]), customers, dimension_batch(feed["countries"]),
        hot_customers=hot_keys(feed["transactions"], "customer_id", 0.01))


def customer_periods(customers: DataFrame) -> DataFrame:
    """Every clean customer version with the period it was in force, ``valid_from`` to before ``valid_to``.

    A version holds from its ``last_update_date`` until the next one's. The first also covers all time before it
    (NULL ``valid_from``) and the last all time after it (NULL ``valid_to``). Of versions with one update time, the one
    delivered last counts, then the greatest by the remaining columns.
    """
    from strata.streaming.silver import clean_dimension
    clean = clean_dimension(customers)
    rest = [c for c in clean.columns if c not in ("id", "last_update_date", AUDIT_COLUMN)]
    versions = (clean.groupBy("id", "last_update_date").agg(F.max(F.struct(AUDIT_COLUMN, *rest)).alias("version"))
                .select("id", "last_update_date", "version.*"))
    in_order = Window.partitionBy("id").orderBy("last_update_date")
    first = F.row_number().over(in_order) == 1
    return versions.select(*(c for c in clean.columns if c != AUDIT_COLUMN),
                           F.when(~first, F.col("last_update_date")).alias("valid_from"),
                           F.lead("last_update_date").over(in_order).alias("valid_to"))


def gold_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold with each customer as they stood when the transaction happened.

    A transaction without a date gets the newest version. The periods of a customer neither overlap nor leave a gap, so
    no transaction is lost or doubled.
    """
    periods = customer_periods(read_feed(spark, tables_dir, FEED_TABLES["customers"]))
    begun = F.col("valid_from").isNull() | F.col("transaction_date").isNull() | (F.col("valid_from") <= F.col("transaction_date"))
    not_over = F.col("valid_to").isNull() | (F.col("transaction_date") < F.col("valid_to"))
    return gold_plan(spark, tables_dir, periods).where(begun & not_over).drop("valid_from", "valid_to")
