"""Jobs that follow or mend what was delivered: changes between refreshes, corrected delivery days, merge history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.changes import bag_changes
from strata.operators.clean import AUDIT_COLUMN
from strata.operators.upsert import latest_per_key
from strata.plans import medallion as M
from strata.sources import shares
from strata.sources.files import rename_sanitised
from strata.sources.landed import LandingLog
from strata.sources.parts import ROW_HASHES, PartTable
from strata.sources.tables import replace_table
from strata.streaming.silver import clean_dimension, recompute_facts
from strata.workspace import new_run_dir, read_feed

GOLD_CHANGES = "gold_changes"


def publish_with_changes(spark: SparkSession, layout: M.Layout, share: str) -> DataFrame:
    """Publish gold together with how it differs from the copy published before; return these changes.

    Consumers apply the changes to the copy they have instead of loading all of gold again.
    """
    before, after = spark.table(f"{share}.{M.GOLD}"), spark.table(layout.table(M.GOLD))
    replace_table(spark, layout.table(GOLD_CHANGES), bag_changes(before, after))
    M.publish_gold(spark, layout, share)
    return shares.publish(spark, share, layout.table(GOLD_CHANGES), f"{layout.base}/shares/{share}")


def gold_changes(spark: SparkSession, tables_dir: str, since: str = "2025-05-01", share: str = "fraud_changes") -> DataFrame:
    """How gold over all deliveries differs from gold over those before the day ``since``."""
    layout = M.Layout.fresh(spark, "gold_changes")
    replace_table(spark, layout.table(M.GOLD), M.gold_plan(spark, tables_dir, before=since))
    M.publish_gold(spark, layout, share)
    replace_table(spark, layout.table(M.GOLD), M.gold_plan(spark, tables_dir))
    return publish_with_changes(spark, layout, share)


def bronze_rows(spark: SparkSession, location: str) -> DataFrame:
    """All rows of a bronze table, those of corrected delivery days in place of the faulty ones.

    A filter on the delivery day is a partition filter, so files of replaced days aren't read.
    """
    rows = spark.read.option("mergeSchema", "true").parquet(location)
    corrected = PartTable(spark, f"{location}.corrected")
    days = corrected.parts()
    if not days:
        return rows
    faulty = F.coalesce(F.col(AUDIT_COLUMN).isin([F.lit(day).cast("date") for day in days]), F.lit(False))
    return rows.where(~faulty).unionByName(corrected.read(), allowMissingColumns=True)


def correct_delivery_day(spark: SparkSession, layout: M.Layout, table: str, day: str, files: str, reports: str) -> None:
    """Put the JSON files of ``day`` in place of what bronze transactions hold for it, and mend silver and gold.

    Other days aren't touched. Silver is recomputed for the ids that either version of the day holds, from all days, so
    a transaction that another day delivered too stays. The checkpoints stay as they are: later deliveries are picked up
    as usual. Correcting a day again with the same files changes nothing. The faulty files stay in storage; ``bronze_rows``
    reads the table without them.
    """
    location = layout.data(table)
    schema = LandingLog(spark, f"{layout.checkpoint(table)}.landing").schema
    new = rename_sanitised(spark.read.schema(schema).option("recursiveFileLookup", "true").json(files)).withColumn(
        AUDIT_COLUMN, F.lit(day).cast("date"))
    old = bronze_rows(spark, location).where(F.col(AUDIT_COLUMN) == F.lit(day).cast("date"))
    ids = new_run_dir(spark, "corrected-ids")
    old.select("id").union(new.select("id")).distinct().write.parquet(ids)

    PartTable(spark, f"{location}.corrected").commit(new, F.lit(day), replaced=[day])
    silver = PartTable(spark, layout.data(M.SILVER_TRANSACTIONS), layout.table(M.SILVER_TRANSACTIONS), hidden=ROW_HASHES)
    recompute_facts(silver, spark.read.parquet(ids), bronze_rows(spark, location), spark.read.parquet(reports))
    silver.publish()
    M.build_gold(spark, layout)


def merge_history(customers: DataFrame, key: str = "id", sequence: tuple[str, ...] = M.CUSTOMER_SEQUENCE) -> DataFrame:
    """What each delivery day did to a dimension that is kept current by key.

    Per ``delivery_day``: keys ``inserted``, ``changed`` in some column or ``confirmed`` as they were, and the ``untouched``
    rest of the dimension. Each day's rows are compared with the key's previous delivery, so all days are worked out at once.
    """
    clean = clean_dimension(customers)
    body = [c for c in clean.columns if c not in (key, AUDIT_COLUMN)]
    versions = clean.withColumn("_key", F.struct(key, AUDIT_COLUMN)).drop(key, AUDIT_COLUMN)
    versions = latest_per_key(versions, "_key", sequence).select(f"_key.{key}", F.col(f"_key.{AUDIT_COLUMN}").alias("delivery_day"),
                                                                 F.struct(*body).alias("now"))
    before = F.lag("now").over(Window.partitionBy(key).orderBy("delivery_day"))
    kind = F.when(before.isNull(), "inserted").when(before.eqNullSafe(F.col("now")), "confirmed").otherwise("changed")
    days = customers.select(F.col(AUDIT_COLUMN).alias("delivery_day")).distinct()
    counts = (versions.select("delivery_day", kind.alias("kind")).groupBy("delivery_day")
              .agg(*(F.count_if(F.col("kind") == k).alias(k) for k in ("inserted", "changed", "confirmed"))))
    # One row per day from here on.
    counts = days.join(counts, "delivery_day", "left").na.fill(0)
    size = F.sum("inserted").over(Window.orderBy("delivery_day"))
    return counts.withColumn("untouched", size - F.col("inserted") - F.col("changed") - F.col("confirmed"))


def customer_merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of the customer dimension, kept as a table beside it."""
    layout = M.Layout.fresh(spark, "merge_history")
    M.silver_customers_job(spark, M.bronze_from_tables(tables_dir).customers, layout)
    history = merge_history(read_feed(spark, tables_dir, M.FEED_TABLES["customers"]))
    return replace_table(spark, layout.table("silver_customers_history"), history)
