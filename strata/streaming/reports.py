"""Streams that follow the silver fact table.

``fraud_alerts_stream``
    Every labelled transaction reaching silver that is marked fraud becomes
    an alert row, enriched with customer and country names, appended to an
    alerts table under a checkpoint (a restart emits no alert twice).

``hourly_volume_stream``
    Per UTC hour of ``transaction_date``: transactions, amount and frauds.
    Each micro-batch is summed up by hour and added to the stored hours, so a row
    counts however late it is. The state is one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import fraud_flag_column
from strata.operators.enrich import join_countries
from strata.sources.parts import PartTable
from strata.sources.tables import SnapshotTable
from strata.streaming import runner

ALERT_COLUMNS = ("id", "customer_id", "name", "amount", "countryOrig_name", "countryDest_name",
                 "report_date")


def fraud_alerts(silver: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Alert rows for fraud-marked silver transactions with known references."""
    flagged = silver.where(fraud_flag_column(F.col("is_fraud"), silver.schema["is_fraud"].dataType))
    cust = customers.select(F.col("id").alias("_c_id"), "name")
    joined = join_countries(flagged, countries)
    joined = joined.join(cust, joined["customer_id"] == cust["_c_id"], "inner")
    return joined.select(*ALERT_COLUMNS)


def fraud_alerts_stream(spark: SparkSession, silver: PartTable, customers: DataFrame,
                        countries: DataFrame, target_root: str, checkpoint_path: str,
                        trigger: str = "availableNow") -> DataFrame:
    """Alerts for all rows that reach ``silver`` while the stream runs, or have since it last did."""
    target = PartTable(spark, target_root)
    target.create(fraud_alerts(silver.read(only=()), customers, countries).schema)

    def apply_batch(rows: DataFrame, batch_id: int) -> None:
        if not target.is_done(rows, batch_id + 1):
            target.commit(fraud_alerts(rows, customers, countries), F.lit(str(batch_id)), batch_id + 1)

    silver.follow(apply_batch, "fraud_alerts", checkpoint_path, trigger)
    return target.read()


def hourly_volume(silver: DataFrame) -> DataFrame:
    """Transactions, amount and frauds per hour of a batch of silver rows."""
    flag = fraud_flag_column(F.col("is_fraud"), silver.schema["is_fraud"].dataType)
    out = silver.where(F.col("transaction_date").isNotNull()).groupBy(F.window("transaction_date", "1 hour")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount_total"),
        F.count(F.when(flag, 1)).alias("frauds"))
    return out.select(F.col("window.start").alias("window_start"), "transactions", "amount_total", "frauds")


def hourly_volume_stream(spark: SparkSession, silver: PartTable | DataFrame, target_root: str,
                         checkpoint_path: str, trigger: str = "availableNow") -> DataFrame:
    """Hourly volumes of all rows that have reached ``silver``, a table in parts or any stream of its rows."""
    table = SnapshotTable(spark, target_root)
    empty = silver.read(only=()) if isinstance(silver, PartTable) else spark.createDataFrame([], silver.schema)
    table.create(hourly_volume(empty).schema)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch starts from the same earlier version, so nothing is added twice.
        version = batch_id + 1
        hours = table.read(below=version).unionByName(hourly_volume(batch))
        table.write(hours.groupBy("window_start").agg(
            *(F.sum(c).alias(c) for c in ("transactions", "amount_total", "frauds"))), version)

    if isinstance(silver, PartTable):
        silver.follow(apply_batch, "hourly_volume", checkpoint_path, trigger)
    else:
        runner.run(silver.writeStream.foreachBatch(apply_batch), "hourly_volume", checkpoint_path, trigger)
    return table.read()
