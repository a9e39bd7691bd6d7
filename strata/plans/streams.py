"""Entry points for the streams that follow silver, over the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import medallion as M
from strata.sources.parts import ROW_HASHES, PartTable
from strata.streaming import reports


def _silver(spark: SparkSession, tables_dir: str, job: str) -> M.Layout:
    layout = M.Layout.fresh(spark, job)
    M.build_silver(spark, M.bronze_from_tables(tables_dir), layout)
    return layout


def fraud_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for fraud-marked transactions as they reach silver."""
    layout = _silver(spark, tables_dir, "fraud_alerts")
    silver = PartTable(spark, layout.data(M.SILVER_TRANSACTIONS), hidden=ROW_HASHES)
    return reports.fraud_alerts_stream(spark, silver, spark.table(layout.table(M.SILVER_CUSTOMERS)),
                                       spark.table(layout.table(M.SILVER_COUNTRIES)),
                                       layout.data("fraud_alerts"), layout.checkpoint("fraud_alerts"))


def hourly_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hour counts, amounts and frauds maintained from the silver stream."""
    layout = _silver(spark, tables_dir, "hourly_volume")
    silver = PartTable(spark, layout.data(M.SILVER_TRANSACTIONS), hidden=ROW_HASHES)
    return reports.hourly_volume_stream(spark, silver, layout.data("hourly_volume"),
                                        layout.checkpoint("hourly_volume"))
