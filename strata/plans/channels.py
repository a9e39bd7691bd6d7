"""Feeds beside the bank ledger, taken through the same stages: card payments and public-health indicators.

Both arrive with numbers and texts mixed in one column. Bronze keeps what was sent; silver gives the columns their declared
types, and a value that has none becomes NULL (``clean.conform_failures`` counts them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.clean import conform, distinct_rows, drop_audit_column, drop_marker_rows
from strata.operators.enrich import gold_transactions
from strata.plans import medallion as M
from strata.sources.parts import ROW_HASHES, PartTable
from strata.sources.tables import replace_table
from strata.streaming.silver import append_distinct_stream, drop_corrupt, label_facts_stream

BRONZE_CARD, SILVER_CARD, GOLD_CARD = "bronze_card_transactions", "silver_card_transactions", "gold_card_transactions"
BRONZE_INDICATORS, SILVER_INDICATORS, GOLD_INDICATORS = "bronze_indicators", "silver_indicators", "gold_indicators"
GOLD_ALL = "gold_all_channels"

CARD_TYPES = ("id bigint, customer_id bigint, amount double, oldBalanceOrig double, newBalanceOrig double, "
              "oldBalanceDest double, newBalanceDest double, fee_usd double")
CARD_COLUMNS = ("id", "customer_id", "type", "amount", "transaction_date", "channel", "fee_usd", "diffOrig", "diffDest", "segment",
                "country", "is_fraud", "countryOrig", "countryOrig_name", "countryDest", "countryDest_name")


def card_silver(spark: SparkSession, layout: M.Layout, reports: str) -> PartTable:
    """Append new card payments to silver, labelled from the bronze ``reports``; NULL fields stay, malformed lines don't."""
    stream = conform(drop_corrupt(M.bronze_stream(spark, layout.data(BRONZE_CARD), layout)), CARD_TYPES)
    return label_facts_stream(spark, stream, reports, layout.data(SILVER_CARD), layout.checkpoint(SILVER_CARD),
                              layout.table(SILVER_CARD), nulls="keep")


def card_gold(spark: SparkSession, layout: M.Layout) -> DataFrame:
    """Replace the card channel's gold table from its silver table and the two dimensions."""
    gold = gold_transactions(*(spark.table(layout.table(t)) for t in (SILVER_CARD, M.SILVER_CUSTOMERS, M.SILVER_COUNTRIES)))
    return replace_table(spark, layout.table(GOLD_CARD), gold)


def combined_gold(spark: SparkSession, layout: M.Layout) -> DataFrame:
    """Replace the gold table over both channels; ``source`` tells them apart, and only cards have a channel and a fee."""
    columns = list(CARD_COLUMNS)
    columns.insert(columns.index("is_fraud") + 1, "reporter")
    ledger = spark.table(layout.table(M.GOLD)).withColumns({
        "channel": F.lit(None).cast("string"), "fee_usd": F.lit(None).cast("double")})
    parts = [rows.select(F.lit(source).alias("source"), *columns)
             for source, rows in (("ledger", ledger), ("card", spark.table(layout.table(GOLD_CARD))))]
    return replace_table(spark, layout.table(GOLD_ALL), parts[0].union(parts[1]))


def indicator_gold(spark: SparkSession, layout: M.Layout) -> DataFrame:
    """Bring new indicator records to silver and replace gold: figures as numbers, with each country's name and position.

    A missing figure is NULL, not zero. Files that bronze left out for their header are in its landing log.
    """
    silver = PartTable(spark, layout.data(SILVER_INDICATORS), layout.table(SILVER_INDICATORS), hidden=ROW_HASHES)
    append_distinct_stream(spark, M.bronze_stream(spark, layout.data(BRONZE_INDICATORS), layout),
                           lambda rows: distinct_rows(drop_audit_column(drop_marker_rows(rows, nulls="keep"))), silver,
                           layout.checkpoint(SILVER_INDICATORS), SILVER_INDICATORS)
    countries = spark.table(layout.table(M.SILVER_COUNTRIES)).select("alpha3_code", "country", "long_avg", "lat_avg")
    records = conform(silver.read(), "Numeric double").withColumnRenamed("Numeric", "value")
    gold = records.join(countries, F.col("COUNTRY_CODE") == F.col("alpha3_code")).select(
        "MEASURE_CODE", "MEASURE_DISPLAY", "YEAR_CODE", "COUNTRY_CODE", "country", "long_avg", "lat_avg", "SEX_CODE", "AGEGROUP_CODE",
        "PUBLISHSTATE_CODE", "value", "Display_Value")
    return replace_table(spark, layout.table(GOLD_INDICATORS), gold)
