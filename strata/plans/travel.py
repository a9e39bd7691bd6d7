"""Payments from a country that the customer could not have reached since the payment before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.plans.medallion import gold_plan

EARTH_RADIUS_KM = 6371.0
PAYMENT = ("id", "customer_id", "transaction_date", "countryOrig")


def great_circle_km(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Distance on a sphere between two points in degrees."""
    lat1, long1, lat2, long2 = map(F.radians, (lat1, long1, lat2, long2))
    half = F.sin((lat2 - lat1) / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin((long2 - long1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def previous_times(times: DataFrame) -> DataFrame:
    """``previous_date``: each customer's latest earlier time among distinct ``customer_id``, ``transaction_date`` rows.

    Times are compared within a day, and the day's first with the last of the customer's previous day. So no task gets more
    than one day of a customer, however many payments they have.
    """
    times = times.withColumn("day", utc_date(F.col("transaction_date")))
    last = times.groupBy("customer_id", "day").agg(F.max("transaction_date").alias("last"))
    before = last.select("customer_id", "day", F.lag("last").over(Window.partitionBy("customer_id").orderBy("day")).alias("day_before"))
    same_day = F.lag("transaction_date").over(Window.partitionBy("customer_id", "day").orderBy("transaction_date"))
    return times.withColumn("same_day", same_day).join(before, ["customer_id", "day"]).select(
        "customer_id", "transaction_date", F.coalesce("same_day", "day_before").alias("previous_date"))


def impossible_journeys(gold: DataFrame, max_speed_kmh: float = 1000.0) -> DataFrame:
    """Payments whose origin lies too far from that of the customer's previous payments.

    Payments of the same second aren't compared. If several share the previous time, or a country code has several positions,
    the shortest way counts.
    """
    payments = gold.where("transaction_date is not null").groupBy(*PAYMENT, "countryLatOrig_lat", "countryLongOrig_long").agg(
        F.max("is_fraud").alias("is_fraud"))
    places = payments.select("customer_id", "transaction_date", "countryLatOrig_lat", "countryLongOrig_long").distinct()
    previous = places.select("customer_id", F.col("transaction_date").alias("previous_date"),
                             F.col("countryLatOrig_lat").alias("lat"), F.col("countryLongOrig_long").alias("long"))
    times = previous_times(places.select("customer_id", "transaction_date").distinct()).where("previous_date is not null")
    distance = great_circle_km(F.col("lat"), F.col("long"), F.col("countryLatOrig_lat"), F.col("countryLongOrig_long"))
    ways = payments.join(times, ["customer_id", "transaction_date"]).join(previous, ["customer_id", "previous_date"])
    hours = (F.unix_micros("transaction_date") - F.unix_micros("previous_date")) / 3.6e9
    return (ways.groupBy(*PAYMENT, "previous_date").agg(F.min(distance).alias("distance_km"), F.max("is_fraud").alias("is_fraud"))
            .withColumn("speed_kmh", F.col("distance_km") / hours).where(F.col("speed_kmh") > max_speed_kmh)
            .select(*PAYMENT, "previous_date", "distance_km", "speed_kmh", "is_fraud"))


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impossible journeys in the gold table of all feeds."""
    return impossible_journeys(gold_plan(spark, tables_dir))
