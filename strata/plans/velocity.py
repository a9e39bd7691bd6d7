"""What each transaction's customer did in the day and week before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.streaming.silver import clean_facts
from strata.workspace import read_feed

_DAY = 24 * 3600
_WEEK = 7 * _DAY


def customer_velocity(transactions: DataFrame) -> DataFrame:
    """Count and amount of the customer's earlier events within a day and a week, and seconds since the latest one.

    An event is a distinct ``id``, ``customer_id``, ``transaction_date`` and ``amount``; those without customer or date are
    left out, and events of the same second never count for each other. NULL amounts add nothing. Amounts are summed in
    millionths, exactly; one too large for that (an infinite one, say) adds nothing.

    Events are first added up by customer and second, and each customer's time is cut into weeks that also see the
    week before. So one window holds two weeks of seconds at most, however many events a customer has. An event adds to
    a running sum when it happens and is taken off again a day and a week later, which keeps the work linear.
    """
    events = (transactions.where("customer_id is not null and transaction_date is not null")
              .select("id", "customer_id", "transaction_date", "amount").distinct()
              .withColumn("second", F.unix_seconds("transaction_date")))
    week = F.floor(F.col("second") / _WEEK)
    amount = F.coalesce(F.sum(F.col("amount").try_cast("decimal(28,6)")), F.lit(0)).cast("decimal(38,6)")
    seconds = (events.groupBy("customer_id", "second").agg(F.count("*").alias("n"), amount.alias("total"))
               .withColumn("week", week))

    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(38,6)")

    def change(at, event, n_day, day, n_week, week_total):
        values = {"at": at, "event": event, "n_1d": n_day, "sum_1d": day, "n_7d": n_week, "sum_7d": week_total}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    second, n, total, no_event = F.col("second"), F.col("n"), F.col("total"), F.lit(None).cast("bigint")
    changes = F.array(change(second, second, n, total, n, total),
                      change(second + _DAY, no_event, -n, -total, none, nothing),
                      change(second + _WEEK, no_event, none, nothing, -n, -total))
    running = (seconds.withColumn("week", F.explode(F.array("week", F.col("week") + 1)))
               .select("customer_id", "week", F.inline(changes)))
    # The latest event of any earlier week: one row per customer and week.
    latest = F.lag("last").over(Window.partitionBy("customer_id").orderBy("week"))
    older = (seconds.groupBy("customer_id", "week").agg(F.max("second").alias("last")).withColumn("second", latest)
             .where("second is not null")
             .select("customer_id", "week", F.inline(F.array(change(second, second, none, nothing, none, nothing)))))

    before = Window.partitionBy("customer_id", "week").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    past = (running.union(older).select(
        "customer_id", "week", F.col("event").alias("second"),
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name) for c, name in (
            ("n_1d", "count_1d"), ("sum_1d", "amount_1d"), ("n_7d", "count_7d"), ("sum_7d", "amount_7d"))),
        (F.col("event") - F.max("event").over(before)).alias("seconds_since_previous"))
        .where(F.col("week") == week))
    return events.join(past, ["customer_id", "second"]).select(
        "id", "customer_id", "transaction_date", "amount", "count_1d", F.col("amount_1d").cast("double").alias("amount_1d"),
        "count_7d", F.col("amount_7d").cast("double").alias("amount_7d"), "seconds_since_previous")


def transaction_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity features of all clean transactions, rows with NULL fields included."""
    return customer_velocity(clean_facts(read_feed(spark, tables_dir, "bank_transactions"), nulls="keep"))
