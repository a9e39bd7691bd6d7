"""Velocity features of a few transactions, by hand."""

from strata.plans.velocity import customer_velocity


def test_only_earlier_events_of_the_same_customer_count(spark):
    rows = [
        (1, 7, "2025-01-01 00:00:00", 10.0), (1, 7, "2025-01-01 00:00:00", 10.0),  # a repeated row is one event
        (2, 7, "2025-01-01 00:00:00", 5.0),  # the same second: neither counts for the other
        (3, 7, "2025-01-02 00:00:00", None),  # exactly one day later
        (4, 7, "2025-01-08 00:00:01", 1.5),  # a week and a second after the first two
        (5, 7, "2025-03-01 00:00:00", 2.0),  # many weeks later
        (6, 8, "2025-01-01 12:00:00", 4.0),
        (7, None, "2025-01-01 12:00:00", 4.0), (8, 8, None, 4.0)]
    frame = spark.createDataFrame(rows, "id bigint, customer_id bigint, transaction_date string, amount double")
    got = customer_velocity(frame.withColumn("transaction_date", frame.transaction_date.cast("timestamp")))
    day, week = 86_400, 7 * 86_400
    assert {row.id: tuple(row)[4:] for row in got.collect()} == {
        1: (0, 0.0, 0, 0.0, None), 2: (0, 0.0, 0, 0.0, None), 3: (2, 15.0, 2, 15.0, day),
        4: (0, 0.0, 1, 0.0, week + 1 - day), 5: (0, 0.0, 0, 0.0, 52 * day - 1), 6: (0, 0.0, 0, 0.0, None)}
    assert got.count() == 6
    assert customer_velocity(got.limit(0)).count() == 0
