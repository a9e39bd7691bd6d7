"""Differences between two states of a table, as changes that turn one into the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.parts import ROW_HASHES, frequent_keys, row_hashes


def bag_changes(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """One row per distinct row that the two frames hold in different numbers, with ``change`` and ``copies``.

    ``before`` less the ``removed`` copies plus the ``added`` ones is ``after``. NULL equals NULL. Both frames need the same
    columns. All rows are shuffled once, by ``key``; if some key has much of them, by their hashes, with copies reduced before.
    """
    columns = [F.col(f"`{c}`") for c in before.columns]
    both = before.select(*columns, F.lit(-1).alias("_n")).union(after.select(*columns, F.lit(1).alias("_n")))
    hot, _ = frequent_keys(both, key)
    hashed = (both if hot else both.repartition(key)).select("*", *row_hashes(before))
    net = hashed.groupBy(*([] if hot else [key]), *ROW_HASHES).agg(
        F.sum("_n").alias("_copies"), *(F.first(c).alias(f"_{i}") for i, c in enumerate(columns))).where("_copies != 0")
    return net.select(F.when(F.col("_copies") > 0, "added").otherwise("removed").alias("change"), F.abs("_copies").alias("copies"),
                      *(F.col(f"_{i}").alias(c) for i, c in enumerate(before.columns)))


def apply_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """``before`` after ``changes`` from ``bag_changes``, as a consumer of a share would apply them."""
    columns = before.columns
    rows = before.select("*", *row_hashes(before), F.lit(1).alias("n")).unionByName(
        changes.select(*columns, *row_hashes(changes.select(*columns)), F.when(F.col("change") == "added", F.col("copies"))
                       .otherwise(-F.col("copies")).alias("n")))
    left = rows.groupBy(*ROW_HASHES).agg(F.sum("n").alias("n"), F.first(F.struct(*columns)).alias("row")).where("n > 0")
    return left.select("row.*", F.explode(F.sequence(F.lit(1), "n")).alias("n")).drop("n")
