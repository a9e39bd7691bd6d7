"""Publishing tables to named shares.

A share is a database marked with the ``strata.share`` property. Publishing
writes a complete snapshot copy of a table into the share (consumers read a
stable copy, unaffected by later changes until the next publish); withdrawing
drops the copy. Listing reads only catalog metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.tables import VERSION_MARK, _check_ident, _quote_path, drop_name, replace_table

SHARE_PROPERTY = "strata.share"


def create_share(spark: SparkSession, share: str, location: str | None = None) -> None:
    """Create the share if absent."""
    loc = f" LOCATION '{_quote_path(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_ident(share)}{loc} "
              f"WITH DBPROPERTIES ('{SHARE_PROPERTY}' = 'true')")


def withdraw(spark: SparkSession, share: str, table: str) -> None:
    """Remove a table from a share; withdrawing an absent table is not an error."""
    drop_name(spark, f"{_check_ident(share)}.{_check_ident(table.split('.')[-1])}")


def publish(spark: SparkSession, share: str, table: str, location: str | None = None) -> DataFrame:
    """Create the share if needed and put a copy of the current table in place of any earlier one."""
    create_share(spark, share, location)
    name = table.split(".")[-1]
    return replace_table(spark, f"{share}.{name}", spark.table(table), location_root=location)


def is_share(spark: SparkSession, database: str) -> bool:
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED {_check_ident(database)}").collect()
    for r in rows:
        key, value = r[0], r[1]
        if key == "Properties" and SHARE_PROPERTY in (value or ""):
            return True
    return False


def listing(spark: SparkSession) -> DataFrame:
    """``(share_name, table_name)`` for every table each share publishes."""
    rows = []
    for db in spark.catalog.listDatabases():
        if is_share(spark, db.name):
            for t in spark.catalog.listTables(db.name):
                if not t.isTemporary and VERSION_MARK not in t.name:
                    rows.append((db.name.lower(), t.name.lower()))
    schema = T.StructType([T.StructField("share_name", T.StringType()),
                           T.StructField("table_name", T.StringType())])
    return spark.createDataFrame(sorted(set(rows)), schema)
