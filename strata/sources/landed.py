"""What earlier runs know about a landing folder, so that a run opens only files that are new to it.

Beside each checkpoint lies a small table with one row per landing file: the run that first met it, whether it was loaded or
rejected, and the header and schema established by then. A run lists the folder, looks into the new files alone, and merges
what it finds with what is stored. Its rows are added once the files are in bronze; after a failure they are looked at again.
"""

from __future__ import annotations

import csv
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import path_exists

_COLUMNS = "run int, file_name string, status string, header string, widest string, schema string"
_SCHEME = "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def merged_type(stored: T.DataType, new: T.DataType) -> T.DataType:
    """``stored`` if it can hold all values of ``new``, with fields that structs gain; otherwise ``new``."""
    if isinstance(stored, T.StructType) and isinstance(new, T.StructType):
        arriving = {f.name: f.dataType for f in new.fields}
        kept = [T.StructField(f.name, merged_type(f.dataType, arriving.pop(f.name, f.dataType))) for f in stored.fields]
        return T.StructType([*kept, *(T.StructField(name, kind) for name, kind in arriving.items())])
    if isinstance(stored, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(merged_type(stored.elementType, new.elementType))
    holds = (isinstance(stored, T.StringType) or isinstance(stored, (T.DoubleType, T.LongType)) and isinstance(new, _INTEGRAL))
    return stored if holds else new


def names_in(header: str, delimiter: str) -> list[str]:
    """Column names in the header line of a CSV file."""
    return next(csv.reader([header], delimiter=delimiter), [])


@dataclass
class NewFiles:
    """Landing files that no earlier run has met. ``paths`` is what a reader takes: the files, or on the first run their folder."""
    run: int
    count: int
    paths: list[str]
    listing: str


class LandingLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.header = self.widest = ""
        self.schema: T.StructType | None = None
        self.run = 0
        if path_exists(spark, f"{self.path}/files"):
            last = self.read().agg(F.max(F.struct("run", "header", "widest", "schema"))).first()[0]
            if last:
                self.run, self.header, self.widest = last.run, last.header, last.widest
                self.schema = T.StructType.fromDDL(last.schema) if last.schema else None

    def read(self) -> DataFrame:
        """One row per landing file met so far."""
        return self.spark.read.schema(_COLUMNS).parquet(f"{self.path}/files")

    def account(self, bronze: DataFrame) -> DataFrame:
        """Every landing file with its run and status, the ``records`` it gave ``bronze`` and the ``malformed`` among them.

        ``bronze`` must have been loaded ``with_file_name``.
        """
        corrupt = F.count("_corrupt_record") if "_corrupt_record" in bronze.columns else F.lit(0)
        # Rows name their file by an escaped URI, a listing by a plain path.
        path = F.url_decode(F.replace(F.regexp_replace("_file_name", _SCHEME, ""), F.lit("+"), F.lit("%2B")))
        counts = bronze.groupBy(path.alias("path")).agg(F.count("*").alias("records"), corrupt.cast("bigint").alias("malformed"))
        files = self.read().withColumn("path", F.regexp_replace("file_name", _SCHEME, ""))
        return files.join(counts, "path", "left").select(
            "file_name", "run", "status", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "malformed")))

    def unseen(self, landing: str) -> NewFiles:
        """List the folder, without opening a file, and fix which files this run looks into."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
                 .select(F.col("path").alias("file_name")))
        if self.run:
            files = files.join(self.read(), "file_name", "left_anti")
        listing = f"{self.path}/listings/{uuid.uuid4().hex[:12]}"
        files.write.parquet(listing)
        files = self.spark.read.schema("file_name string").parquet(listing)
        count = files.count()
        paths = [landing] if count else []
        if self.run:  # one delivery's files
            paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", row.file_name) for row in files.collect()]
        return NewFiles(self.run + 1, count, paths, listing)

    def record(self, new: NewFiles, rejected: list[str], header: str, widest: str, schema: T.StructType) -> None:
        """Add the new files once they are loaded. ``rejected`` names files as rows' metadata do, with escapes."""
        if not new.count:
            return
        files = self.spark.read.schema("file_name string").parquet(new.listing)
        plain = F.regexp_replace("file_name", _SCHEME, "")
        bad = plain.isin([_plain(name) for name in rejected]) if rejected else F.lit(False)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        files.select(F.lit(new.run).alias("run"), "file_name", F.when(bad, "rejected").otherwise("loaded").alias("status"),
                     F.lit(header).alias("header"), F.lit(widest).alias("widest"), F.lit(ddl).alias("schema")
                     ).write.mode("append").parquet(f"{self.path}/files")


def _plain(uri: str) -> str:
    from urllib.parse import unquote, urlsplit
    return unquote(urlsplit(uri).path)
