"""Landing-file scans: CSV and JSON-lines, batch and streaming.

Raw names are read as written and sanitised afterwards, so a field such as
``fee (usd)`` keeps its values. CSV files are checked against an expected
header before they are read by position; files with another header are
reported and skipped instead of being silently misbound.
"""

from __future__ import annotations

import posixpath
import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import sanitize_names

CORRUPT_COLUMN = "_corrupt_record"
# The delivery day is read from the name of the folder that holds a file,
# e.g. ".../transactions/2025-01-31/part-0.json" or ".../ingestion_date=2025-01-31/x.csv".
_DAY_IN_PARENT = r"/[^/]*?(\d{4}-\d{2}-\d{2})[^/]*/[^/]+$"


def csv_options(delimiter: str = ",", escape: str = '"', multi_line: bool = True,
                header: bool = True) -> dict:
    return {"header": str(header).lower(), "sep": delimiter, "quote": '"', "escape": escape,
            "multiLine": str(multi_line).lower(), "mode": "PERMISSIVE"}


def delivery_day_from_path() -> F.Column:
    """The delivery date taken from the parent folder name of the row's file."""
    return F.to_date(F.regexp_extract(F.col("_metadata.file_path"), _DAY_IN_PARENT, 1), "yyyy-MM-dd")


def stamp_ingestion_date(df: DataFrame, ingestion_date=None, column: str = "ingestion_date") -> DataFrame:
    """Add the delivery stamp: ``"path"`` reads it from the folder name, a
    ``date``/ISO string fixes it, ``None`` uses the processing date."""
    if ingestion_date == "path":
        value = delivery_day_from_path()
    elif ingestion_date is None:
        value = F.current_date()
    else:
        value = F.lit(str(ingestion_date)).cast("date")
    return df.withColumn(column, value)


def first_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(file_name, header)``: the first physical line of every file under ``path``.

    Only rows of each file's first split can hold its first line; within a
    split, rows keep file order, so the smallest row id per file is line 1.
    """
    rows = (spark.read.option("recursiveFileLookup", "true").text(path)
            .select(F.col("value"), F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block_start"))
            .where(F.col("block_start") == 0)
            .withColumn("_row", F.monotonically_increasing_id()))
    return rows.groupBy("file_name").agg(F.min_by("value", "_row").alias("header"))


def header_mismatches(spark: SparkSession, path: str, expected: str | None = None) -> DataFrame:
    """``(file_name, header)`` of files whose line 1 differs from ``expected``.

    ``expected`` defaults to the first line of the first file by name.
    """
    heads = first_lines(spark, path)
    if expected is None:
        first = heads.orderBy("file_name").select("header").first()
        if first is None:
            return heads.limit(0)
        expected = first.header
    return heads.where(F.col("header") != F.lit(expected)).select("file_name", "header")


def expected_header(spark: SparkSession, path: str | list[str], delimiter: str = ",", header: str = "",
                    widest: str = "") -> tuple[str, str, list[str]]:
    """The expected header, the widest that extends it, and the files whose header fits neither.

    Both default to what earlier files had; without any, the first file's header is expected. A file fits if its header
    begins as expected and continues, if at all, as the widest does.
    """
    heads = first_lines(spark, path)
    first = heads.orderBy("file_name").first()
    if first is None:
        return header, widest, []
    header = header or first.header
    widest = widest or header
    found = F.concat("header", F.lit(delimiter))
    wider = heads.where(found.startswith(widest + delimiter)).agg(F.max_by("header", F.struct(F.length("header"), "header"))).first()[0]
    widest = wider or widest
    fits = found.startswith(header + delimiter) & F.lit(widest + delimiter).startswith(found)
    return header, widest, [r.file_name for r in heads.where(~fits).select("file_name").collect()]


def infer_csv_schema(spark: SparkSession, path: str | list[str], exclude_files=(), **options) -> T.StructType:
    """Schema inferred from every record of the accepted CSV files, with raw header names."""
    from strata.sources.tables import list_files
    reader = spark.read.options(**csv_options(**options)).option("inferSchema", "true")
    # Spark reports a row's file as an escaped URI; a folder listing gives plain paths.
    skip = {unquote(urlsplit(name).path) for name in exclude_files}
    if skip:
        listed = [f for p in ([path] if isinstance(path, str) else path) for f in list_files(spark, re.sub(r"\\(.)", r"\1", p))]
        files = [f for f in listed if re.sub(r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "", f) not in skip]
        return reader.csv(files).schema if files else T.StructType()
    return reader.option("recursiveFileLookup", "true").csv(path).schema


def infer_json_schema(spark: SparkSession, path: str | list[str], drop_empty: bool = False) -> T.StructType:
    """Schema inferred from every JSON line: the type covering all values of
    each field, plus ``_corrupt_record`` when some line is not valid JSON.

    Inference is a distributed pass over the files; a declared schema avoids it. With ``drop_empty`` a field without any
    value, whose type can't be told, is left out.
    """
    return spark.read.option("recursiveFileLookup", "true").option("dropFieldIfAllNull", str(drop_empty).lower())\
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).json(path).schema


def apply_hints(schema: T.StructType, hints: T.StructType | str | None) -> T.StructType:
    """Replace the inferred type of each hinted field by the hinted type.

    Useful where the files cannot show a type, e.g. a NaN that a JSON writer
    quoted as text; fields without a hint keep their inferred type.
    """
    if not hints:
        return schema
    hint = T.StructType.fromDDL(hints) if isinstance(hints, str) else hints
    by_name = {f.name: f.dataType for f in hint.fields}
    return T.StructType([T.StructField(f.name, by_name.get(f.name, f.dataType), True)
                         for f in schema.fields])


def rename_sanitised(df: DataFrame, keep: tuple[str, ...] = (CORRUPT_COLUMN,)) -> DataFrame:
    """Rename every top-level column to its bronze name; reject collisions."""
    names = [c if c in keep else n for c, n in zip(df.columns, sanitize_names(df.columns))]
    return df.toDF(*names)


def schema_rows(schema: T.StructType) -> list[tuple[int, str, str]]:
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]


def stream_files(spark: SparkSession, fmt: str, path: str, schema: T.StructType,
                 options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-source stream over ``path``: only files not seen by the checkpoint are read."""
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def stream_table(spark: SparkSession, location: str, max_files_per_trigger: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table location as a stream: existing files first, then appends.

    ``location`` may be a table folder or a single Parquet file.
    """
    schema = schema or spark.read.parquet(location).schema
    from strata.sources.tables import _fs
    fs, p = _fs(spark, location)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        name = posixpath.basename(location.rstrip("/"))
        reader = reader.option("pathGlobFilter", re.sub(r"([\\\[\]{}*?])", r"\\\1", name))
        return reader.parquet(posixpath.dirname(location.rstrip("/")))
    return reader.parquet(location)
