"""Checks over the raw text of landing files, one row per line.

The raw-lines form (``file_name``, ``line_no``, ``line``) lets these checks
run as ordinary distributed scans before any file is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import sanitized_column
from strata.workspace import read_feed

# Commas that separate CSV fields: those followed by an even number of quotes.
_CSV_FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_PROBE_SCHEMA = T.ArrayType(T.StructType([T.StructField("_probe", T.StringType())]))


def header_check(lines: DataFrame) -> DataFrame:
    """Files whose line 1 differs from line 1 of the first file by name."""
    heads = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    first = heads.agg(F.min_by("header", "file_name").alias("h")).first()
    if first is None or first.h is None:
        return heads.limit(0)
    return heads.where(F.col("header") != F.lit(first.h))


def malformed_json_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one valid JSON object.

    A line is parsed as the only element of an array and as the only value of an object. Whatever follows the object can
    close one of them but not both, so text after it, a second object, single quotes and ``NaN`` all make it malformed.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    trimmed = F.btrim("line", F.lit(" \t\n\r"))
    one_object = trimmed.startswith("{")
    for before, after in (("[", "]"), ('[{"_probe":', "}]")):
        parsed = F.from_json(F.concat(F.lit(before), "line", F.lit(after)), _PROBE_SCHEMA, strict)
        one_object &= F.coalesce(F.size(parsed) == 1, F.lit(False))
    return lines.where((trimmed != "") & ~one_object).select("file_name", "line_no", "line")


def _unquote(c):
    inner = F.regexp_replace(F.regexp_extract(c, r'^\s*"(.*)"\s*$', 1), '""', '"')
    return F.when(F.trim(c).startswith('"'), inner).otherwise(c)


def header_names(csv_lines: DataFrame) -> DataFrame:
    """Raw header names of every CSV file (line 1, split on unquoted commas)."""
    heads = csv_lines.where(F.col("line_no") == 1)
    return heads.select(F.explode(F.split(F.col("line"), _CSV_FIELD_SPLIT)).alias("_n")) \
        .select(_unquote(F.col("_n")).alias("raw_name"))


def json_field_names(json_lines: DataFrame) -> DataFrame:
    """Top-level field names of every valid JSON-object line."""
    keys = F.json_object_keys(F.col("line"))
    return json_lines.select(F.explode(keys).alias("raw_name"))


def sanitized(names: DataFrame) -> DataFrame:
    """``raw_name`` to ``clean_name``: spaces to ``_``, parentheses removed."""
    return names.distinct().select("raw_name", sanitized_column("raw_name").alias("clean_name"))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator CSV files whose header differs from the expected one."""
    return header_check(read_feed(spark, tables_dir, "indicator_csv_lines"))


def malformed_json_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-channel JSON lines that are not valid JSON objects."""
    return malformed_json_lines(read_feed(spark, tables_dir, "transaction_json_lines"))


def sanitize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV header and JSON field names with the names bronze tables use."""
    names = header_names(read_feed(spark, tables_dir, "indicator_csv_lines")).unionByName(
        json_field_names(read_feed(spark, tables_dir, "transaction_json_lines")))
    return sanitized(names)
