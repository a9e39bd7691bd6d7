"""Column expressions shared by the cleaning, enrichment and report jobs.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text dates in every feed use this pattern (month first, 24-hour clock).
DATE_PATTERN = "MM-dd-yyyy HH:mm:ss"

# Raw names become bronze names by one translation: characters of the first text turn into those of the
# second, and characters without a partner go. All others stay, case included.
RAW_CHARACTERS, BRONZE_CHARACTERS = " ()", "_"

_MICROS_PER_DAY = 86_400_000_000


def sanitized_column(raw_name: Column | str) -> Column:
    """Bronze names of a column of raw CSV header or JSON field names."""
    return F.translate(raw_name, RAW_CHARACTERS, BRONZE_CHARACTERS)


def sanitize_name(name: str) -> str:
    """Bronze name of one raw name."""
    kept = len(BRONZE_CHARACTERS)
    return name.translate(str.maketrans(RAW_CHARACTERS[:kept], BRONZE_CHARACTERS, RAW_CHARACTERS[kept:]))


def sanitize_names(names: Iterable[str]) -> list[str]:
    """Sanitise a list of names, rejecting two raw names that end up equal."""
    names = list(names)
    clean = [sanitize_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, clean):
        if new in seen and seen[new] != raw:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both sanitise to {new!r}; "
                "rename one of them at the source"
            )
        seen[new] = raw
    return clean


def _is_text(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.StringType, T.VarcharType, T.CharType))


def marker_predicate(df: DataFrame, marker: str = "#", nulls: str = "drop",
                     exclude: Iterable[str] = ()) -> Column:
    """True for rows to keep: no text value starts with ``marker``.

    ``nulls="drop"`` also requires every column to be non-NULL (the original
    cleaner's behaviour, since ``NOT startswith(NULL)`` is NULL).
    ``nulls="keep"`` lets NULL values through. Only text columns are prefix
    tested; numbers, dates, booleans, structs and arrays are NULL-tested at most,
    so the filter needs no casts and can reach the Parquet scan.
    """
    if nulls not in ("drop", "keep"):
        raise ValueError("nulls must be 'drop' or 'keep'")
    skip = set(exclude)
    conds: list[Column] = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        c = F.col(f"`{field.name}`")
        if _is_text(field.dataType):
            starts = c.startswith(marker)
            if nulls == "drop":
                conds.append(c.isNotNull() & ~starts)
            else:
                conds.append(c.isNull() | ~starts)
        elif nulls == "drop":
            conds.append(c.isNotNull())
    if not conds:
        return F.lit(True)
    out = conds[0]
    for cond in conds[1:]:
        out = out & cond
    return out


def is_marker_or_null(df: DataFrame, marker: str = "#", exclude: Iterable[str] = ()):
    """Two flags per row: any text value starts with the marker; any column is NULL."""
    skip = set(exclude)
    marker_terms = []
    null_terms = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        c = F.col(f"`{field.name}`")
        null_terms.append(c.isNull())
        if _is_text(field.dataType):
            marker_terms.append(F.coalesce(c.startswith(marker), F.lit(False)))
    any_marker = F.lit(False)
    for t in marker_terms:
        any_marker = any_marker | t
    any_null = F.lit(False)
    for t in null_terms:
        any_null = any_null | t
    return any_marker, any_null


def parse_text_timestamp(c: Column, pattern: str = DATE_PATTERN) -> Column:
    """Strictly parse zone-less text as a UTC timestamp; NULL when it does not match.

    A literal UTC designator is appended before parsing, so the result does not
    depend on the session time zone.
    """
    return F.try_to_timestamp(F.concat(c.cast("string"), F.lit("Z")), F.lit(pattern + "X"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def fraud_flag_column(c: Column, data_type: T.DataType | None = None) -> Column:
    """Boolean fraud flag: NULL or zero is false, any other number is true.

    Casting before defaulting keeps boolean inputs valid (true stays true).
    NaN counts as non-zero, as Spark's numeric-to-boolean cast defines.
    """
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        as_bool = F.when(F.isnan(c), F.lit(True)).otherwise(c.cast("boolean"))
    else:
        as_bool = c.cast("boolean")
    return F.coalesce(as_bool, F.lit(False))
