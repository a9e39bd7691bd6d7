"""The bronze-to-silver cleaner and its individual steps.

Each step takes and returns a DataFrame and works on batch and streaming
input alike. ``clean_records`` chains them in the order the silver jobs use:

1. drop the audit column ``ingestion_date`` (so a redelivery is a duplicate);
2. drop marker rows (a text value starting with ``#``) and, with
   ``nulls="drop"``, rows holding any NULL;
3. require a value in ``country`` when that column exists;
4. parse every column whose name contains ``date`` as a timestamp;
5. add the key ``id`` as a copy of ``numeric_code`` when there is no ``id``;
6. zero-fill numeric NULL and NaN;
7. keep one copy of each distinct row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import DATE_PATTERN, marker_predicate, parse_text_timestamp

AUDIT_COLUMN = "ingestion_date"
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def drop_audit_column(df: DataFrame, column: str = AUDIT_COLUMN) -> DataFrame:
    """Drop the delivery stamp so identical rows from different days compare equal."""
    return df.drop(column)


def drop_marker_rows(df: DataFrame, marker: str = "#", nulls: str = "drop",
                     exclude: Iterable[str] = ()) -> DataFrame:
    """Remove rows whose text value starts with ``marker`` (and NULL rows if ``nulls="drop"``).

    The prefix test is on the raw value: no trimming and no case folding.
    Struct and array columns are only tested for NULL as a whole.
    """
    return df.filter(marker_predicate(df, marker=marker, nulls=nulls, exclude=exclude))


def require_columns(df: DataFrame, columns: Sequence[str] = ("country",)) -> DataFrame:
    """Keep rows with a value in each listed column that the frame has; others pass."""
    present = [c for c in columns if c in df.columns]
    for c in present:
        df = df.filter(F.col(f"`{c}`").isNotNull())
    return df


def date_columns(df: DataFrame, token: str = "date", exclude: Iterable[str] = (AUDIT_COLUMN,)) -> list[str]:
    """Columns whose name contains ``token`` (case-sensitive), except the audit column."""
    skip = set(exclude)
    return [c for c in df.columns if token in c and c not in skip]


def parse_date_columns(df: DataFrame, columns: Sequence[str] | None = None,
                       pattern: str = DATE_PATTERN) -> DataFrame:
    """Turn text date columns into timestamps; text that does not parse becomes NULL.

    Columns default to every name containing ``date``. Columns that are already
    timestamps or dates are left alone.
    """
    if columns is None:
        columns = date_columns(df)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    targets = {}
    for c in columns:
        if isinstance(types[c], (T.TimestampType, T.TimestampNTZType, T.DateType)):
            continue
        targets[c] = parse_text_timestamp(F.col(f"`{c}`"), pattern)
    return df.withColumns(targets) if targets else df


def ensure_key(df: DataFrame, key: str = "id", fallback: str = "numeric_code") -> DataFrame:
    """Append ``key`` as a copy of ``fallback`` when the frame has no ``key`` column."""
    if key in df.columns:
        return df
    if fallback not in df.columns:
        raise ValueError(
            f"cannot derive key: the frame has neither {key!r} nor {fallback!r} "
            f"(columns: {', '.join(df.columns)})"
        )
    return df.withColumn(key, F.col(f"`{fallback}`"))


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Give the columns that ``schema`` names its types, NULL where a value has none in that type; others stay.

    For feeds that send numbers as text now and then. NaN isn't a number here.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    have = {f.name: f.dataType for f in df.schema.fields}
    casts = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in schema.fields if have.get(f.name, f.dataType) != f.dataType}
    real = (T.FloatType, T.DoubleType)
    return df.withColumns({c: F.nanvl(value, F.lit(None).cast(schema[c].dataType)) if isinstance(schema[c].dataType, real) else value
                           for c, value in casts.items()})


def conform_failures(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """``column`` and ``failures``: how many values ``conform`` would turn into NULL. One pass, without a shuffle of rows."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [f.name for f in schema.fields if f.name in df.columns]
    after = conform(df.select(*(F.col(f"`{c}`").alias(f"was {c}") for c in names), *names), schema)
    counts = after.agg(*(F.count_if(F.col(f"`was {c}`").isNotNull() & F.col(f"`{c}`").isNull()).alias(c) for c in names))
    return counts.unpivot([], names, "column", "failures")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def fill_numeric(df: DataFrame, value: float = 0, nulls: bool = True) -> DataFrame:
    """Replace NaN (and, with ``nulls=True``, NULL) in numeric columns by ``value``.

    Text, dates, booleans, structs and arrays are untouched.
    """
    if nulls:
        cols = numeric_columns(df)
        return df.na.fill(value, subset=cols) if cols else df
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    if not floats:
        return df
    return df.withColumns({c: F.nanvl(F.col(f"`{c}`"), F.lit(value).cast(
        df.schema[c].dataType)) for c in floats})


def distinct_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL, NaN equals NaN).

    Batch input uses a partial plus final hash aggregate, so repeated rows are
    collapsed before the shuffle. On a stream this is Spark's stateful
    deduplication, whose state survives restarts through the checkpoint.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def clean_records(df: DataFrame, nulls: str = "drop", kind: str = "dimension",
                  marker: str = "#", required: Sequence[str] = ("country",),
                  date_token: str = "date", date_pattern: str = DATE_PATTERN,
                  key: str = "id", key_fallback: str = "numeric_code",
                  keep_audit: bool = False, dedup: bool = True) -> DataFrame:
    """The standard bronze-to-silver cleaner.

    ``kind="dimension"`` removes rows whose date text fails to parse when
    ``nulls="drop"``; ``kind="fact"`` keeps them with a NULL timestamp.
    With ``keep_audit=True`` the ``ingestion_date`` column is kept (and excluded
    from every test) so a later step can order versions by delivery day; the
    final distinct then ignores it.
    """
    if kind not in ("dimension", "fact"):
        raise ValueError("kind must be 'dimension' or 'fact'")
    audit = [AUDIT_COLUMN] if keep_audit and AUDIT_COLUMN in df.columns else []
    if not audit:
        df = drop_audit_column(df)
    df = drop_marker_rows(df, marker=marker, nulls=nulls, exclude=audit)
    df = require_columns(df, required)
    dcols = [c for c in df.columns if date_token in c and c not in audit]
    text_dates = [c for c in dcols if isinstance(df.schema[c].dataType, T.StringType)]
    df = parse_date_columns(df, dcols, date_pattern)
    if kind == "dimension" and nulls == "drop" and text_dates:
        ok = F.lit(True)
        for c in text_dates:
            ok = ok & F.col(f"`{c}`").isNotNull()
        df = df.filter(ok)
    df = ensure_key(df, key, key_fallback)
    df = fill_numeric(df, 0, nulls=(nulls == "drop"))
    if dedup:
        subset = [c for c in df.columns if c not in audit]
        df = distinct_rows(df, subset if audit else None)
    return df
