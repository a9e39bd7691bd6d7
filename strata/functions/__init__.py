"""Column-level helpers: names, markers, dates and flags."""

from strata.functions.columns import (
    DATE_PATTERN,
    fraud_flag_column,
    is_marker_or_null,
    marker_predicate,
    parse_text_timestamp,
    sanitize_name,
    sanitize_names,
    utc_date,
)

__all__ = [
    "DATE_PATTERN",
    "fraud_flag_column",
    "is_marker_or_null",
    "marker_predicate",
    "parse_text_timestamp",
    "sanitize_name",
    "sanitize_names",
    "utc_date",
]
