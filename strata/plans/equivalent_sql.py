"""Equivalent SQL by query name (DuckDB dialect over the feed tables as views).

Only queries whose result can be stated exactly have an entry; approximate,
learned and file-format queries are checked by their own laws in the tests.
"""

from strata.plans import sql

QUERIES: dict[str, str] = {
    "clean_records": sql.CLEAN_RECORDS_SQL,
    "clean_fraud_reports": sql.CLEAN_FRAUD_REPORTS_SQL,
    "drop_marker_rows": sql.DROP_MARKER_ROWS_SQL,
    "require_columns": sql.REQUIRE_COLUMNS_SQL,
    "parse_date_columns": sql.PARSE_DATE_COLUMNS_SQL,
    "ensure_key": sql.ENSURE_KEY_SQL,
    "fill_numeric": sql.FILL_NUMERIC_SQL,
    "distinct_rows": sql.DISTINCT_ROWS_SQL,
    "balance_deltas": sql.BALANCE_DELTAS_SQL,
    "fraud_flag": sql.FRAUD_FLAG_SQL,
    "role_playing_join": sql.ROLE_PLAYING_JOIN_SQL,
    "dimension_join": sql.DIMENSION_JOIN_SQL,
    "upsert_by_key": sql.UPSERT_BY_KEY_SQL,
    "dimension_replay_stateful": sql.DIMENSION_REPLAY_STATEFUL_SQL,
    "stream_upsert": sql.SILVER_CUSTOMERS_SQL,
    "stream_dedup": sql.STREAM_DEDUP_SQL,
    "stream_static_join": sql.STREAM_STATIC_JOIN_SQL,
    "silver_country_coordinates": sql.SILVER_COUNTRY_COORDINATES_SQL,
    "silver_customers": sql.SILVER_CUSTOMERS_SQL,
    "silver_transactions": sql.SILVER_TRANSACTIONS_SQL,
    "silver_transactions_keep_nulls": sql.SILVER_TRANSACTIONS_KEEP_NULLS_SQL,
    "gold_aggregated_transactions": sql.GOLD_AGGREGATED_TRANSACTIONS_SQL,
    "ensure_table": sql.SILVER_CUSTOMERS_SQL,
    "replace_table": sql.REPLACE_TABLE_SQL,
    "publish_gold": sql.GOLD_PROJECTED_SQL,
    "published_listing": sql.PUBLISHED_LISTING_SQL,
    "preview": sql.PREVIEW_SQL,
    "fraud_rate_by_corridor": sql.FRAUD_RATE_BY_CORRIDOR_SQL,
    "fraud_rate_by_type": sql.FRAUD_RATE_BY_TYPE_SQL,
    "fraud_rate_by_segment": sql.FRAUD_RATE_BY_SEGMENT_SQL,
    "daily_fraud_summary": sql.DAILY_FRAUD_SUMMARY_SQL,
    "customer_risk_profile": sql.CUSTOMER_RISK_PROFILE_SQL,
    "top_customers_by_volume": sql.TOP_CUSTOMERS_BY_VOLUME_SQL,
    "fraud_alert_stream": sql.FRAUD_ALERT_STREAM_SQL,
    "hourly_volume_stream": sql.HOURLY_VOLUME_STREAM_SQL,
    "cleaning_loss_report": sql.CLEANING_LOSS_REPORT_SQL,
    "unmatched_reference_report": sql.UNMATCHED_REFERENCE_REPORT_SQL,
    "duplicate_delivery_report": sql.DUPLICATE_DELIVERY_REPORT_SQL,
    "conflicting_fraud_reports": sql.CONFLICTING_FRAUD_REPORTS_SQL,
    "country_code_conflicts": sql.COUNTRY_CODE_CONFLICTS_SQL,
    "late_arrival_profile": sql.LATE_ARRIVAL_PROFILE_SQL,
    "late_report_gap": sql.LATE_REPORT_GAP_SQL,
    "late_report_backfill": sql.LATE_REPORT_BACKFILL_SQL,
    "csv_header_check": sql.CSV_HEADER_CHECK_SQL,
    "malformed_json_quarantine": sql.MALFORMED_JSON_QUARANTINE_SQL,
    "corridor_fraud_trend": sql.CORRIDOR_FRAUD_TREND_SQL,
    "customer_version_history": sql.CUSTOMER_VERSION_HISTORY_SQL,
    "device_fraud_profile": sql.DEVICE_FRAUD_PROFILE_SQL,
    "report_latency_profile": sql.REPORT_LATENCY_PROFILE_SQL,
    "chargeback_recovery": sql.CHARGEBACK_RECOVERY_SQL,
    "balance_anomaly_report": sql.BALANCE_ANOMALY_REPORT_SQL,
    "gold_point_in_time": sql.GOLD_POINT_IN_TIME_SQL,
    "transaction_velocity": sql.TRANSACTION_VELOCITY_SQL,
}
