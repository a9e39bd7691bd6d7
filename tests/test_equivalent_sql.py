"""Every library query with an exact SQL statement equals it at sf0.01."""

import pytest

from strata.plans import analytics, landing, medallion, quality, equivalent_sql, steps, streams, velocity
from tests.compare import diff, duck, rows_of_df, rows_of_sql

LIBRARY_QUERIES = {
    "clean_records": steps.clean_records,
    "clean_fraud_reports": steps.clean_fraud_reports,
    "drop_marker_rows": steps.drop_marker_rows,
    "require_columns": steps.require_columns,
    "parse_date_columns": steps.parse_date_columns,
    "ensure_key": steps.ensure_key,
    "fill_numeric": steps.fill_numeric,
    "distinct_rows": steps.distinct_rows,
    "balance_deltas": steps.balance_deltas,
    "fraud_flag": steps.fraud_flag,
    "role_playing_join": steps.role_playing_join,
    "dimension_join": steps.dimension_join,
    "upsert_by_key": steps.upsert_by_key,
    "dimension_replay_stateful": steps.dimension_replay_stateful,
    "stream_static_join": steps.stream_static_join,
    "silver_country_coordinates": steps.silver_country_coordinates,
    "silver_customers": steps.silver_customers,
    "silver_transactions": steps.silver_transactions,
    "silver_transactions_keep_nulls": steps.silver_transactions_keep_nulls,
    "gold_aggregated_transactions": steps.gold_aggregated_transactions,
    "ensure_table": steps.ensure_table,
    "replace_table": steps.replace_table,
    "publish_gold": steps.publish_gold,
    "published_listing": steps.published_listing,
    "preview": steps.preview,
    "fraud_rate_by_corridor": analytics.fraud_rate_by_corridor,
    "fraud_rate_by_type": analytics.fraud_rate_by_type,
    "fraud_rate_by_segment": analytics.fraud_rate_by_segment,
    "daily_fraud_summary": analytics.daily_fraud_summary,
    "customer_risk_profile": analytics.customer_risk_profile,
    "top_customers_by_volume": analytics.top_customers_by_volume,
    "fraud_alert_stream": streams.fraud_alert_stream,
    "hourly_volume_stream": streams.hourly_volume_stream,
    "cleaning_loss_report": quality.cleaning_loss_report,
    "unmatched_reference_report": quality.unmatched_reference_report,
    "duplicate_delivery_report": quality.duplicate_delivery_report,
    "conflicting_fraud_reports": quality.conflicting_fraud_reports,
    "country_code_conflicts": quality.country_code_conflicts,
    "late_arrival_profile": quality.late_arrival_profile,
    "late_report_gap": quality.late_report_gap,
    "late_report_backfill": quality.late_report_backfill,
    "csv_header_check": landing.csv_header_check,
    "malformed_json_quarantine": landing.malformed_json_quarantine,
    "corridor_fraud_trend": analytics.corridor_fraud_trend,
    "customer_version_history": quality.customer_version_history,
    "device_fraud_profile": analytics.device_fraud_profile,
    "report_latency_profile": analytics.report_latency_profile,
    "chargeback_recovery": analytics.chargeback_recovery,
    "balance_anomaly_report": quality.balance_anomaly_report,
    "gold_point_in_time": medallion.gold_point_in_time,
    "transaction_velocity": velocity.transaction_velocity,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(LIBRARY_QUERIES))
def test_query_equals_equivalent_sql(spark, sf001, con, name):
    got = rows_of_df(LIBRARY_QUERIES[name](spark, sf001))
    want = rows_of_sql(con, equivalent_sql.QUERIES[name])
    assert not diff(got, want), diff(got, want)
