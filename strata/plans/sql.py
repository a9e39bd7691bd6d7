"""Equivalent SQL (DuckDB dialect) for the cleaning, silver and gold results.

These statements restate, over the raw feed tables registered as views under
their own names, what the Spark jobs compute. The tests run them in DuckDB
and compare the results with the Spark output; they are not used at run time.
"""

# A strict 'MM-dd-yyyy HH:mm:ss' parse: exact shape first, then a real date.
def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%m-%d-%Y %H:%M:%S') END")


def _nz(col: str) -> str:
    # A text test: DuckDB 2.0 answers isnan() wrongly next to a pushed-down NULL filter.
    return f"CASE WHEN lower(CAST({col} AS VARCHAR)) = 'nan' THEN 0.0 ELSE {col} END"


def _nomark(*cols: str) -> str:
    return " AND ".join(f"NOT starts_with({c}, '#')" for c in cols)


def _notnull(*cols: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


# Cleaned country rows (markers and NULL rows removed, NaN zeroed, id added).
CLEAN_COUNTRIES_SQL = f"""
SELECT country, alpha3_code, numeric_code, {_nz('lat_avg')} AS lat_avg, {_nz('long_avg')} AS long_avg,
       numeric_code AS id, ingestion_date
FROM country_codes
WHERE {_notnull('country', 'alpha3_code', 'numeric_code', 'lat_avg', 'long_avg')}
  AND {_nomark('country', 'alpha3_code')}
"""

# Current country row per id: latest delivery, then greatest remaining columns.
SILVER_COUNTRY_COORDINATES_SQL = f"""
SELECT country, alpha3_code, numeric_code, lat_avg, long_avg, id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_date DESC, country DESC,
         alpha3_code DESC, numeric_code DESC, lat_avg DESC, long_avg DESC) AS rn
  FROM ({CLEAN_COUNTRIES_SQL})) WHERE rn = 1
"""

# Cleaned customer rows with their delivery day; bad date text removes the row.
CLEAN_CUSTOMERS_DAY_SQL = f"""
SELECT * FROM (
  SELECT id, name, email, segment, country, {_ts('creation_date')} AS creation_date,
         {_ts('last_update_date')} AS last_update_date, ingestion_date
  FROM bank_customers
  WHERE {_notnull('id', 'name', 'email', 'segment', 'country', 'creation_date', 'last_update_date')}
    AND {_nomark('name', 'email', 'segment', 'country', 'creation_date', 'last_update_date')})
WHERE creation_date IS NOT NULL AND last_update_date IS NOT NULL
"""

# The standard cleaner applied to customers: distinct clean rows.
CLEAN_RECORDS_SQL = f"""
SELECT DISTINCT id, name, email, segment, country, creation_date, last_update_date
FROM ({CLEAN_CUSTOMERS_DAY_SQL})
"""

# Current customer per id: latest delivery, latest update, then remaining columns.
SILVER_CUSTOMERS_SQL = f"""
SELECT id, name, email, segment, country, creation_date, last_update_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_date DESC, last_update_date DESC,
         name DESC, email DESC, segment DESC, country DESC, creation_date DESC) AS rn
  FROM ({CLEAN_CUSTOMERS_DAY_SQL})) WHERE rn = 1
"""

_TXN_TEXT = ("type", "countryOrig", "countryDest", "transaction_date", "memo")
_TXN_ALL = ("id", "customer_id", "type", "amount", "countryOrig", "countryDest", "oldBalanceOrig",
            "newBalanceOrig", "oldBalanceDest", "newBalanceDest", "transaction_date", "device",
            "tags", "memo")

# Cleaned, distinct transactions (facts: a bad date becomes NULL, the row stays).
CLEAN_TRANSACTIONS_SQL = f"""
SELECT DISTINCT id, customer_id, type, {_nz('amount')} AS amount, countryOrig, countryDest,
       {_nz('oldBalanceOrig')} AS oldBalanceOrig, {_nz('newBalanceOrig')} AS newBalanceOrig,
       {_nz('oldBalanceDest')} AS oldBalanceDest, {_nz('newBalanceDest')} AS newBalanceDest,
       {_ts('transaction_date')} AS transaction_date, device, tags, memo
FROM bank_transactions
WHERE {_notnull(*_TXN_ALL)} AND {_nomark(*_TXN_TEXT)}
"""

# Cleaned, distinct fraud reports.
CLEAN_FRAUD_REPORTS_SQL = f"""
SELECT DISTINCT id, {_nz('is_fraud')} AS is_fraud, {_ts('report_date')} AS report_date, reporter, case_ref
FROM fraud_reports
WHERE {_notnull('id', 'is_fraud', 'report_date', 'reporter', 'case_ref')}
  AND {_nomark('report_date', 'reporter', 'case_ref')}
"""

# Labelled silver transactions with balance deltas.
SILVER_TRANSACTIONS_SQL = f"""
SELECT t.id, t.customer_id, t.type, t.amount, t.countryOrig, t.countryDest, t.oldBalanceOrig,
       t.newBalanceOrig, t.oldBalanceDest, t.newBalanceDest, t.transaction_date, t.device, t.tags,
       t.memo, r.is_fraud, r.report_date, r.reporter, r.case_ref,
       t.newBalanceOrig - t.oldBalanceOrig AS diffOrig, t.newBalanceDest - t.oldBalanceDest AS diffDest
FROM ({CLEAN_TRANSACTIONS_SQL}) t LEFT JOIN ({CLEAN_FRAUD_REPORTS_SQL}) r ON t.id = r.id
"""

# The denormalised gold table.
GOLD_AGGREGATED_TRANSACTIONS_SQL = f"""
SELECT t.id, t.customer_id, t.type, t.amount, t.oldBalanceOrig, t.newBalanceOrig, t.oldBalanceDest,
       t.newBalanceDest, t.transaction_date, t.device, t.tags, t.memo, t.report_date, t.reporter,
       t.case_ref, t.diffOrig, t.diffDest, c.name, c.email, c.segment, c.country, c.creation_date,
       c.last_update_date, coalesce(t.is_fraud <> 0, false) AS is_fraud,
       o.alpha3_code AS countryOrig, o.country AS countryOrig_name, o.long_avg AS countryLongOrig_long,
       o.lat_avg AS countryLatOrig_lat, d.alpha3_code AS countryDest, d.country AS countryDest_name,
       d.long_avg AS countryLongDest_long, d.lat_avg AS countryLatDest_lat
FROM ({SILVER_TRANSACTIONS_SQL}) t
JOIN ({SILVER_COUNTRY_COORDINATES_SQL}) o ON t.countryOrig = o.alpha3_code
JOIN ({SILVER_COUNTRY_COORDINATES_SQL}) d ON t.countryDest = d.alpha3_code
JOIN ({SILVER_CUSTOMERS_SQL}) c ON c.id = t.customer_id
"""


_TXN_BODY = ", ".join(_TXN_ALL)

# Transactions kept by the marker filter (rows with any NULL go too).
DROP_MARKER_ROWS_SQL = f"""
SELECT * FROM bank_transactions WHERE {_notnull(*_TXN_ALL)} AND {_nomark(*_TXN_TEXT)}
"""

REQUIRE_COLUMNS_SQL = "SELECT * FROM country_codes WHERE country IS NOT NULL"

PARSE_DATE_COLUMNS_SQL = f"""
SELECT id, name, email, segment, country, {_ts('creation_date')} AS creation_date,
       {_ts('last_update_date')} AS last_update_date FROM bank_customers
"""

ENSURE_KEY_SQL = "SELECT *, numeric_code AS id FROM country_codes"


def _z(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR lower(CAST({col} AS VARCHAR)) = 'nan' THEN 0 ELSE {col} END"


FILL_NUMERIC_SQL = f"""
SELECT coalesce(id, 0) AS id, coalesce(customer_id, 0) AS customer_id, type, {_z('amount')} AS amount,
       countryOrig, countryDest, {_z('oldBalanceOrig')} AS oldBalanceOrig,
       {_z('newBalanceOrig')} AS newBalanceOrig, {_z('oldBalanceDest')} AS oldBalanceDest,
       {_z('newBalanceDest')} AS newBalanceDest, transaction_date, device, tags, memo, ingestion_date
FROM bank_transactions
"""

DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_TXN_BODY} FROM bank_transactions"

BALANCE_DELTAS_SQL = """
SELECT id, newBalanceOrig - oldBalanceOrig AS diffOrig, newBalanceDest - oldBalanceDest AS diffDest
FROM bank_transactions
"""

FRAUD_FLAG_SQL = "SELECT id, coalesce(is_fraud <> 0, false) AS is_fraud FROM fraud_reports"

ROLE_PLAYING_JOIN_SQL = f"""
SELECT t.id, o.alpha3_code AS countryOrig, o.country AS countryOrig_name,
       o.long_avg AS countryLongOrig_long, o.lat_avg AS countryLatOrig_lat,
       d.alpha3_code AS countryDest, d.country AS countryDest_name,
       d.long_avg AS countryLongDest_long, d.lat_avg AS countryLatDest_lat
FROM bank_transactions t
JOIN ({SILVER_COUNTRY_COORDINATES_SQL}) o ON t.countryOrig = o.alpha3_code
JOIN ({SILVER_COUNTRY_COORDINATES_SQL}) d ON t.countryDest = d.alpha3_code
"""

DIMENSION_JOIN_SQL = f"""
SELECT t.id, t.customer_id, c.name, c.segment, c.country
FROM bank_transactions t JOIN ({SILVER_CUSTOMERS_SQL}) c ON c.id = t.customer_id
"""

_CUSTOMER_ORDER = ("ingestion_date DESC, last_update_date DESC, name DESC, email DESC, "
                   "segment DESC, country DESC, creation_date DESC")
_CUST_COLS = "id, name, email, segment, country, creation_date, last_update_date"


def _latest_customers(where: str) -> str:
    return f"""
SELECT {_CUST_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_CUSTOMER_ORDER}) AS rn
  FROM ({CLEAN_CUSTOMERS_DAY_SQL}) WHERE {where}) WHERE rn = 1
"""


# Customers before the split day, updated by the rows delivered from it on.
UPSERT_BY_KEY_SQL = f"""
WITH target AS ({_latest_customers("ingestion_date < DATE '2025-04-01'")}),
     updates AS ({_latest_customers("ingestion_date >= DATE '2025-04-01'")})
SELECT * FROM target WHERE id NOT IN (SELECT id FROM updates)
UNION ALL SELECT * FROM updates
"""

# Day-by-day replay with deduplication state: each distinct clean row counts
# on the day it first arrived.
DIMENSION_REPLAY_STATEFUL_SQL = f"""
SELECT {_CUST_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_CUSTOMER_ORDER}) AS rn FROM (
    SELECT {_CUST_COLS}, min(ingestion_date) AS ingestion_date
    FROM ({CLEAN_CUSTOMERS_DAY_SQL}) GROUP BY ALL)) WHERE rn = 1
"""

STREAM_DEDUP_SQL = f"""
SELECT id, customer_id, type, amount, countryOrig, countryDest, transaction_date, memo
FROM ({DISTINCT_ROWS_SQL})
"""

STREAM_STATIC_JOIN_SQL = f"""
SELECT id, customer_id, amount, is_fraud, reporter, case_ref FROM ({SILVER_TRANSACTIONS_SQL})
"""

# Cleaning with NULLs kept: only markers go; NaN still becomes 0.
_KEEP_TXN = f"""
SELECT DISTINCT id, customer_id, type, {_nz('amount')} AS amount, countryOrig, countryDest,
       {_nz('oldBalanceOrig')} AS oldBalanceOrig, {_nz('newBalanceOrig')} AS newBalanceOrig,
       {_nz('oldBalanceDest')} AS oldBalanceDest, {_nz('newBalanceDest')} AS newBalanceDest,
       {_ts('transaction_date')} AS transaction_date, device, tags, memo
FROM bank_transactions
WHERE {" AND ".join(f"coalesce(NOT starts_with({c}, '#'), true)" for c in _TXN_TEXT)}
"""
_KEEP_REPORTS = f"""
SELECT DISTINCT id, {_nz('is_fraud')} AS is_fraud, {_ts('report_date')} AS report_date, reporter, case_ref
FROM fraud_reports
WHERE {" AND ".join(f"coalesce(NOT starts_with({c}, '#'), true)" for c in ('report_date', 'reporter', 'case_ref'))}
"""
SILVER_TRANSACTIONS_KEEP_NULLS_SQL = f"""
SELECT t.id, t.customer_id, t.type, t.amount, t.countryOrig, t.countryDest, t.oldBalanceOrig,
       t.newBalanceOrig, t.oldBalanceDest, t.newBalanceDest, t.transaction_date, t.device, t.tags,
       t.memo, r.is_fraud, r.report_date, r.reporter, r.case_ref,
       t.newBalanceOrig - t.oldBalanceOrig AS diffOrig, t.newBalanceDest - t.oldBalanceDest AS diffDest
FROM ({_KEEP_TXN}) t LEFT JOIN ({_KEEP_REPORTS}) r ON t.id = r.id
"""

PREVIEW_SQL = f"""
SELECT id, customer_id, amount, is_fraud, diffOrig, diffDest FROM ({SILVER_TRANSACTIONS_SQL})
ORDER BY id NULLS FIRST, customer_id NULLS FIRST, type NULLS FIRST, amount NULLS FIRST,
         countryOrig NULLS FIRST, countryDest NULLS FIRST, oldBalanceOrig NULLS FIRST,
         newBalanceOrig NULLS FIRST, oldBalanceDest NULLS FIRST, newBalanceDest NULLS FIRST,
         transaction_date NULLS FIRST, device NULLS FIRST, tags NULLS FIRST, memo NULLS FIRST,
         is_fraud NULLS FIRST, report_date NULLS FIRST, reporter NULLS FIRST, case_ref NULLS FIRST
LIMIT 5
"""

_GOLD = f"({GOLD_AGGREGATED_TRANSACTIONS_SQL})"

GOLD_PROJECTED_SQL = f"SELECT id, customer_id, amount, is_fraud, countryOrig, countryDest FROM {_GOLD}"

REPLACE_TABLE_SQL = f"SELECT id, customer_id, is_fraud, countryOrig, countryDest FROM {_GOLD}"

FRAUD_RATE_BY_CORRIDOR_SQL = f"""
SELECT countryOrig, countryDest, count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate, sum(amount) AS amount_total,
       coalesce(sum(amount) FILTER (WHERE is_fraud), 0.0) AS fraud_amount
FROM {_GOLD} GROUP BY countryOrig, countryDest
"""

FRAUD_RATE_BY_TYPE_SQL = f"""
SELECT type, count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate,
       sum(amount) AS amount_total, avg(amount) AS mean_amount
FROM {_GOLD} GROUP BY type
"""

FRAUD_RATE_BY_SEGMENT_SQL = f"""
SELECT segment, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate, sum(amount) AS amount_total
FROM {_GOLD} GROUP BY segment
"""

DAILY_FRAUD_SUMMARY_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud) AS frauds, sum(amount) AS amount_total,
       count(DISTINCT customer_id) AS customers
FROM {_GOLD} GROUP BY 1
"""

CUSTOMER_RISK_PROFILE_SQL = f"""
SELECT customer_id, count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS frauds,
       sum(amount) AS amount_total, max(amount) AS max_amount,
       count(DISTINCT countryDest) AS dest_countries, min(transaction_date) AS first_seen,
       max(transaction_date) AS last_seen
FROM {_GOLD} GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount_total DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, segment, amount_total, transactions FROM (
  SELECT customer_id, max(name) AS name, max(segment) AS segment, sum(amount) AS amount_total,
         count(*) AS transactions
  FROM {_GOLD} GROUP BY customer_id) ORDER BY amount_total DESC, customer_id LIMIT 100
"""

FRAUD_ALERT_STREAM_SQL = f"""
SELECT id, customer_id, name, amount, countryOrig_name, countryDest_name, report_date
FROM {_GOLD} WHERE is_fraud
"""

HOURLY_VOLUME_STREAM_SQL = f"""
SELECT date_trunc('hour', transaction_date) AS window_start, count(*) AS transactions,
       sum(amount) AS amount_total, count(*) FILTER (WHERE coalesce(is_fraud <> 0, false)) AS frauds
FROM ({SILVER_TRANSACTIONS_SQL}) WHERE transaction_date IS NOT NULL GROUP BY 1
"""

UNMATCHED_REFERENCE_REPORT_SQL = f"""
SELECT * FROM (
  SELECT t.id, t.customer_id, t.countryOrig, t.countryDest,
         t.countryOrig IS NULL OR t.countryOrig NOT IN (SELECT alpha3_code FROM ({SILVER_COUNTRY_COORDINATES_SQL})) AS unknown_origin,
         t.countryDest IS NULL OR t.countryDest NOT IN (SELECT alpha3_code FROM ({SILVER_COUNTRY_COORDINATES_SQL})) AS unknown_destination,
         t.customer_id IS NULL OR t.customer_id NOT IN (SELECT id FROM ({SILVER_CUSTOMERS_SQL})) AS unknown_customer
  FROM ({SILVER_TRANSACTIONS_SQL}) t)
WHERE unknown_origin OR unknown_destination OR unknown_customer
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT id, sum(n) AS deliveries, count(*) AS versions, min(f) AS first_delivery, max(l) AS last_delivery
FROM (SELECT {_TXN_BODY}, count(*) AS n, min(ingestion_date) AS f, max(ingestion_date) AS l
      FROM bank_transactions GROUP BY ALL)
GROUP BY id HAVING sum(n) > 1
"""

CONFLICTING_FRAUD_REPORTS_SQL = f"""
SELECT id, count(*) AS reports, count(*) FILTER (WHERE is_fraud <> 0) AS fraud_reports,
       count(*) FILTER (WHERE is_fraud = 0) AS cleared_reports, min(report_date) AS first_report,
       max(report_date) AS last_report
FROM ({CLEAN_FRAUD_REPORTS_SQL}) GROUP BY id
HAVING count(*) FILTER (WHERE is_fraud <> 0) > 0 AND count(*) FILTER (WHERE is_fraud = 0) > 0
"""

COUNTRY_CODE_CONFLICTS_SQL = f"""
SELECT alpha3_code, count(*) AS ids, list_sort(list(numeric_code)) AS numeric_codes,
       list_sort(list(country)) AS names
FROM ({SILVER_COUNTRY_COORDINATES_SQL}) GROUP BY alpha3_code HAVING count(*) >= 2
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT ingestion_date, count(*) AS rows, count(days_late) AS dated_rows,
       CAST(max(days_late) AS INTEGER) AS max_days_late, count(*) FILTER (WHERE days_late > 7) AS late_rows
FROM (SELECT ingestion_date, date_diff('day', CAST({_ts('transaction_date')} AS DATE), ingestion_date) AS days_late
      FROM bank_transactions)
GROUP BY ingestion_date
"""

_TXN_DAY = f"""
SELECT id, min(first_day) AS txn_day FROM (
  SELECT {_TXN_BODY}, min(ingestion_date) AS first_day FROM (
    SELECT DISTINCT id, customer_id, type, {_nz('amount')} AS amount, countryOrig, countryDest,
           {_nz('oldBalanceOrig')} AS oldBalanceOrig, {_nz('newBalanceOrig')} AS newBalanceOrig,
           {_nz('oldBalanceDest')} AS oldBalanceDest, {_nz('newBalanceDest')} AS newBalanceDest,
           {_ts('transaction_date')} AS transaction_date, device, tags, memo, ingestion_date
    FROM bank_transactions WHERE {_notnull(*_TXN_ALL)} AND {_nomark(*_TXN_TEXT)})
  GROUP BY ALL) GROUP BY id
"""
_REPORT_DAY = f"""
SELECT id, min(ingestion_date) AS any_day, min(ingestion_date) FILTER (WHERE is_fraud <> 0) AS fraud_day
FROM (SELECT id, {_nz('is_fraud')} AS is_fraud, ingestion_date FROM fraud_reports
      WHERE {_notnull('id', 'is_fraud', 'report_date', 'reporter', 'case_ref')}
        AND {_nomark('report_date', 'reporter', 'case_ref')})
GROUP BY id
"""
LATE_REPORT_GAP_SQL = f"""
SELECT t.id, t.txn_day AS txn_ingestion_date, r.fraud_day AS report_ingestion_date,
       CAST(date_diff('day', t.txn_day, r.fraud_day) AS INTEGER) AS days_late
FROM ({_TXN_DAY}) t JOIN ({_REPORT_DAY}) r ON t.id = r.id
WHERE r.fraud_day IS NOT NULL AND r.any_day > t.txn_day
"""

LATE_REPORT_BACKFILL_SQL = f"""
SELECT id, customer_id, amount, is_fraud, report_date, reporter, case_ref FROM ({SILVER_TRANSACTIONS_SQL})
"""

CSV_HEADER_CHECK_SQL = """
SELECT file_name, line AS header FROM indicator_csv_lines
WHERE line_no = 1 AND line <> (SELECT arg_min(line, file_name) FROM indicator_csv_lines WHERE line_no = 1)
"""

MALFORMED_JSON_QUARANTINE_SQL = """
SELECT file_name, line_no, line FROM transaction_json_lines
WHERE trim(line) <> '' AND NOT (left(ltrim(line), 1) = '{' AND json_valid(line))
"""

BRONZE_COUNTRY_CODES_SQL = "SELECT * FROM country_codes"
BRONZE_CUSTOMERS_SQL = "SELECT * FROM bank_customers"
BRONZE_FRAUD_REPORTS_SQL = "SELECT * FROM fraud_reports"
BRONZE_TRANSACTIONS_SQL = f"SELECT {_TXN_BODY}, ingestion_date FROM bank_transactions"
BRONZE_FEEDS_SQL = """
SELECT 'bronze_country_coordinates' AS table_name, count(*) AS rows FROM country_codes
UNION ALL SELECT 'bronze_customers', count(*) FROM bank_customers
UNION ALL SELECT 'bronze_fraud_reports', count(*) FROM fraud_reports
UNION ALL SELECT 'bronze_transactions', count(*) FROM bank_transactions
"""
TRANSACTION_AMOUNTS_SQL = "SELECT id, customer_id, amount, ingestion_date FROM bank_transactions"
TRANSACTION_RESUME_SQL = """
SELECT id, customer_id, amount, transaction_date, ingestion_date FROM bank_transactions
"""
REGISTER_TABLE_SQL = "SELECT id, name, email, ingestion_date FROM bank_customers"
PUBLISHED_LISTING_SQL = "SELECT 'fraud_share' AS share_name, 'gold_aggregated_transactions' AS table_name"

_FEED_CLEAN = {
    "country_codes": (CLEAN_COUNTRIES_SQL, ("country", "alpha3_code", "numeric_code", "lat_avg", "long_avg"),
                      ("country", "alpha3_code"), ()),
    "bank_customers": (CLEAN_RECORDS_SQL, ("id", "name", "email", "segment", "country", "creation_date",
                                           "last_update_date"),
                       ("name", "email", "segment", "country", "creation_date", "last_update_date"),
                       ("creation_date", "last_update_date")),
    "bank_transactions": (CLEAN_TRANSACTIONS_SQL, _TXN_ALL, _TXN_TEXT, ()),
    "fraud_reports": (CLEAN_FRAUD_REPORTS_SQL, ("id", "is_fraud", "report_date", "reporter", "case_ref"),
                      ("report_date", "reporter", "case_ref"), ()),
}


def _loss(feed: str) -> str:
    clean, cols, text, dates = _FEED_CLEAN[feed]
    marker = " OR ".join(f"coalesce(starts_with({c}, '#'), false)" for c in text)
    null = " OR ".join(f"{c} IS NULL" for c in cols)
    bad = " OR ".join(f"({_ts(c)}) IS NULL" for c in dates) or "false"
    out = f"({clean})"
    if feed == "country_codes":
        out = f"(SELECT DISTINCT * EXCLUDE (ingestion_date) FROM ({clean}))"
    return f"""
SELECT '{feed}' AS feed, count(*) AS input_rows, count(*) FILTER (WHERE m) AS marker_rows,
       count(*) FILTER (WHERE n) AS null_rows, count(*) FILTER (WHERE NOT m AND NOT n AND b) AS bad_date_rows,
       count(*) FILTER (WHERE NOT m AND NOT n AND NOT b) - (SELECT count(*) FROM {out}) AS duplicate_rows,
       (SELECT count(*) FROM {out}) AS output_rows
FROM (SELECT ({marker}) AS m, ({null}) AS n, ({bad}) AS b FROM {feed})
"""


CLEANING_LOSS_REPORT_SQL = " UNION ALL ".join(_loss(f) for f in _FEED_CLEAN)

# Weekly volume and fraud rate per corridor.
CORRIDOR_FRAUD_TREND_SQL = f"""
SELECT countryOrig, countryDest, CAST(date_trunc('week', transaction_date) AS DATE) AS week,
       count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate, sum(amount) AS amount_total
FROM {_GOLD} WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3
"""

# Every change of a customer's clean version with its validity interval.
CUSTOMER_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT {_CUST_COLS}, ingestion_date AS valid_from,
                  md5(CAST(({_CUST_COLS}) AS VARCHAR)) AS version_key FROM ({CLEAN_CUSTOMERS_DAY_SQL})),
changed AS (SELECT * FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from, last_update_date, name, email, segment,
                                         country, creation_date)
            QUALIFY version_key IS DISTINCT FROM lag(version_key) OVER w)
SELECT {_CUST_COLS}, valid_from, CAST(row_number() OVER w AS INTEGER) AS version,
       lead(valid_from) OVER w AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY id) AS is_current
FROM changed WINDOW w AS (PARTITION BY id ORDER BY valid_from, last_update_date, name, email, segment, country,
                          creation_date)
"""

# Volume and fraud rate per device channel and operating system.
DEVICE_FRAUD_PROFILE_SQL = f"""
SELECT device.channel AS channel, device.os AS os, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate, sum(amount) AS amount_total
FROM {_GOLD} GROUP BY 1, 2
"""

# Days from transaction to report, per reporter, over labelled silver rows.
REPORT_LATENCY_PROFILE_SQL = f"""
SELECT reporter, count(*) AS reports, count(d) AS dated_reports, avg(d) AS mean_days,
       CAST(min(d) AS INTEGER) AS min_days, CAST(max(d) AS INTEGER) AS max_days
FROM (SELECT reporter, date_diff('day', CAST(transaction_date AS DATE), CAST(report_date AS DATE)) AS d
      FROM ({SILVER_TRANSACTIONS_SQL}) WHERE reporter IS NOT NULL)
GROUP BY reporter
"""

CHARGEBACK_RECOVERY_SQL = f"""
SELECT reporter, CAST(date_trunc('month', happened) AS DATE) AS month, count(*) AS frauds, sum(amount) AS amount_total
FROM (SELECT reporter, id, max(amount) AS amount, min(transaction_date) AS happened
      FROM ({SILVER_TRANSACTIONS_KEEP_NULLS_SQL}) WHERE is_fraud <> 0 GROUP BY reporter, id)
GROUP BY ALL
"""


def _gap(change: str) -> str:
    return f"CASE WHEN lower(CAST({change} AS VARCHAR)) <> 'nan' THEN abs({change}) END"


BALANCE_ANOMALY_REPORT_SQL = f"""
SELECT type, count(DISTINCT id), count(DISTINCT id) FILTER (o > 0.005), count(DISTINCT id) FILTER (d > 0.005),
       count(DISTINCT id) FILTER (o > 0.005 OR d > 0.005), count(DISTINCT id) FILTER (o IS NULL OR d IS NULL),
       max(o) FILTER (o > 0.005), max(d) FILTER (d > 0.005)
FROM (SELECT type, id, {_gap('newBalanceOrig - oldBalanceOrig + amount')} AS o,
             {_gap('newBalanceDest - oldBalanceDest - amount')} AS d
      FROM bank_transactions
      WHERE {' AND '.join(f"coalesce(NOT starts_with({c}, '#'), true)" for c in _TXN_TEXT)})
GROUP BY type
"""

# Past events of the same customer, by window frames that end one second before the event.
TRANSACTION_VELOCITY_SQL = f"""
SELECT id, customer_id, transaction_date, amount, count(*) OVER day, coalesce(sum(amount) OVER day, 0),
       count(*) OVER week, coalesce(sum(amount) OVER week, 0),
       CAST(epoch(transaction_date) - epoch(max(transaction_date) OVER past) AS BIGINT)
FROM (SELECT DISTINCT id, customer_id, transaction_date, amount FROM ({_KEEP_TXN})
      WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
WINDOW day AS (PARTITION BY customer_id ORDER BY transaction_date
               RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       week AS (PARTITION BY customer_id ORDER BY transaction_date
                RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       past AS (PARTITION BY customer_id ORDER BY transaction_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
"""

# Every customer at every transaction time: the latest version not after it, or else the earliest.
_CUSTOMER_THEN_SQL = f"""
SELECT * FROM (
  SELECT k.transaction_date AS happened, c.*, row_number() OVER (
           PARTITION BY k.customer_id, k.transaction_date
           ORDER BY coalesce(c.last_update_date <= k.transaction_date, true) DESC,
                    CASE WHEN c.last_update_date > k.transaction_date THEN -epoch(c.last_update_date)
                         ELSE epoch(c.last_update_date) END DESC,
                    ingestion_date DESC, name DESC, email DESC, segment DESC, country DESC, creation_date DESC) AS rn
  FROM (SELECT DISTINCT customer_id, transaction_date FROM ({SILVER_TRANSACTIONS_SQL})) k
  JOIN ({CLEAN_CUSTOMERS_DAY_SQL}) c ON c.id = k.customer_id) WHERE rn = 1
"""

GOLD_POINT_IN_TIME_SQL = GOLD_AGGREGATED_TRANSACTIONS_SQL.replace(
    f"JOIN ({SILVER_CUSTOMERS_SQL}) c ON c.id = t.customer_id",
    f"JOIN ({_CUSTOMER_THEN_SQL}) c ON c.id = t.customer_id AND c.happened IS NOT DISTINCT FROM t.transaction_date")
