"""DuckDB SQL fragments shared by the ``*_SQL`` statements in this package."""

from __future__ import annotations


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def total(column: str, clause: str = "") -> str:
    """Build SQL that sums a money column, rounding off floating-point error. ``clause`` is a FILTER or OVER clause."""
    return f"round(fsum({finite_or_null(column)}) {clause}, 4)"


def ranked_sql(subquery: str, measure: str) -> str:
    order_by = f"{measure} DESC NULLS LAST, type NULLS LAST"
    return f"SELECT row_number() OVER (ORDER BY {order_by}) AS position, * FROM ({subquery})"


def utc_timestamp(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def _json_text(field: str) -> str:
    return f"CASE WHEN json_type(object, '$.{field}') = 'VARCHAR' THEN object ->> '$.{field}' END"


DAY_EXPR = "ceil(step / 24)::BIGINT"
RISKY_TYPE_PREDICATE = "type IN ('TRANSFER', 'CASH_OUT')"

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
EVENT_TIME_EXPR = f"CASE WHEN regexp_full_match(event_ts, '{_ISO_TIMESTAMP_PATTERN}') THEN {utc_timestamp('TRY_CAST(event_ts AS TIMESTAMPTZ)')} END"

SILVER_CTE = f"""
silver AS (
    SELECT *, if(is_fraud = 1 OR ({RISKY_TYPE_PREDICATE} AND new_balance = 0 AND amount > 8000), 'Yes', 'No') AS fraud_flag
    FROM (
        SELECT * REPLACE (
            {finite_or_null("amount")} AS amount,
            {finite_or_null("old_balance")} AS old_balance,
            {finite_or_null("new_balance")} AS new_balance)
        FROM payments))"""

GOLD_CTES = f"""{SILVER_CTE},
gold_daily_volume AS (
    SELECT type, count(*) AS txn_count, {total("amount")} AS txn_amount,
           count(*) FILTER (fraud_flag = 'Yes') AS fraud_count
    FROM silver GROUP BY type),
gold_fraud_summary AS (
    SELECT type, count(*) AS alert_count, {total("amount")} AS alert_amount
    FROM silver WHERE fraud_flag = 'Yes' GROUP BY type),
gold_account_balances AS (
    SELECT account_type, count(*) AS account_count, {total("balance")} AS total_balance
    FROM accounts GROUP BY account_type),
models AS (SELECT unnest(['gold_daily_volume', 'gold_fraud_summary', 'gold_account_balances']) AS model),
gold (model, group_value, row_count, total, fraud_count) AS (
    SELECT 'gold_daily_volume', * FROM gold_daily_volume
    UNION ALL SELECT 'gold_fraud_summary', *, NULL FROM gold_fraud_summary
    UNION ALL SELECT 'gold_account_balances', *, NULL FROM gold_account_balances)"""

DISTINCT_EVENTS_CTE = f"""
distinct_events AS (
    SELECT DISTINCT * REPLACE ({finite_or_null("amount")} AS amount), {EVENT_TIME_EXPR} AS event_time FROM payment_events)"""

LANDED_CTES = f"""
decoded AS (
    SELECT * REPLACE ({finite_or_null("amount")} AS amount) FROM (
        SELECT sequence_number, shard_id, {utc_timestamp("arrival_ts")} AS arrival,
               nullif({_json_text("event_id")}, '') AS event_id,
               {_json_text("event_ts")} AS event_ts,
               {_json_text("type")} AS type,
               CASE WHEN json_type(object, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN TRY_CAST(object ->> '$.amount' AS DOUBLE) END AS amount,
               {_json_text("customer_id")} AS customer_id,
               {_json_text("fraud_flag")} AS fraud_flag
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS object FROM stream_records))),
landed AS (
    SELECT *, strftime(arrival, '%Y/%m/%d/%H') AS landing_hour FROM decoded WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sequence_number) = 1)"""

ACCOUNT_ATTRIBUTE_COLUMNS = "member_name, account_type, balance, bank, city, state"

CURRENT_ACCOUNTS_CTES = f"""
change_log AS (
    SELECT account_id, {ACCOUNT_ATTRIBUTE_COLUMNS}, 'c' AS cdc_op, NULL::TIMESTAMP AS cdc_ts, NULL::BIGINT AS change_id FROM accounts
    UNION
    SELECT account_id, {ACCOUNT_ATTRIBUTE_COLUMNS}, cdc_op, {utc_timestamp("cdc_ts")}, change_id
    FROM account_changes WHERE cdc_op IN ('c', 'u', 'd')),
current_accounts AS (
    SELECT account_id, {ACCOUNT_ATTRIBUTE_COLUMNS}, change_id AS last_change_id FROM change_log
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY cdc_ts DESC NULLS LAST, change_id DESC) = 1
        AND cdc_op != 'd')"""

TFIDF_CTES = r"""
markdown AS (
    SELECT file, replace(left(file, -3), '_', ' ') AS title,
           regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'),
                          '^[\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+$', '', 'g') AS text
    FROM policy_files WHERE ends_with(file, '.md')),
term_counts AS (
    SELECT file, term, count(*) AS term_count
    FROM (SELECT file, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM markdown)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY file, term),
vocabulary AS (
    SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM markdown)) / (1 + count(*))) + 1 AS idf
    FROM term_counts GROUP BY term),
weights AS (
    SELECT file, term, term_count * idf AS raw, raw / sqrt(sum(raw * raw) OVER (PARTITION BY file)) AS weight
    FROM term_counts JOIN vocabulary USING (term))"""
