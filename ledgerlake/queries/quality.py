"""Data quality checks, profiling and batch/stream reconciliation queries for payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import payload_drift, quality, reconciliation
from ledgerlake.operators.fraud import flag_payments
from ledgerlake.plans.medallion import validate_payments
from ledgerlake.queries.sql_parts import (
    DAY_EXPR,
    DISTINCT_EVENTS_CTE,
    GOLD_CTES,
    LANDED_CTES,
    SILVER_CTE,
    total,
)
from ledgerlake.runtime import ensure_parallelism
from ledgerlake.schemas import PAYMENTS, TEXT
from ledgerlake.sources.inputs import read_table, read_tables
from ledgerlake.sources.lake import Lake


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four data quality checks on payments, alerts and gold volume.

    The checks detect empty loads and non-positive amounts. Failures are reported without stopping the pipeline.
    """
    return quality.quality_report(
        flag_payments(read_table(spark, data_dir, "payments"))
    )


QUALITY_REPORT_SQL = f"""
WITH {GOLD_CTES}
SELECT 'row_count' AS check_name, 'payments' AS table_name, count(*) > 0 AS passed, count(*) AS value FROM silver
UNION ALL SELECT 'amount_positive', 'payments', count(*) = 0, count(*) FROM silver WHERE amount <= 0
UNION ALL SELECT 'fraud_alerts_present', 'fraud_alerts', true, count(*) FROM silver WHERE fraud_flag = 'Yes'
UNION ALL SELECT 'gold_daily_volume', 'gold_daily_volume', count(*) > 0, count(*) FROM gold_daily_volume"""


def payments_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payments and return the quarantined rows with the rules they failed.

    The rules cover the step, type, amount, customer ID, balance arithmetic and label. Valid rows are written
    separately, so no row is dropped.
    """
    return validate_payments(
        Lake.scratch(spark), read_table(spark, data_dir, "payments")
    )


PAYMENTS_VALIDATION_SQL = f"""
WITH {SILVER_CTE}
SELECT * EXCLUDE fraud_flag,
       concat_ws(',',
           if(step >= 1, NULL, 'step'),
           if(type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'), NULL, 'type'),
           if(amount > 0, NULL, 'amount'),
           if(regexp_full_match(customer_id, 'C[0-9]+'), NULL, 'customer'),
           if(amount IS NOT NULL AND old_balance IS NOT NULL AND abs(new_balance
               - if(type = 'CASH_IN', old_balance + amount, greatest(old_balance - amount, 0))) > 0.005,
              'balance', NULL),
           if(is_fraud NOT IN (0, 1), 'label', NULL)) AS reasons
FROM silver WHERE reasons != ''"""


def payments_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and range of each payments column.

    Useful for exploring a new feed. ``top_count`` indicates column skew.
    """
    return quality.profile_columns(read_table(spark, data_dir, "payments"))


_COLUMN_PROFILE_TEMPLATE = """
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM silver GROUP BY {name})) AS top_count,
       min({measure})::DOUBLE AS min_value, max({measure})::DOUBLE AS max_value
FROM silver"""

PAYMENTS_COLUMN_PROFILE_SQL = f"WITH {SILVER_CTE}" + " UNION ALL ".join(
    _COLUMN_PROFILE_TEMPLATE.format(
        name=field.name,
        measure=f"length({field.name})" if field.dataType == TEXT else field.name,
    )
    for field in PAYMENTS
)


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in each payment type's amount distribution against its first-week baseline.

    ``psi`` is the population stability index over eight amount buckets. An increase indicates that thresholds and
    models are becoming stale.
    """
    return quality.compute_amount_drift(read_table(spark, data_dir, "payments"))


AMOUNT_DRIFT_SQL = f"""
WITH banded AS (
    SELECT {DAY_EXPR} AS day, type, len([cut FOR cut IN [50, 100, 250, 500, 1000, 2500, 8000] IF amount > cut]) AS own_band
    FROM payments WHERE step >= 1 AND isfinite(amount)),
shares AS (
    SELECT greatest(day, 7) AS period, type, band, count(*) AS n,
           (count(*) FILTER (own_band = band) + 0.5::DOUBLE) / (count(*) + 4) AS share
    FROM (SELECT *, unnest(range(8)) AS band FROM banded) GROUP BY ALL)
SELECT later.period AS day, later.type, max(later.n) AS txn_count,
       sum((later.share - baseline.share) * ln(later.share / baseline.share)) AS psi
FROM shares later LEFT JOIN shares baseline
  ON baseline.period = 7 AND baseline.band = later.band AND baseline.type IS NOT DISTINCT FROM later.type
WHERE later.period > 7 GROUP BY later.period, later.type"""


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streamed events with batch payments by day and type.

    When the totals differ, the unmatched counts show which source is missing rows.
    """
    return reconciliation.reconcile(
        *read_tables(spark, data_dir, "payments", "payment_events")
    )


_RECONCILIATION_CTES = f"""{SILVER_CTE}, {DISTINCT_EVENTS_CTE},
sides AS (
    SELECT *, row_number() OVER (PARTITION BY in_batch, step, customer_id, type, amount) AS nth FROM (
        SELECT true AS in_batch, step, customer_id, type, amount FROM silver
        UNION ALL
        SELECT false, 1 + floor((epoch_us(event_time) - epoch_us(TIMESTAMP '2026-03-02')) / 3600e6)::BIGINT,
               customer_id, type, amount
        FROM distinct_events)),
paired AS (
    SELECT own.*, other.nth IS NOT NULL AS has_match FROM sides own LEFT JOIN sides other
      ON own.in_batch = (NOT other.in_batch) AND own.step = other.step AND own.customer_id = other.customer_id
     AND own.type = other.type AND own.amount = other.amount AND own.nth = other.nth)"""

BATCH_STREAM_RECONCILIATION_SQL = f"""
WITH {_RECONCILIATION_CTES}
SELECT {DAY_EXPR} AS day, type,
       count(*) FILTER (in_batch) AS batch_count, count(*) FILTER (NOT in_batch) AS stream_count,
       count(*) FILTER (in_batch AND has_match) AS matched,
       count(*) FILTER (in_batch AND NOT has_match) AS batch_only,
       count(*) FILTER (NOT in_batch AND NOT has_match) AS stream_only,
       {total("amount", "FILTER (in_batch)")} AS batch_amount,
       {total("amount", "FILTER (NOT in_batch)")} AS stream_amount
FROM paired GROUP BY day, type"""


def settlement_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose settled amount differs from the amount in their event.

    These explain part of the discrepancy between stream and batch totals. Multiple unmatched events or payments for
    the same customer, type and hour are aggregated into one row with status ``ambiguous``.
    """
    return reconciliation.find_settlement_differences(
        *read_tables(spark, data_dir, "payments", "payment_events")
    )


SETTLEMENT_DIFFERENCES_SQL = f"""
WITH {_RECONCILIATION_CTES}
SELECT step, customer_id, type, count(*) FILTER (NOT in_batch) AS events, count(*) FILTER (in_batch) AS payments,
       {total("CASE WHEN NOT in_batch THEN amount END")} AS announced_amount,
       {total("CASE WHEN in_batch THEN amount END")} AS settled_amount,
       round(settled_amount - announced_amount, 2) AS difference, if(count(*) = 2, 'paired', 'ambiguous') AS status
FROM paired WHERE NOT has_match AND COLUMNS(['step', 'customer_id', 'type', 'amount']) IS NOT NULL
GROUP BY step, customer_id, type HAVING count(DISTINCT in_batch) = 2"""


def stream_resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose resends conflict with the record in the landing zone.

    Ingestion drops all resends as duplicates, so producer corrections are only visible here.
    """
    return reconciliation.find_resend_conflicts(
        ensure_parallelism(read_table(spark, data_dir, "stream_records"))
    )


STREAM_RESEND_CONFLICTS_SQL = f"""
WITH {LANDED_CTES}
SELECT event_id, count(*) AS records, count(DISTINCT (event_ts, type, amount, customer_id, fraud_flag)) AS versions,
       min(sequence_number) AS landed_sequence_number, first(amount ORDER BY sequence_number) AS landed_amount,
       last(amount ORDER BY sequence_number) AS latest_amount
FROM decoded WHERE event_id IS NOT NULL GROUP BY event_id HAVING versions > 1"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in raw stream payloads per day.

    Decoding silently drops extra fields and nulls type mismatches, so producer schema changes are only visible here.
    """
    return payload_drift.detect_schema_drift(
        ensure_parallelism(read_table(spark, data_dir, "stream_records"))
    )


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH objects AS (
    SELECT sequence_number, make_timestamp(epoch_us(arrival_ts))::DATE AS arrival_date,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS object
    FROM stream_records),
sightings AS (
    SELECT sequence_number, arrival_date, entry.key AS field, entry.id::BIGINT AS place,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(entry.type) END AS seen
    FROM objects, json_each(object) entry
    UNION ALL
    SELECT sequence_number, arrival_date, unnest({list(payload_drift.DECLARED_TYPES)}), -1, 'absent'
    FROM objects WHERE object IS NOT NULL
    UNION ALL
    SELECT sequence_number, arrival_date, NULL, -1, 'unreadable' FROM objects WHERE object IS NULL),
observations AS (
    SELECT sequence_number, arrival_date, field, arg_max(seen, place) AS json_type FROM sightings GROUP BY ALL)
SELECT arrival_date, field, json_type,
       CASE WHEN field IS NULL THEN 'unreadable'
            WHEN field NOT IN {tuple(payload_drift.DECLARED_TYPES)} THEN 'undeclared'
            WHEN json_type IN ('null', 'absent') THEN 'missing'
            WHEN json_type = if(field = 'amount', 'number', 'string') THEN 'ok' ELSE 'wrong_type' END AS status,
       count(*) AS records, min(sequence_number) AS first_sequence_number
FROM observations GROUP BY arrival_date, field, json_type"""
