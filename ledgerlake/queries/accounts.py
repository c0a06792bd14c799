"""Account history and bank transaction reports."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import accounts, changes
from ledgerlake.plans import erasure
from ledgerlake.queries.sql_parts import (
    ACCOUNT_ATTRIBUTE_COLUMNS,
    CURRENT_ACCOUNTS_CTES,
    finite_or_null,
    total,
)
from ledgerlake.runtime import for_each, run_concurrently, new_scratch_path
from ledgerlake.schemas import ACCOUNT_ATTRIBUTES
from ledgerlake.sources.extracts import read_change_feed, write_change_feed
from ledgerlake.sources.inputs import read_table, read_tables
from ledgerlake.sources.lake import Lake

STATEMENT_START = date(2026, 1, 18)
STATEMENT_END = date(2026, 3, 18)


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of every account, with validity periods.

    Supports point-in-time lookups. No-op changes do not create a new version.
    """
    history = changes.account_history(
        *read_tables(spark, data_dir, "accounts", "account_changes")
    )
    return Lake.scratch(spark).replace("silver", "account_history", history)


ACCOUNT_HISTORY_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTES},
states AS (
    SELECT account_id, cdc_ts, CASE WHEN cdc_op != 'd' THEN struct_pack({ACCOUNT_ATTRIBUTE_COLUMNS}) END AS held FROM change_log
    QUALIFY row_number() OVER (PARTITION BY account_id, cdc_ts ORDER BY change_id DESC) = 1),
changed AS (
    SELECT * FROM states
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY account_id ORDER BY cdc_ts NULLS FIRST))
SELECT account_id, count(held) OVER in_order AS version, unnest(held),
       cdc_ts AS valid_from, lead(cdc_ts) OVER in_order AS valid_to
FROM changed WINDOW in_order AS (PARTITION BY account_id ORDER BY cdc_ts NULLS FIRST) QUALIFY held IS NOT NULL"""


def accounts_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the initial and current snapshots, write the result as a JSON change feed, and read it back.

    The feed has one record per account that differs, regardless of the number of intermediate changes.
    """
    lake = Lake.scratch(spark)
    path = new_scratch_path(spark, "changes")
    initial_snapshot, change_feed = read_tables(
        spark, data_dir, "accounts", "account_changes"
    )
    snapshots = run_concurrently(
        lambda: lake.replace("bronze", "accounts", initial_snapshot),
        lambda: lake.replace(
            "silver", "accounts", changes.apply_changes(initial_snapshot, change_feed)
        ),
    )
    net_changes = changes.diff_snapshots(*snapshots)
    write_change_feed(net_changes, path)
    return read_change_feed(spark, path, net_changes.schema)


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in ACCOUNT_ATTRIBUTES
)

ACCOUNTS_NET_CHANGES_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTES}
SELECT coalesce(a.account_id, b.account_id) AS account_id,
       CASE WHEN a.account_id IS NULL THEN 'c' WHEN b.account_id IS NULL THEN 'd' ELSE 'u' END AS cdc_op,
       CASE WHEN cdc_op = 'u' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns,
       a.balance AS old_balance, b.balance AS new_balance
FROM accounts a FULL JOIN current_accounts b ON a.account_id = b.account_id
WHERE changed_columns IS DISTINCT FROM ''"""


def masked_accounts(
    spark: SparkSession, data_dir: str, report_date: date = STATEMENT_END
) -> DataFrame:
    """Return account activity for the dashboard, with account numbers masked.

    An account is ``dormant`` if it has no dated transaction in the 30 days before ``report_date``.
    """
    return accounts.masked_activity(
        *read_tables(spark, data_dir, "accounts", "bank_transactions"), report_date
    )


MASKED_ACCOUNTS_SQL = """
SELECT if(length(account_id) > 4, repeat('*', length(account_id) - 4) || right(account_id, 4),
          repeat('*', length(account_id))) AS masked_id,
       account_type, balance, count(DISTINCT transaction_id) AS txn_count, max(date) AS last_date,
       coalesce(DATE '2026-03-18' - max(date) > 30, true) AS dormant
FROM accounts LEFT JOIN bank_transactions USING (account_id) GROUP BY account_id, account_type, balance"""


def account_daily_balances(
    spark: SparkSession,
    data_dir: str,
    first_day: date = STATEMENT_START,
    last_day: date = STATEMENT_END,
) -> DataFrame:
    """Return each account's closing balance for every day of the statement period.

    Days without transactions are included because statements and interest calculations need daily balances.
    """
    return accounts.daily_balances(
        *read_tables(spark, data_dir, "accounts", "bank_transactions"),
        first_day,
        last_day,
    )


ACCOUNT_DAILY_BALANCES_SQL = f"""
WITH days AS (SELECT account_id, balance, DATE '2026-01-18' + unnest(range(60))::INTEGER AS date FROM accounts),
moved AS (
    SELECT account_id, date, count(*) AS n, {total("amount")} AS amount
    FROM (SELECT DISTINCT * FROM bank_transactions) GROUP BY account_id, date)
SELECT days.account_id, days.date, coalesce(sum(n) FILTER (moved.date = days.date), 0)::BIGINT AS txn_count,
       round(coalesce(sum(amount) FILTER (moved.date = days.date), 0), 2) AS net_outflow,
       round({finite_or_null("balance")} - coalesce({total("amount")}, 0), 2) AS closing_balance
FROM days LEFT JOIN moved ON moved.account_id = days.account_id AND moved.date <= days.date
GROUP BY days.account_id, days.date, balance"""


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up member spending by month, state and category, with subtotals and a grand total.

    The category is the description's first word. ``level`` distinguishes subtotal nulls from missing values.
    """
    return accounts.spend_rollup(
        *read_tables(spark, data_dir, "accounts", "bank_transactions")
    )


SPEND_ROLLUP_SQL = f"""
WITH spending AS (
    SELECT account_id, amount, strftime(date, '%Y-%m') AS month, state,
           nullif(lower(regexp_extract(description, '[A-Za-z]+')), '') AS category
    FROM (SELECT DISTINCT * FROM bank_transactions) LEFT JOIN accounts USING (account_id)
    WHERE isfinite(amount) AND amount > 0)
SELECT (3 - bit_count(grouping(month, state, category)))::BIGINT AS level, month, state, category,
       count(*) AS txn_count, count(DISTINCT account_id) AS account_count, {total("amount")} AS txn_amount
FROM spending GROUP BY ROLLUP (month, state, category) HAVING count(*) > 0"""


def recurring_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring transactions, such as wages, rent and standing orders, and predict their next due dates.

    A series has the same account, description and amount on three or more dates. Its intervals must be at least
    five days and differ by at most three days.
    """
    return accounts.recurring_transactions(
        read_table(spark, data_dir, "bank_transactions")
    )


RECURRING_TRANSACTIONS_SQL = """
WITH gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY account_id, description, amount ORDER BY date) AS gap
    FROM (SELECT DISTINCT account_id, description, amount, date FROM bank_transactions)
    WHERE date IS NOT NULL AND description IS NOT NULL AND isfinite(amount) AND amount != 0)
SELECT account_id, description, amount, count(*) AS occurrences, min(date) AS first_date, max(date) AS last_date,
       round(avg(gap))::BIGINT AS period_days, last_date + period_days::INTEGER AS next_date
FROM gaps GROUP BY account_id, description, amount
HAVING count(*) >= 3 AND min(gap) >= 5 AND max(gap) <= min(gap) + 3"""


def transactions_as_of_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bank transaction to its account as of the transaction date.

    A ``status`` of closed or unknown indicates unexpected account activity.
    """
    tables = read_tables(
        spark, data_dir, "bank_transactions", "accounts", "account_changes"
    )
    return accounts.transactions_as_of(*tables)


TRANSACTIONS_AS_OF_ACCOUNT_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTES}
SELECT transaction_id, t.account_id, date,
       CASE WHEN date IS NULL THEN 'undated' WHEN cdc_op IS NULL THEN 'unknown'
            WHEN cdc_op = 'd' THEN 'closed' ELSE 'open' END AS status,
       if(status = 'open', c.account_type, NULL) AS account_type, if(status = 'open', c.state, NULL) AS state
FROM bank_transactions t LEFT JOIN change_log c
  ON c.account_id = t.account_id AND coalesce(cdc_ts, '-infinity') <= date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY cdc_ts DESC NULLS LAST, change_id DESC) = 1"""


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts closed before March 2026 from the lake and return a summary of affected rows.

    To protect member privacy, their rows are deleted and references in other members' transactions are redacted.
    """
    lake = Lake.scratch(spark)
    for_each(
        lambda name: lake.replace("bronze", name, read_table(spark, data_dir, name)),
        erasure.ACCOUNT_TABLES,
    )
    return erasure.erase_closed_accounts(lake, cutoff=datetime(2026, 3, 1, tzinfo=UTC))


CLOSED_ACCOUNT_ERASURE_SQL = """
WITH due AS (
    SELECT account_id FROM account_changes WHERE cdc_op IN ('c', 'u', 'd') GROUP BY account_id
    HAVING last(cdc_op ORDER BY cdc_ts, change_id) = 'd' AND epoch_us(max(cdc_ts)) < epoch_us(TIMESTAMP '2026-03-01')),
stored AS (
    SELECT *, account_id IN (FROM due) AS removed,
           list_transform(regexp_extract_all(description, '(?i)acct-[0-9]*'), lambda name: lower(name)) AS mentions
    FROM (SELECT 'accounts' AS table_name, account_id, NULL AS description FROM accounts
          UNION ALL SELECT 'account_changes', account_id, NULL FROM account_changes
          UNION ALL SELECT 'bank_transactions', account_id, description FROM bank_transactions))
SELECT table_name, count(account_id) AS rows_before, count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (NOT removed AND list_has_any(mentions, (SELECT list(account_id) FROM due))) AS rows_redacted,
       count(*) FILTER (NOT removed) AS rows_after
FROM unnest(['accounts', 'account_changes', 'bank_transactions']) names (table_name)
LEFT JOIN stored USING (table_name) GROUP BY table_name"""
