"""Investigative queries over the account transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import page_rank, trails, transfers
from ledgerlake.queries.sql_parts import total
from ledgerlake.sources.inputs import read_tables

TRANSFERS_CTE = """
transfers AS (
    SELECT DISTINCT transaction_id, t.account_id AS sender, a.account_id AS receiver, date, amount
    FROM bank_transactions t JOIN accounts a ON description = 'Transfer to ' || a.account_id
    WHERE isfinite(amount) AND amount > 0 AND t.account_id != a.account_id)"""


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to its connected component in the transfer graph.

    This lets an investigator find a whole ring from one account. Transfer direction and dates are ignored.
    """
    return transfers.transfer_groups(_load_transfers(spark, data_dir))


TRANSFER_GROUPS_SQL = f"""
WITH RECURSIVE {TRANSFERS_CTE},
links AS (SELECT sender AS a, receiver AS b FROM transfers UNION SELECT receiver, sender FROM transfers),
reach (account_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reach JOIN links ON a = account_id WHERE b > origin)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY account_id"""


def transfer_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account reachable from a large transfer, with the earliest date the funds could have arrived.

    A path starts with a transfer above the alert threshold and follows any transfer on the same day or later.
    """
    return trails.trace_money(_load_transfers(spark, data_dir))


TRANSFER_TRACE_SQL = f"""
WITH RECURSIVE {TRANSFERS_CTE},
trails (account_id, reached, direct) AS (
    SELECT receiver, date, true FROM transfers WHERE amount > 8000 AND date IS NOT NULL
    UNION
    SELECT receiver, date, false FROM trails JOIN transfers ON sender = account_id AND date >= reached)
SELECT account_id, min(reached) AS first_reached, bool_or(direct) AS direct FROM trails GROUP BY account_id"""


def transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts with 20 iterations of amount-weighted PageRank over the transfer graph.

    High scores indicate collection accounts, where transferred funds converge.
    """
    return page_rank.transfer_rank(_load_transfers(spark, data_dir))


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account received at least 250 and forwarded at least 90% within two days.

    Rapid pass-through indicates a money mule. Each outflow is counted once, against the oldest inflows (FIFO).
    """
    return transfers.find_pass_through_accounts(_load_transfers(spark, data_dir))


PASS_THROUGH_ACCOUNTS_SQL = f"""
WITH RECURSIVE {TRANSFERS_CTE},
moves AS (
    SELECT receiver AS account_id, date, amount AS received, 0::DOUBLE AS sent FROM transfers
    UNION ALL SELECT sender, date, 0::DOUBLE, amount FROM transfers),
days AS (
    SELECT *, row_number() OVER history AS number, sum(received) OVER history AS arrived,
           sum(received) OVER (history RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 3 DAYS PRECEDING) AS expired
    FROM (SELECT account_id, date, round_even({total("received")} * 100, 0) AS received,
                 round_even({total("sent")} * 100, 0) AS sent
          FROM moves WHERE date IS NOT NULL GROUP BY account_id, date)
    WINDOW history AS (PARTITION BY account_id ORDER BY date)),
spent (account_id, number, low, high) AS (
    SELECT DISTINCT account_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM days
    UNION ALL
    SELECT d.account_id, d.number, greatest(high, expired), least(greatest(high, expired) + sent, arrived)
    FROM spent s JOIN days d ON d.account_id = s.account_id AND d.number = s.number + 1),
passed AS (
    SELECT account_id, date, received AS cents,
           least(sum(greatest(least(high, arrived) - greatest(low, arrived - received), 0)), received) AS cents_sent
    FROM days JOIN spent USING (account_id) WHERE received >= 25000 GROUP BY account_id, date, received)
SELECT account_id, date, cents / 100 AS received, cents_sent / 100 AS sent, cents_sent / cents AS share
FROM passed WHERE share >= 0.9"""


def _load_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return transfers.find_transfers(
        *read_tables(spark, data_dir, "bank_transactions", "accounts")
    )
