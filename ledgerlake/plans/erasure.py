"""Erase closed accounts from the lake and redact their IDs in other members' transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.operators.changes import is_known_operation, latest_changes
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import for_each, from_records, materialize
from ledgerlake.schemas import LAKE_TABLES, LONG, TEXT, columns
from ledgerlake.sources import files
from ledgerlake.sources.lake import Lake

ACCOUNT_TABLES = ("accounts", "bank_transactions", "account_changes")
REDACTION_PLACEHOLDER = "[erased]"

_ACCOUNT_ID_PATTERN = "(?i)acct-[0-9]*"
_REPORT_SCHEMA = columns(
    table_name=TEXT,
    rows_before=LONG,
    rows_removed=LONG,
    rows_redacted=LONG,
    rows_after=LONG,
)


def erase_closed_accounts(lake: Lake, cutoff: datetime) -> DataFrame:
    """Rewrite the bronze ``ACCOUNT_TABLES`` without the accounts whose latest change is a delete before ``cutoff``.

    Any existing silver account tables are rewritten too. Each table is fully replaced, so no previous version is
    retained. The change feed identifies the accounts to erase, so it is rewritten last: rerunning an interrupted job
    finds the same accounts. Returns one row of counts per table.
    """
    latest = latest_changes(
        lake.read("bronze", "account_changes").filter(is_known_operation())
    )
    ids = materialize(
        latest.filter((F.col("cdc_op") == "d") & (F.col("cdc_ts") < cutoff)).select(
            "account_id"
        )
    )
    *tables, feed = [("bronze", name) for name in ACCOUNT_TABLES]
    derived = [
        key
        for key, schema in LAKE_TABLES.items()
        if key[0] != "bronze" and "account_id" in schema.names
    ]
    tables += [key for key in derived if files.exists(lake.spark, lake.location(*key))]
    counts = [
        *for_each(lambda key: _erase_from_table(lake, *key, ids), tables),
        _erase_from_table(lake, *feed, ids),
    ]
    return from_records(lake.spark, counts, _REPORT_SCHEMA)


def _erase_from_table(
    lake: Lake, layer: str, name: str, ids_to_erase: DataFrame
) -> dict:
    df = lake.read(layer, name)
    rows_before = df.count()
    remaining = df.join(ids_to_erase, "account_id", "left_anti").withColumn(
        "redacted", F.lit(None).cast("string")
    )
    if "description" in df.columns:
        redactions = materialize(_build_redactions(df, ids_to_erase))
        remaining = HotKeys.find(df, "description").lookup(
            remaining.drop("redacted"), redactions, "left"
        )
        remaining = remaining.withColumn(
            "description", F.coalesce("redacted", "description")
        )
    obs = Observation()
    rows_after = lake.replace(
        layer, name, remaining.observe(obs, F.count("redacted").alias("rows"))
    ).count()
    label = name if layer == "bronze" else f"{layer}_{name}"
    return dict(
        zip(
            _REPORT_SCHEMA.names,
            (label, rows_before, rows_before - rows_after, obs.get["rows"], rows_after),
        )
    )


def _build_redactions(transactions: DataFrame, ids_to_erase: DataFrame) -> DataFrame:
    """Map each distinct ``description`` that mentions an account in ``ids_to_erase`` to its ``redacted`` form."""
    matches = F.regexp_extract_all("description", F.lit(_ACCOUNT_ID_PATTERN), 0)
    descriptions = (
        transactions.select("description")
        .filter(F.col("description").rlike(_ACCOUNT_ID_PATTERN))
        .distinct()
    )
    mentions = descriptions.withColumn(
        "account_id", F.explode(F.transform(matches, lambda match: F.lower(match)))
    )

    def redact_match(prefix: Column, match: Column) -> Column:
        return F.concat_ws(
            "",
            prefix,
            F.when(
                F.array_contains("due", F.lower(match)), REDACTION_PLACEHOLDER
            ).otherwise(match),
        )

    redacted = F.array_join(
        F.zip_with(F.split("description", _ACCOUNT_ID_PATTERN), matches, redact_match),
        "",
    )
    return (
        mentions.join(ids_to_erase, "account_id", "left_semi")
        .groupBy("description")
        .agg(F.collect_set("account_id").alias("due"))
        .select("description", redacted.alias("redacted"))
    )
