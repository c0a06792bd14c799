from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans.erasure import erase_closed_accounts
from ledgerlake.schemas import ACCOUNT_CHANGES, ACCOUNTS, BANK_TRANSACTIONS
from ledgerlake.sources.lake import Lake
from tests.compare import assert_rows
from tests.odd_tables import START

# (CDC operation, day offset from the cutoff) pairs per account. Only the first two accounts are due for erasure.
HISTORIES = {
    "acct-1": [("d", -1)],
    "acct-2": [("d", -2), ("U", -1)],
    "acct-12": [("d", -2), ("c", 5)],
    "acct-4": [("d", 0)],
}
DESCRIPTIONS = {
    "Transfer to ACCT-1, acct-12 and acct-2x": "Transfer to [erased], acct-12 and [erased]x",
    "acct- acct-4": "acct- acct-4",
    None: None,
}


@pytest.fixture
def lake(spark, table, tmp_path) -> Lake:
    lake = Lake(spark, str(tmp_path))
    changes = [
        {
            "change_id": days,
            "cdc_op": operation,
            "cdc_ts": START + timedelta(days),
            "account_id": account_id,
        }
        for account_id, history in HISTORIES.items()
        for operation, days in history
    ]
    account_ids = ("acct-1", "acct-4")
    transactions = [
        {"account_id": account_id, "description": text}
        for account_id in account_ids
        for text in DESCRIPTIONS
    ]
    lake.replace("bronze", "accounts", table(ACCOUNTS, *zip(HISTORIES)))
    lake.replace("bronze", "account_changes", table(ACCOUNT_CHANGES, *changes))
    lake.replace(
        "bronze", "bank_transactions", table(BANK_TRANSACTIONS, *transactions * 2)
    )
    return lake


def test_erasure_removes_eligible_accounts_from_all_lake_files(lake, tmp_path):
    lake.replace("silver", "accounts", lake.read("bronze", "accounts"))
    expected = [
        ("accounts", 4, 2, 0, 2),
        ("account_changes", 6, 3, 0, 3),
        ("bank_transactions", 12, 6, 2, 6),
    ]
    assert_rows(
        erase_closed_accounts(lake, START), [*expected, ("silver_accounts", 4, 2, 0, 2)]
    )
    assert_rows(
        lake.read("bronze", "bank_transactions", ["description"]),
        zip([*DESCRIPTIONS.values()] * 2),
    )
    remaining_ids = {
        account_id
        for file in tmp_path.rglob("*.parquet")
        for account_id in pq.read_table(file)["account_id"].to_pylist()
    }
    assert remaining_ids == {"acct-12", "acct-4"}


def test_rerun_completes_interrupted_erasure(lake, monkeypatch):
    original_replace = Lake.replace

    def fail_on_transactions(self, layer, name, df):
        if name == "bank_transactions":
            raise OSError("the store is down")
        return original_replace(self, layer, name, df)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the store is down"
    ):
        patch.setattr(Lake, "replace", fail_on_transactions)
        erase_closed_accounts(lake, START)
    expected = [
        ("accounts", 2, 0, 0, 2),
        ("account_changes", 6, 3, 0, 3),
        ("bank_transactions", 12, 6, 2, 6),
    ]
    assert_rows(erase_closed_accounts(lake, START), expected)
