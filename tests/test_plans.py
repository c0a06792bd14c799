from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from ledgerlake.operators import gold
from ledgerlake.operators.fraud import flag_payments
from ledgerlake.operators.reports import kpis
from ledgerlake.plans.batch import (
    BatchInputs,
    run_daily_refresh,
    read_raw_tables,
    run_batch,
)
from ledgerlake.plans.incremental import (
    AccountsTable,
    BalancesByType,
    SilverTransactions,
    VolumeByDay,
)
from ledgerlake.queries.sql_parts import CURRENT_ACCOUNTS_CTES
from ledgerlake.schemas import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    BANK_TRANSACTIONS,
    PAYMENTS,
    POLICY_FILES,
    STOP_WORDS,
)
from ledgerlake.sources.catalog import Catalog
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.loads import KeyedTable
from ledgerlake.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows
from tests.odd_tables import make_edge_case_tables


def stop(*_):
    raise InterruptedError("stopped for the test")


@pytest.fixture
def no_rows(table) -> dict:
    return {
        "payments": table(PAYMENTS),
        "accounts": table(ACCOUNTS),
        "bank_transactions": table(BANK_TRANSACTIONS),
    }


@pytest.fixture
def odd_rows(table) -> dict:
    """Return synthetic edge-case tables with nulls, duplicates, non-finite values and embedded newlines."""
    alert = (1, "TRANSFER", 9000.0, "C1", 9000.0, 0.0, 0)
    return {
        "payments": table(
            PAYMENTS, alert, alert, (None,), (2, "", float("nan")), (3, 'a\n"b"', -1.0)
        ),
        "accounts": table(
            ACCOUNTS, ("a", "two\nlines", None, float("inf")), ("a",), (None,)
        ),
        "bank_transactions": table(
            BANK_TRANSACTIONS, *[("t1", "a", date(2026, 2, 1))] * 3, (None,)
        ),
    }


class TestBatch:
    def test_row_counts_do_not_rescan_tables(
        self, spark, table, odd_rows, tmp_path, monkeypatch
    ):
        df_class = type(odd_rows["payments"])
        scanned_files = []
        original_count = df_class.count
        monkeypatch.setattr(
            df_class,
            "count",
            lambda df: scanned_files.extend(df.inputFiles()) or original_count(df),
        )
        inputs = BatchInputs(
            odd_rows, table(POLICY_FILES, ("a.md", "")), table(STOP_WORDS)
        )
        summary = run_batch(inputs, Lake.scratch(spark), str(tmp_path / "published"))
        assert_rows(
            summary, [(5, 3, 4, 2, 1, "uploaded", 13, "ok", 4, "skipped", 3, 4)]
        )
        assert not [
            file
            for file in scanned_files
            if "/bronze/" in file or "/published/" in file
        ]

    def test_rerun_returns_same_summary(self, spark, small_dir, tmp_path):
        batch_args = (
            Lake.scratch(spark),
            str(tmp_path),
            Warehouse.embedded(spark),
            Catalog.scratch(spark),
        )
        first, second = (
            run_batch(BatchInputs.from_folder(spark, small_dir), *batch_args).first()
            for _ in range(2)
        )
        assert first == second
        assert (first.publish_status, first.query_status, first.warehouse_status) == (
            "uploaded",
            "ok",
            "loaded",
        )

    def test_optional_step_and_check_failures_are_non_fatal(
        self, spark, table, no_rows, tmp_path
    ):
        inputs = BatchInputs(
            no_rows, table(POLICY_FILES, ("a.md", "")), table(STOP_WORDS)
        )
        (tmp_path / "a file").touch()
        summary = run_batch(
            inputs,
            Lake.scratch(spark),
            str(tmp_path / "a file"),
            Warehouse(spark, "jdbc:nothing"),
        )
        assert_rows(
            summary, [(0, 0, 0, 0, 1, "failed", 0, "failed", 0, "failed", 2, 4)]
        )

    def test_fails_without_policy_documents(self, spark, table, no_rows):
        with pytest.raises(ValueError, match="no documents"):
            run_batch(
                BatchInputs(
                    no_rows, table(POLICY_FILES, ("a.txt", "x")), table(STOP_WORDS)
                ),
                Lake.scratch(spark),
            )

    def test_daily_refresh_fails_after_one_retry(self, spark, small_dir):
        completed_steps = []

        def fail_after_silver(step: str) -> None:
            completed_steps.append(step)
            if step == "silver":
                stop()

        refresh_args = (
            read_raw_tables(spark, small_dir),
            Lake.scratch(spark),
            Catalog.scratch(spark),
        )
        with pytest.raises(InterruptedError):
            run_daily_refresh(
                *refresh_args, retry_delay_seconds=0, after_step=fail_after_silver
            )
        assert completed_steps == ["bronze", "silver"] * 2

    def test_kpis_are_zero_for_empty_lake(self, spark):
        assert_rows(kpis(Lake.scratch(spark)), [(0, 0, 0, 0)])


class TestPublishing:

    def test_warehouse_repr_hides_credentials(self, spark):
        # Dummy password used only in this test.
        assert "hunter2" not in repr(
            Warehouse(spark, "jdbc:x://host?password=hunter2", {"password": "hunter2"})
        )


class TestIncremental:
    def test_load_rewrites_only_affected_days(self, spark, table, tmp_path):
        volume = VolumeByDay(spark, str(tmp_path))
        volume.add(
            table(PAYMENTS, (1, "DEBIT", 0.1), (25, "DEBIT", 1.0), (None, None)),
            "first",
        )
        for _ in range(2):
            volume.add(table(PAYMENTS, (24, "DEBIT", 0.2), (None, None)), "late")
        assert_rows(
            volume.read(),
            [
                (1, "DEBIT", 2, 0.3, 0),
                (2, "DEBIT", 1, 1.0, 0),
                (None, None, 2, None, 0),
            ],
            0,
        )
        assert_rows(
            volume.gold.read_load(volume.gold.loads()[-1]).select("day"),
            [(1,), (None,)],
        )
        assert {"day=1", "day=2"} < {
            Path(file).parent.name for file in volume.silver.read().inputFiles()
        }

    def test_gold_recovers_from_load_interrupted_after_silver(
        self, spark, table, tmp_path, monkeypatch
    ):
        volume = VolumeByDay(spark, str(tmp_path))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(KeyedTable, "upsert", stop)
            volume.add(table(PAYMENTS, (1, "DEBIT", 1.0)), "stopped")
        volume.add(table(PAYMENTS, (2, "DEBIT", 2.0)), "next")
        assert_rows(volume.read(), [(1, "DEBIT", 2, 3.0, 0)])

    def test_deduplicates_transactions_across_overlapping_loads(
        self, spark, table, tmp_path
    ):
        rows = [("t1", "a", date(2026, 2, 1)), ("t2", "b", None), ("t3", "a", date.min)]
        silver = SilverTransactions(spark, str(tmp_path))
        accounts = table(ACCOUNTS, ("a",))
        for i, batch in enumerate([rows[:2] * 2, rows[1:2], rows, []]):
            silver.add(table(BANK_TRANSACTIONS, *batch), accounts, f"pull {i}")
        assert_rows(silver.read(), [(*row, None, None, row[1] == "a") for row in rows])

    def test_cdc_merge_is_order_independent_and_idempotent(
        self, spark, table, tmp_path, odd_dir
    ):
        tables = make_edge_case_tables()
        accounts = AccountsTable(spark, str(tmp_path))
        accounts.open_with(table(ACCOUNTS, *tables["accounts"]))
        for i in (0, 1, 2, 3):
            accounts.merge(
                table(ACCOUNT_CHANGES, *tables["account_changes"][i % 3 :: 3]),
                f"load {i}",
            )
        assert_matches_sql(
            accounts.read(),
            f"WITH {CURRENT_ACCOUNTS_CTES} FROM current_accounts",
            odd_dir,
        )
        assert accounts.table.read_load(accounts.table.loads()[-1]).isEmpty()

    def test_balances_do_not_drift_and_empty_account_types_are_removed(
        self, spark, table, tmp_path
    ):
        accounts = AccountsTable(spark, str(tmp_path))
        balances = BalancesByType(spark, str(tmp_path / "balances"), accounts)
        snapshot = [
            ("a", None, "savings", 0.07),
            ("huge", None, "savings", 1e30),
            ("c", None, "credit", 5.0),
        ]
        accounts.open_with(table(ACCOUNTS, *snapshot))
        cdc_metadata = {"change_id": 1, "cdc_ts": datetime(2026, 1, 1, tzinfo=UTC)}
        changes = [
            {"account_id": "huge", "cdc_op": "d"},
            {"account_id": "c", "cdc_op": "u", "account_type": "new"},
        ]
        accounts.merge(
            table(ACCOUNT_CHANGES, *(change | cdc_metadata for change in changes)),
            "load",
        )
        balances.catch_up()
        assert_rows(
            balances.read(), [("savings", 1, 0.07), ("new", 1, None)], tolerance=0
        )
