"""Gold-layer balances by account type, updated incrementally from the account change stream."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.incremental import AccountsTable, BalancesByType
from ledgerlake.streaming.job import StreamJob


@dataclass
class AccountBalances(StreamJob):
    """Maintain balances from an initial account ``snapshot``, tolerating out-of-order and duplicate changes."""

    snapshot: DataFrame

    @cached_property
    def accounts(self) -> AccountsTable:
        return AccountsTable(self.spark, self.folder)

    @cached_property
    def _balances(self) -> BalancesByType:
        return BalancesByType(self.spark, f"{self.folder}/balances", self.accounts)

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        self.accounts.open_with(self.snapshot)
        self._balances.catch_up()
        return [self._each_batch(source, "accounts", self._apply)]

    def read(self) -> DataFrame:
        return self._balances.read()

    def _apply(self, changes: DataFrame, load_name: str) -> None:
        self.accounts.merge(changes, load_name)
        self._balances.catch_up()
