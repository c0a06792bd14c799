from __future__ import annotations

import csv
import gzip
import json
import math
import os
import time
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlake import runtime
from ledgerlake.operators.fraud import flag_payments
from ledgerlake.schemas import (
    ACCOUNTS,
    BANK_TRANSACTIONS,
    BOOLEAN,
    EVENTS,
    LONG,
    PAYMENTS,
    TEXT,
    columns,
    conform,
)
from ledgerlake.sources import files, sample_data
from ledgerlake.sources.catalog import Catalog
from ledgerlake.sources.csv_drop import read_csv_drop
from ledgerlake.sources.lake import Lake, declared_schema
from ledgerlake.sources.landing import LandingZone
from ledgerlake.sources.loads import AppendTable, KeyedTable
from ledgerlake.sources.policies import parse_policy_documents, read_policy_folder
from tests.compare import assert_rows, to_row_tuples

KEY_VALUE_SCHEMA = columns(key=TEXT, value=LONG)


def with_failing_column(df, col_name):
    """Return the DataFrame with a column that raises an error when a task evaluates it."""
    return df.repartition(2).withColumn(
        col_name, F.raise_error(F.concat(F.lit("stopped "), F.spark_partition_id()))
    )


class TestScratchSpace:
    def test_paths_are_unique_and_under_configured_directory(self, spark):
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        assert runtime.new_scratch_path(spark, "a").startswith(
            checkpoint_dir or runtime.scratch_root(spark)
        )
        assert runtime.new_scratch_path(spark, "a") != runtime.new_scratch_path(
            spark, "a"
        )

    def test_requires_checkpoint_dir_on_cluster(self, spark, monkeypatch):
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.new_scratch_path(spark, "a")


class TestLake:
    def test_missing_table_reads_as_empty_with_declared_schema(self, spark):
        accounts = Lake.scratch(spark).read("bronze", "accounts")
        assert accounts.schema == ACCOUNTS and accounts.isEmpty()

    def test_reading_corrupt_table_raises(self, spark, tmp_path):
        lake = Lake(spark, str(tmp_path))
        table_dir = Path(lake.location("bronze", "accounts"))
        table_dir.mkdir(parents=True)
        # Synthetic test file, intentionally corrupt.
        (table_dir / "part-0.parquet").write_text("this is no Parquet file")
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            lake.read("bronze", "accounts").count()

    def test_replace_overwrites_table_even_with_empty_input(self, spark, table):
        lake = Lake.scratch(spark)
        for ids in (["a", "b"], ["c"], [], ["d"]):
            lake.replace("bronze", "accounts", table(ACCOUNTS, *zip(ids)))
            assert_rows(lake.read("bronze", "accounts", only=["account_id"]), zip(ids))

    def test_failed_write_preserves_existing_data(self, spark, table):
        lake = Lake.scratch(spark)
        lake.replace("bronze", "accounts", table(ACCOUNTS, ("old",)))
        with pytest.raises(Exception, match="stopped"):
            lake.replace(
                "bronze",
                "accounts",
                with_failing_column(table(ACCOUNTS, ("new",)), "city"),
            )
        assert_rows(lake.read("bronze", "accounts", only=["account_id"]), [("old",)])

    def test_rejects_undeclared_tables_and_missing_columns(self, spark, table):
        with pytest.raises(ValueError, match="no table gold/typo"):
            Lake.scratch(spark).read("gold", "typo")
        with pytest.raises(ValueError, match="missing: balance"):
            Lake.scratch(spark).replace(
                "bronze", "accounts", table(ACCOUNTS).drop("balance")
            )

    def test_conform_is_idempotent(self, table):
        schema = declared_schema("bronze", "bank_transactions")
        raw = table(
            BANK_TRANSACTIONS,
            ("t1", "a", date(2026, 1, 2), " x\n", math.inf),
            ("t2", "a"),
        )
        expected = [
            ("t1", "a", "2026-01-02", " x\n", None),
            ("t2", "a", None, None, None),
        ]
        assert_rows(
            conform(conform(raw.select(*reversed(raw.columns)), schema), schema),
            expected,
        )


class TestLoads:
    def test_append_is_idempotent_and_atomic(self, spark, table, tmp_path):
        target = AppendTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by=["value"]
        )
        assert target.append(
            table(KEY_VALUE_SCHEMA, ("a", 1), ("a", None)), "2026/03/02 10:00"
        )
        assert not target.append(
            table(KEY_VALUE_SCHEMA, ("again", 1)), "2026/03/02 10:00"
        )
        with pytest.raises(Exception, match="stopped"):
            target.append(
                with_failing_column(table(KEY_VALUE_SCHEMA, ("b", 2)), "key"), "second"
            )
        assert_rows(target.read(), [("a", 1), ("a", None)])
        assert target.append(table(KEY_VALUE_SCHEMA, ("b", 2)), "second")
        assert_rows(target.read(), [("a", 1), ("a", None), ("b", 2)])

    def test_uncommitted_load_files_are_overwritten(self, spark, table, tmp_path):
        table(KEY_VALUE_SCHEMA, ("orphan", 9)).write.parquet(
            str(tmp_path / "load_number=0"), partitionBy="value"
        )
        target = AppendTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by=["value"]
        )
        assert target.read().isEmpty()
        target.append(table(KEY_VALUE_SCHEMA, ("a", 1)), "first")
        assert_rows(target.read(), [("a", 1)])

    def test_upserts_and_deletes_persist_across_compactions(
        self, spark, table, tmp_path
    ):
        target, expected = (
            KeyedTable(
                spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2
            ),
            {},
        )
        batches = [
            {"a": 1, None: 1, "b": 1},
            {"a": 2, "b": None},
            {None: 3},
            {},
            {"b": 5, "a": None},
            {"x": None},
        ]
        for i, batch in enumerate(batches):
            rows = [(key, value, value is None) for key, value in batch.items()]
            target.upsert(
                table(columns(KEY_VALUE_SCHEMA, deleted=BOOLEAN), *rows), f"load {i}"
            )
            expected = {
                key: value
                for key, value in (expected | batch).items()
                if value is not None
            }
            assert_rows(target.read(), expected.items())
        assert len({Path(file).parent for file in target.read().inputFiles()}) <= 2
        assert not target.upsert(table(KEY_VALUE_SCHEMA, ("a", 1)), "load 0")


class TestCsvDrop:
    # Synthetic test lines, intentionally malformed.
    BAD_LINES = (
        "step,type,amount,customer_id,old_balance,new_balance,is_fraud",
        " ",
        "1,A,1,C1,1,1",
        "1,A,1,C1,1,1,0,",
        '1,A,1,C1,1,1,0,"open',
        '1,"A,1,C1,1,1,0',
        '1,A"B,1,C1,1,1,0',
        '1,"A" ,1,C1,1,1,0',
        "," * 100_000,
        *(
            f"1,A,{amount},C1,1,1,0"
            for amount in (
                '"1,250.00"',
                "NaN",
                "Infinity",
                "1e999",
                " 1",
                "1d",
                "0x1p3",
                ".",
            )
        ),
        *(
            f"{step},A,1,C1,1,1,0"
            for step in ("1.0", "9223372036854775808", "١", "1 ", "1L")
        ),
    )
    GOOD_LINES = {
        "1,PAYMENT,10.5,C1,20,9.5,0": (1, "PAYMENT", 10.5, "C1", 20.0, 9.5, 0),
        '"+2"," a,""b"" ","1.5E3", c1,.5,-5.,""': (
            2,
            ' a,"b" ',
            1500.0,
            " c1",
            0.5,
            -5.0,
            None,
        ),
        ",,,,,,": (None,) * 7,
        '-9223372036854775808,"""",,a\rb,,,007': (
            -(2**63),
            '"',
            None,
            "a\rb",
            None,
            None,
            7,
        ),
        ',"'
        + "x" * 50_000
        + '""' * 50_000
        + '",,,,,': (None, "x" * 50_000 + '"' * 50_000, *[None] * 5),
    }

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_every_line_is_loaded_or_rejected(self, spark, tmp_path, line_end):
        lines = [
            "\ufeffStep,Kind",
            *self.GOOD_LINES,
            "",
            *self.BAD_LINES,
            *self.GOOD_LINES,
        ]
        (tmp_path / "a b+c%.csv").write_bytes(line_end.join(lines).encode())
        result = read_csv_drop(spark, str(tmp_path), PAYMENTS)
        assert_rows(
            result.rows,
            [("a b+c%.csv", *values) for values in self.GOOD_LINES.values()] * 2,
        )
        reasons = ["step", *["layout"] * 8, *["amount"] * 8, *["step"] * 5]
        assert_rows(
            result.rejected,
            [
                ("a b+c%.csv", *reject)
                for reject in zip(self.BAD_LINES, reasons, strict=True)
            ],
        )

    @pytest.mark.parametrize(
        "names", [["_late.csv"], ["_late.csv", ".dot.csv", "plain.csv"]]
    )
    def test_loads_hidden_files_but_skips_marker_files(self, spark, tmp_path, names):
        for name in [*names, "_SUCCESS", "_committed_17", ".gone.csv.crc"]:
            (tmp_path / name).write_text("header\n1,A,1,C1,1,1,0\nbad\n")
        result = read_csv_drop(spark, str(tmp_path), PAYMENTS)
        assert_rows(result.rows.select("file", "step"), [(name, 1) for name in names])
        assert_rows(result.rejected, [(name, "bad", "layout") for name in names])

    def test_hidden_files_and_directories_are_copied_on_executors(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(
            files,
            "for_each",
            lambda *_: pytest.fail("The bytes were copied outside the tasks."),
        )
        (tmp_path / "_export.csv" / "day 1").mkdir(parents=True)
        special_char_name = "_a b+c%20#e\N{COMBINING ACUTE ACCENT}.csv"
        for name in (special_char_name, "_export.csv/0", "_export.csv/day 1/0"):
            (tmp_path / name).write_text("header\n1,A,1,C1,1,1,0\n")
        (tmp_path / ".old.csv.gz").write_bytes(
            gzip.compress(b"header\n1,A,1,C1,1,1,0\n")
        )
        counts = (
            read_csv_drop(spark, str(tmp_path), PAYMENTS).rows.groupBy("file").count()
        )
        assert_rows(
            counts, [(special_char_name, 1), ("_export.csv", 2), (".old.csv.gz", 1)]
        )

    def test_loads_hidden_files_from_hadoop_only_filesystem(
        self, spark, tmp_path, caplog
    ):
        (tmp_path / "_late 1%.csv").write_text("header\n1,A,1,C1,1,1,0\n")
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.drops.link./in", tmp_path.as_uri()
        )
        result = read_csv_drop(spark, "viewfs://drops/in", PAYMENTS)
        assert_rows(result.rows.select("file", "step"), [("_late 1%.csv", 1)])
        assert "Tasks can't copy 1 files" in caplog.text

    def test_skips_only_first_line_of_each_file(self, spark, tmp_path):
        line = "1,A,1,C1,1,1,0\n"
        input_dir = tmp_path / "drop zone"
        (input_dir / "export.csv").mkdir(parents=True)
        contents = {"data.csv": line * 300, "blank.csv": "\n" + line}
        contents |= {"export.csv/0": line * 2, "export.csv/1": line * 3}
        for name, text in contents.items():
            (input_dir / name).write_text(text)
        with runtime.default_settings(
            spark, {"spark.sql.files.maxPartitionBytes": "1000"}
        ):
            counts = (
                read_csv_drop(spark, str(input_dir), PAYMENTS)
                .rows.groupBy("file")
                .count()
            )
        assert_rows(counts, [("data.csv", 299), ("blank.csv", 1), ("export.csv", 3)])

    def test_missing_directory_raises(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            read_csv_drop(spark, str(tmp_path / "missing"), PAYMENTS)


def test_landing_zone_replay_appends_only_new_events(spark, table, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    run_ts = F.lit(datetime(2026, 3, 1, 23, 59, tzinfo=UTC))
    for ids in (["a"], ["a", "b"], [], ["a", "b"]):
        zone.append(table(EVENTS, *zip(ids)), run_ts, may_be_landed=True)
    assert_rows(
        zone.read().select("event_id", "landing_hour"),
        [("a", "2026/03/01/23"), ("b", "2026/03/01/23")],
    )
    assert (tmp_path / "year=2026/month=03/day=01/hour=23").is_dir()


def test_policy_folder_yields_one_document_per_markdown_file(spark, tmp_path):
    contents = {
        "a_b c+d.v2.md": "\u00a0One\r\ntwo\rthrée \n",
        "empty.md": "",
        "blank.md": " \n",
    }
    contents |= {"x.MD": "no", "y.txt": ""}
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [("a_b c+d.v2.md", "a b c+d.v2", "One\ntwo\nthrée")]
    expected += [("empty.md", "empty", ""), ("blank.md", "blank", "")]
    assert_rows(
        parse_policy_documents(read_policy_folder(spark, str(tmp_path))), expected
    )


class TestCatalog:
    def test_external_table_reflects_overwrites_and_drop_preserves_data(
        self, spark, table
    ):
        lake = Lake.scratch(spark)
        catalog = Catalog.scratch(spark)
        for ids in ("ab", "c"):
            lake.replace("bronze", "accounts", table(ACCOUNTS, *zip(ids)))
            table_name = catalog.register_lake_table(lake, "bronze", "accounts")
            assert_rows(catalog.table(table_name).select("account_id"), zip(ids))
        catalog.sql(f"DROP TABLE {table_name}")
        assert lake.read("bronze", "accounts").count() == 1

    def test_register_accepts_relative_path_and_rejects_conflicting_location(
        self, spark, table, tmp_path
    ):
        lake = Lake(spark, os.path.relpath(tmp_path / "the lake"))
        catalog = Catalog(
            spark, runtime.unique_name("test"), str(tmp_path / "it's a database")
        )
        lake.replace("bronze", "accounts", table(ACCOUNTS, ("a",)))
        for _ in range(2):
            assert (
                catalog.table(
                    catalog.register_lake_table(lake, "bronze", "accounts")
                ).count()
                == 1
            )
        with pytest.raises(ValueError, match="exists already"):
            catalog.register_lake_table(Lake.scratch(spark), "bronze", "accounts")

    def test_run_binds_parameters_and_limits_rows_only_when_requested(self, spark):
        catalog = Catalog.scratch(spark)
        statement = "SELECT id, :note FROM range(500) WHERE id >= :low ORDER BY id DESC"
        parameters = {"low": 100, "note": "it's {not} SQL"}
        assert to_row_tuples(catalog.run(statement, parameters).rows) == [
            (n, "it's {not} SQL") for n in range(499, 99, -1)
        ]
        assert catalog.run(statement, parameters, max_rows=3).rows.count() == 3
        assert spark.catalog.currentDatabase() == "default"

    @pytest.mark.parametrize(
        ("statement", "reason"),
        [
            ("SELEC 1", "PARSE_SYNTAX_ERROR"),
            ("SELECT * FROM nowhere", "TABLE_OR_VIEW_NOT_FOUND"),
            ("SELECT raise_error('no luck ' || id) FROM range(1)", "no luck 0"),
        ],
    )
    def test_failed_statement_reports_reason(self, spark, statement, reason):
        result = Catalog.scratch(spark).run(statement)
        assert result.status == "failed" and reason in result.reason

    def test_statement_is_cancelled_on_timeout(self, spark):
        start_time = time.monotonic()
        result = Catalog.scratch(spark).run(
            "SELECT max(hash(id)) FROM range(1000000000000)", time_limit_seconds=1
        )
        assert result.status == "failed" and "time limit" in result.reason
        assert time.monotonic() - start_time < 60


class TestSampleData:
    def test_payments_match_expected_distribution_regardless_of_partitioning(
        self, spark
    ):
        payments = sample_data.generate_payments(spark)
        shares = {
            name: count / 15_000
            for name, count in to_row_tuples(payments.groupBy("type").count())
        }
        assert shares == pytest.approx(sample_data.TYPE_SHARES, abs=0.02)
        assert tuple(
            payments.agg(F.sum("is_fraud"), F.min("step"), F.max("step")).first()
        ) == (250, 1, 399)
        with runtime.default_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": "7"}
        ):
            regenerated_rows = to_row_tuples(sample_data.generate_payments(spark))
        assert_rows(payments, regenerated_rows, tolerance=0)

    def test_generates_expected_accounts_and_transactions(self, spark):
        accounts = sample_data.generate_accounts(spark)
        balances = [
            ("checking", 9, 51_354.0),
            ("savings", 8, 44_146.0),
            ("credit", 8, 47_150.0),
        ]
        assert_rows(
            accounts.groupBy("account_type").agg(F.count("*"), F.sum("balance")),
            balances,
        )
        transactions = sample_data.generate_transactions(accounts, date(2026, 3, 18))
        summary_df = transactions.agg(
            F.count_distinct("transaction_id"), F.min("date"), F.max("date")
        )
        assert_rows(summary_df, [(800, date(2026, 1, 18), date(2026, 3, 18))])

    def test_generates_events_from_batch_or_streaming_source(self, spark):
        events = sample_data.generate_events(sample_data.generate_rate_rows(spark, 500))
        assert_rows(
            events.agg(F.count_distinct("event_id"), F.min("event_ts")),
            [(500, "2026-03-02T00:00:00+00:00")],
        )
        assert (
            sample_data.generate_events(spark.readStream.format("rate").load()).dtypes
            == events.dtypes
        )


def test_policy_folder_and_table_yield_same_documents(spark, table, tmp_path):
    contents = {
        "_draft.md": "one",
        ".b.md": "two",
        "_.md": "",
        "_a b%+.md": "three",
        "c.md": "four",
        "_d.txt": "five",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    expected_df = parse_policy_documents(
        table(columns(file=TEXT, text=TEXT), *contents.items())
    )
    assert_rows(
        parse_policy_documents(read_policy_folder(spark, str(tmp_path))),
        to_row_tuples(expected_df),
    )


def test_append_table_compacts_loads_into_fewer_directories(spark, table, tmp_path):
    target = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, merge_after=2)
    for i in range(7):
        target.append(table(KEY_VALUE_SCHEMA, ("a", i)), f"load {i}")
    df = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, merge_after=2).read()
    assert_rows(df, [("a", i) for i in range(7)])
    assert len({file.rpartition("/")[0] for file in df.inputFiles()}) == 3
