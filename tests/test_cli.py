"""End-to-end tests of the README's CLI walkthrough, from generating sample data to querying it."""

from __future__ import annotations

import pytest

from ledgerlake.cli import main
from ledgerlake.queries import streams
from tests.compare import assert_rows, to_row_tuples, run_sql


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cli")
    assert main(["sample", "--input", f"{root}/input"]) == 0
    assert (
        main(
            [
                "batch",
                "--input",
                f"{root}/input",
                "--lake",
                f"{root}/lake",
                "--output",
                f"{root}/summary",
            ]
        )
        == 0
    )
    return root


def test_batch_summarizes_sample_data(spark, root):
    summary = spark.read.parquet(f"{root}/summary").first()
    assert summary[:3] == (15_000, 25, 800) and summary.fraud_alerts >= 250
    assert summary[4:] == (3, "skipped", 0, "skipped", 0, "skipped", 4, 4)


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        (["report", "kpis"], "15000"),
        (["report", "alerts", "--rows", "3"], "Yes"),
        (["report", "quality"], "amount_positive"),
        (["sql"], "CASH_OUT"),
        (
            [
                "sql",
                "SELECT count(*) + :n FROM gold_fraud_summary",
                "--parameters",
                '{"n": 7000}',
            ],
            "7002",
        ),
        (["ask", "When is a payment flagged as fraud?"], "alert_handling.md, "),
        (
            ["ask", "When is a payment flagged as fraud?", "--sources", "-k", "1"],
            "alert handling",
        ),
    ],
)
def test_lake_commands_print_expected_output(root, capsys, arguments, printed):
    assert main([*arguments, "--lake", f"{root}/lake"]) == 0
    assert printed in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "reason"),
    [
        (["ask", "hi"], "at least 3"),
        (["sql", "SELECT nothing"], "UNRESOLVED_COLUMN"),
        (["report", "alerts", "--rows", "0"], "1 to 200"),
    ],
)
def test_invalid_request_exits_with_error_message(root, capsys, arguments, reason):
    assert main([*arguments, "--lake", f"{root}/lake"]) == 1
    assert reason in capsys.readouterr().err


def test_sample_does_not_overwrite_existing_input(root, capsys):
    assert main(["sample", "--input", f"{root}/input"]) == 1
    assert "not empty" in capsys.readouterr().err


def test_landed_events_can_be_queried(root, capsys):
    landing_args = ["--landing", f"{root}/landing"]
    assert (
        main(
            [
                "events",
                "--input",
                f"{root}/input",
                "--progress",
                f"{root}/progress",
                *landing_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                "SELECT count(*) || ' events' FROM stream_payments",
                "--lake",
                f"{root}/lake",
                *landing_args,
            ]
        )
        == 0
    )
    assert "20 events" in capsys.readouterr().out
    assert main(["compact", "--lake", f"{root}/lake", *landing_args]) == 0
    assert "|2026-03-02|20 " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("customer-totals", streams.STREAM_CUSTOMER_TOTALS_SQL),
        ("enrichment", streams.STREAM_ALERT_ENRICHMENT_SQL),
        ("drain", streams.STREAM_DRAIN_TO_LANDING_SQL),
        ("balances", streams.STREAM_ACCOUNT_BALANCES_SQL),
        ("scoring", "SELECT DISTINCT event_id FROM payment_events"),
    ],
    ids=lambda value: value if value.islower() else "",
)
def test_streaming_job_row_count_matches_sql(spark, odd_dir, tmp_path, name, statement):
    path_args = [
        "--input",
        odd_dir,
        "--progress",
        f"{tmp_path}/job",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["stream", name, *path_args]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == run_sql(statement, odd_dir).num_rows
    )


@pytest.mark.parametrize(
    "kind", ["payments", "transactions", "account-changes", "policies"]
)
def test_load_with_same_name_is_idempotent(spark, odd_dir, tmp_path, kind):
    arguments = [
        "load",
        kind,
        "monday",
        "--input",
        odd_dir,
        "--table",
        f"{tmp_path}/table",
    ]
    for output in ("first", "second"):
        assert main([*arguments, "--output", f"{tmp_path}/{output}"]) == 0
    first_run_rows = to_row_tuples(spark.read.parquet(f"{tmp_path}/first"))
    assert first_run_rows
    assert_rows(spark.read.parquet(f"{tmp_path}/second"), first_run_rows)


def test_batch_ingests_payment_and_policy_files(spark, root, tmp_path):
    for name, text in {
        "drop/a.csv": "header\n1,DEBIT,5,C1,9,4,1\nnot a payment\n",
        "policies/a.md": "text",
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    file_args = [
        "--payment-files",
        f"{tmp_path}/drop",
        "--policies",
        f"{tmp_path}/policies",
    ]
    path_args = [
        "--input",
        f"{root}/input",
        "--lake",
        f"{tmp_path}/lake",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["batch", *path_args, *file_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").first()[:5] == (1, 25, 800, 1, 1)
    assert (
        spark.read.parquet(f"{tmp_path}/lake/quarantine/payment_lines").first().line
        == "not a payment"
    )
