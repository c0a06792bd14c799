"""The command line: ``python -m ledgerlake <command>``, or the same arguments through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import queries
from ledgerlake.models.fraud import train_event_model
from ledgerlake.operators import reports
from ledgerlake.plans import batch, events, medallion, publishing
from ledgerlake.plans.incremental import AccountsTable, SilverTransactions, VolumeByDay
from ledgerlake.runtime import build_session, for_each, from_records, overwrite_parquet
from ledgerlake.schemas import LONG, QUESTIONS, TEXT, columns
from ledgerlake.search.index import SearchIndex
from ledgerlake.search.live_index import LiveIndex
from ledgerlake.search.ranking import (
    DEFAULT_HITS,
    MIN_QUESTION_LENGTH,
    answer_questions,
    answer_sources,
)
from ledgerlake.sources import files
from ledgerlake.sources.catalog import DEFAULT_TIME_LIMIT_SECONDS, Catalog
from ledgerlake.sources.inputs import read_table, read_tables, stream_table, table_path
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.landing import LandingZone
from ledgerlake.sources.policies import parse_policy_documents, read_stop_words
from ledgerlake.sources.sample_data import generate_sample_tables
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.streaming import alerts, monitors
from ledgerlake.streaming.backlog import OrderedJob
from ledgerlake.streaming.balances import AccountBalances
from ledgerlake.streaming.job import StreamJob
from ledgerlake.streaming.landing import Drain
from ledgerlake.streaming.records import BoundedDeduplication
from ledgerlake.streaming.sessions import CustomerSessions

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_PATH_ARG_HELP = {
    "input": "folder of input tables, named <table>.parquet",
    "lake": "root folder of the lake",
    "landing": "folder of the JSON landing zone",
    "progress": "folder in which the job keeps its progress and its tables",
    "table": "folder of the stored table",
}

_REPORTS: dict[str, Callable[[Lake, int], DataFrame]] = {
    "kpis": lambda lake, _: reports.kpis(lake),
    "payments": lambda lake, n: reports.preview(lake.read("silver", "payments"), n),
    "alerts": lambda lake, n: reports.preview(lake.read("silver", "fraud_alerts"), n),
    "transactions": lambda lake, n: reports.preview(
        lake.read("bronze", "bank_transactions"), n
    ),
    "accounts": lambda lake, _: lake.read("bronze", "accounts"),
    "amounts": lambda lake, _: reports.amount_by_type(lake.read("silver", "payments")),
    "quality": lambda lake, _: medallion.check_quality(lake),
}

_POLICY_LOADS = {"policies": "policy_files", "policy-revisions": "policy_revisions"}
# Each streaming job, and the input table that it follows.
_STREAM_JOBS: dict[str, tuple[type[StreamJob], str]] = {
    "hourly-volume": (monitors.HourlyVolume, "payment_events"),
    "customer-totals": (monitors.CustomerTotals, "payment_events"),
    "sessions": (CustomerSessions, "payment_events"),
    "velocity": (alerts.VelocityAlerts, "payment_events"),
    "cash-outs": (alerts.TransferCashOuts, "payment_events"),
    "enrichment": (alerts.AlertEnrichment, "payment_events"),
    "scoring": (alerts.FraudScoring, "payment_events"),
    "drain": (Drain, "stream_records"),
    "deduplication": (BoundedDeduplication, "stream_records"),
    "lateness": (monitors.LatenessReport, "stream_records"),
    "heavy-customers": (monitors.HeavyCustomers, "stream_records"),
    "balances": (AccountBalances, "account_changes"),
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of ``ledgerlake.queries``, by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _sample(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write made-up input tables to a new folder."""
    if files.list_entry_names(spark, args.input):
        raise ValueError(f"{args.input} is not empty.")
    tables = generate_sample_tables(spark, datetime.now(UTC).date(), args.scale)

    def write(name: str) -> dict:
        return {
            "table": name,
            "rows": overwrite_parquet(
                tables[name], table_path(args.input, name)
            ).count(),
        }

    return from_records(spark, for_each(write, tables), columns(table=TEXT, rows=LONG))


def _batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the whole batch job."""
    inputs = batch.BatchInputs.from_folder(
        spark, args.input, args.payment_files, args.policies
    )
    catalog = Catalog(spark, args.database) if args.database else None
    return batch.run_batch(
        inputs,
        Lake(spark, args.lake),
        args.publish,
        Warehouse.configured(spark),
        catalog,
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild and check the lake, with one retry, and print the volume report."""
    return batch.run_daily_refresh(
        batch.read_raw_tables(spark, args.input),
        Lake(spark, args.lake),
        Catalog.scratch(spark),
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add one named load to a table that is kept current load by load."""
    if args.kind in _POLICY_LOADS:
        index = LiveIndex(spark, args.table)
        index.deliver(
            parse_policy_documents(
                read_table(spark, args.input, _POLICY_LOADS[args.kind])
            ),
            args.name,
        )
        return index.corpus(read_stop_words(spark, args.input)).vector_sizes()
    if args.kind == "payments":
        table = VolumeByDay(spark, args.table)
        table.add(read_table(spark, args.input, "payments"), args.name)
    elif args.kind == "transactions":
        table = SilverTransactions(spark, args.table)
        table.add(
            *read_tables(spark, args.input, "bank_transactions", "accounts"), args.name
        )
    else:
        table = AccountsTable(spark, args.table)
        if not table.is_open():
            table.open_with(read_table(spark, args.input, "accounts"))
        table.merge(read_table(spark, args.input, "account_changes"), args.name)
    return table.read()


def _events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land the payment events that have arrived since the last run."""
    return events.run_events(
        stream_table(spark, args.input, "payment_events"),
        args.progress,
        args.topic,
        args.landing,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one streaming job from where it last stopped, and print its table."""
    job, source = _STREAM_JOBS[args.name]
    needs = {}
    if job is Drain:
        needs["zone"] = LandingZone(spark, args.landing or f"{args.progress}/landing")
    elif job is AccountBalances:
        needs["snapshot"] = read_table(spark, args.input, "accounts")
    elif job is alerts.AlertEnrichment:
        needs["payments"] = read_table(spark, args.input, "payments")
    elif job is alerts.FraudScoring:
        needs["model_path"] = model_path = f"{args.progress}/model"
        if not files.exists(spark, model_path):
            train_event_model(read_table(spark, args.input, "payments"), model_path)
    configured = job(spark, args.progress, every=args.every, **needs)
    if isinstance(configured, OrderedJob):
        return (
            configured.in_order()
            .run(stream_table(spark, args.input, source, batch_bytes=None))
            .read()
        )
    return configured.run(stream_table(spark, args.input, source)).read()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the landing zone as the lake's silver events, stored by date, and print its control totals."""
    return events.summarize_events_by_date(
        events.compact_landing(LandingZone(spark, args.landing), Lake(spark, args.lake))
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print one of the dashboard's tables."""
    return _REPORTS[args.name](Lake(spark, args.lake), args.rows)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a statement, or a saved query by its name, on the lake's tables."""
    catalog = Catalog.scratch(spark)
    zone = LandingZone(spark, args.landing) if args.landing else None
    publishing.register_tables(catalog, Lake(spark, args.lake), zone)
    statement = reports.SAVED_QUERIES.get(args.statement, args.statement)
    return catalog.run(statement, args.parameters, args.time_limit).rows_or_raise()


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a question from the lake's policy index."""
    if len(args.question) < MIN_QUESTION_LENGTH:
        raise ValueError(f"A question needs at least {MIN_QUESTION_LENGTH} characters.")
    index = SearchIndex.load(spark, batch.search_index_path(Lake(spark, args.lake)))
    questions = from_records(
        spark, [{"question_id": 1, "question": args.question}], QUESTIONS
    )
    return (answer_sources if args.sources else answer_questions)(
        index, questions, args.k
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return get_builtin_queries()[args.name](spark, args.input)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerlake", description="A payments lakehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in folders:
            sub.add_argument(f"--{name}", required=True, help=_PATH_ARG_HELP[name])
        sub.add_argument(
            "--rows",
            type=int,
            default=reports.DEFAULT_PREVIEW_ROWS,
            help="number of rows to print",
        )
        sub.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of printing",
        )
        return sub

    command(_sample, "input").add_argument(
        "--scale", type=int, default=1, help="1 gives 15,000 payments"
    )

    sub = command(_batch, "input", "lake")
    sub.add_argument(
        "--payment-files", help="take payments from this drop folder of CSV files"
    )
    sub.add_argument(
        "--policies", help="take policies from this folder of Markdown files"
    )
    sub.add_argument(
        "--publish", help="folder to publish Parquet tables and CSV extracts to"
    )
    sub.add_argument(
        "--database", help="database in which to register the published tables"
    )

    command(_daily, "input", "lake")

    sub = command(_load, "input", "table")
    sub.add_argument(
        "kind", choices=("payments", "transactions", "account-changes", *_POLICY_LOADS)
    )
    sub.add_argument(
        "name", help="the load's name; a load of the same name is not applied again"
    )

    sub = command(_events, "input", "progress", "landing")
    sub.add_argument(
        "--topic", help="folder of the topic; without one, events land directly"
    )

    sub = command(_stream, "input", "progress")
    sub.add_argument("name", choices=_STREAM_JOBS)
    sub.add_argument(
        "--every",
        help="keep running, with a micro-batch at this interval, such as '10 seconds'",
    )
    sub.add_argument(
        "--landing",
        help="where the drain lands events; by default inside the job's folder",
    )

    command(_compact, "landing", "lake")

    command(_report, "lake").add_argument("name", choices=_REPORTS)

    sub = command(_sql, "lake")
    sub.add_argument(
        "statement",
        nargs="?",
        default=reports.DEFAULT_QUERY,
        help=", ".join(reports.SAVED_QUERIES),
    )
    sub.add_argument(
        "--parameters",
        type=json.loads,
        help="a JSON object with the values of :name parameters",
    )
    sub.add_argument(
        "--landing", help="also expose this landing zone as stream_payments"
    )
    sub.add_argument(
        "--time-limit",
        type=float,
        default=DEFAULT_TIME_LIMIT_SECONDS,
        help="in seconds",
    )

    sub = command(_ask, "lake")
    sub.add_argument("question")
    sub.add_argument("-k", type=int, default=DEFAULT_HITS, help="number of sources")
    sub.add_argument(
        "--sources",
        action="store_true",
        help="print each source's title, file, text and score",
    )

    sub, ready_made = command(_query, "input"), get_builtin_queries()
    sub.add_argument(
        "name", choices=ready_made, metavar="name", help="one of the queries below"
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n\n".join(
        f"{name}\n{inspect.getdoc(query)}" for name, query in ready_made.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, RuntimeError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False, vertical=args.run in (_batch, _ask))
    return 0
