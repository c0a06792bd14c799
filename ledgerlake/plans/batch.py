"""Batch entry points: the full load, and the daily refresh with retries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from ledgerlake.operators.changes import as_creates
from ledgerlake.operators.gold import DAILY_VOLUME
from ledgerlake.operators.quality import quality_report_from_counts
from ledgerlake.operators.reports import DEFAULT_QUERY, SAVED_QUERIES, run_saved_query
from ledgerlake.plans import medallion, publishing
from ledgerlake.plans.warehouse_loads import load_warehouse, verify_load
from ledgerlake.runtime import from_records, run_concurrently
from ledgerlake.schemas import LAKE_TABLES, LONG, PAYMENTS, TEXT, columns
from ledgerlake.search.index import SearchIndex
from ledgerlake.sources import files
from ledgerlake.sources.catalog import Catalog
from ledgerlake.sources.csv_drop import read_csv_drop
from ledgerlake.sources.extracts import write_change_feed
from ledgerlake.sources.inputs import read_table
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.policies import (
    parse_policy_documents,
    read_policy_folder,
    read_stop_words,
)
from ledgerlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = columns(
    payments=LONG,
    accounts=LONG,
    bank_transactions=LONG,
    fraud_alerts=LONG,
    policy_docs=LONG,
    publish_status=TEXT,
    published_outputs=LONG,
    query_status=TEXT,
    query_rows=LONG,
    warehouse_status=TEXT,
    quality_passed=LONG,
    quality_total=LONG,
)


@dataclass(frozen=True)
class BatchInputs:
    """Input DataFrames for the batch job."""

    tables: Mapping[str, DataFrame]
    """Raw tables, keyed by bronze table name."""
    policy_files: DataFrame
    stop_words: DataFrame
    rejected_lines: DataFrame | None = None
    """Malformed lines from the payment files, if payments were loaded from files."""

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        payments_dir: str | None = None,
        policy_dir: str | None = None,
    ) -> BatchInputs:
        """Read the tables in ``data_dir``, taking payments or policies from their own directories if given."""
        csv_drop = (
            read_csv_drop(spark, payments_dir, PAYMENTS) if payments_dir else None
        )
        policies = (
            read_policy_folder(spark, policy_dir)
            if policy_dir
            else read_table(spark, data_dir, "policy_files")
        )
        return cls(
            tables={
                name: (
                    csv_drop.rows
                    if csv_drop and name == "payments"
                    else read_table(spark, data_dir, name)
                )
                for name in medallion.BRONZE_TABLES
            },
            policy_files=policies,
            stop_words=read_stop_words(spark, data_dir),
            rejected_lines=csv_drop.rejected if csv_drop else None,
        )


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in medallion.BRONZE_TABLES}


def search_index_path(lake: Lake) -> str:
    return f"{lake.root}/search_index"


def change_feed_path(lake: Lake) -> str:
    return f"{lake.root}/changes/payments"


def run_batch(
    inputs: BatchInputs,
    lake: Lake,
    publish_to: str | None = None,
    warehouse: Warehouse | None = None,
    catalog: Catalog | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load the lake, export changes, check quality, index the policies and publish. Returns one summary row.

    Publishing, the smoke test query on the published tables and the warehouse load are optional. Each is
    ``skipped`` if it isn't configured, and a ``failed`` step is logged without stopping the run. The published
    tables are registered in ``catalog``, which defaults to a scratch database.
    """
    documents = parse_policy_documents(inputs.policy_files)
    counts, index = run_concurrently(
        lambda: _load_lake(inputs, lake),
        lambda: SearchIndex.build(
            documents, inputs.stop_words, search_index_path(lake)
        ),
    )
    silver = lake.read("silver", "payments")
    publish_result, warehouse_result, _, checks, document_count = run_concurrently(
        lambda: _run_optional_step(
            "publish", publish_to, "uploaded", lambda: _publish(lake, publish_to)
        ),
        lambda: _run_optional_step(
            "warehouse", warehouse, "loaded", lambda: _load_warehouse(lake, warehouse)
        ),
        lambda: write_change_feed(as_creates(silver, run_time), change_feed_path(lake)),
        lambda: _record_quality_report(
            lake, _build_quality_report(lake, counts.silver)
        ),
        index.documents.count,
    )
    query_result = _run_optional_step(
        "query", publish_to, "ok", lambda: _query_published(lake, publish_to, catalog)
    )
    summary = {
        "payments": counts.silver["payments"],
        "accounts": counts.bronze["accounts"],
        "bank_transactions": counts.bronze["bank_transactions"],
        "fraud_alerts": counts.silver["alerts"],
        "policy_docs": document_count,
        "publish_status": publish_result.status,
        "published_outputs": publish_result.size,
        "query_status": query_result.status,
        "query_rows": query_result.size,
        "warehouse_status": warehouse_result.status,
        "quality_passed": sum(check.passed for check in checks),
        "quality_total": len(checks),
    }
    return from_records(lake.spark, [summary], _SUMMARY_SCHEMA)


def _load_lake(inputs: BatchInputs, lake: Lake) -> medallion.LakeCounts:
    if inputs.rejected_lines is not None:
        lake.replace("quarantine", "payment_lines", inputs.rejected_lines)
    counts = medallion.build_lake(lake, inputs.tables)
    # Tables missing from the inputs aren't rewritten, so their rows have to be counted separately.
    skipped = {
        name: lake.read("bronze", name).count()
        for name in medallion.BRONZE_TABLES
        if name not in inputs.tables
    }
    return medallion.LakeCounts(counts.bronze | skipped, counts.silver)


def _publish(lake: Lake, target: str) -> int:
    """Publish the lake and return the number of outputs."""
    return publishing.publish(lake, target, read_back=False).count()


def _load_warehouse(lake: Lake, warehouse: Warehouse) -> int:
    """Load and verify the gold tables, and return the number of tables."""
    gold = medallion.stored_gold(lake)
    return verify_load(gold, load_warehouse(warehouse, gold)).count()


def _query_published(lake: Lake, target: str, catalog: Catalog | None) -> int:
    """Register the published tables, run the default query on them and return its row count."""
    published = publishing.published_lake(lake, target)
    catalog = catalog or Catalog.scratch(lake.spark)
    # An external table with a missing location would silently read as empty.
    if not files.exists(lake.spark, published.location("gold", DAILY_VOLUME.name)):
        raise FileNotFoundError("No gold volume has been published.")
    publishing.register_tables(catalog, published)
    return catalog.run(SAVED_QUERIES[DEFAULT_QUERY]).rows_or_raise().count()


def _build_quality_report(lake: Lake, counts: dict[str, int]) -> DataFrame:
    """Build the quality report from counts collected during the silver write, avoiding a second scan."""
    counts_df = from_records(
        lake.spark, [counts], columns(**dict.fromkeys(counts, LONG))
    )
    return quality_report_from_counts(counts_df, lake.read("gold", DAILY_VOLUME.name))


def _record_quality_report(lake: Lake, report: DataFrame) -> list[Row]:
    """Write a quality report and log any failed checks."""
    checks = lake.replace("gold", "quality_report", report).collect()
    for check in checks:
        if not check.passed:
            log.warning(
                "Quality check %s failed on %s, with %d.",
                check.check_name,
                check.table_name,
                check.value,
            )
    return checks


class _StepResult(NamedTuple):
    status: str
    size: int = 0


def _run_optional_step(
    name: str, setting: object, success_status: str, step: Callable[[], int]
) -> _StepResult:
    if not setting:
        return _StepResult("skipped")
    try:
        return _StepResult(success_status, step())
    except Exception:
        log.exception("The %s step failed; the run goes on.", name)
        return _StepResult("failed")


def _list_layer_files(lake: Lake, layer: str) -> list[list[str]]:
    """List the file names of each table in ``layer``, if that layer exists. Every write produces new file names."""
    return [
        files.list_entry_names(lake.spark, lake.location(*table))
        for table in LAKE_TABLES
        if table[0] == layer
    ]


def run_daily_refresh(
    tables: Mapping[str, DataFrame],
    lake: Lake,
    catalog: Catalog,
    retries: int = 1,
    retry_delay_seconds: float = 60,
    after_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rebuild the lake, run quality checks and return the default report, read from the stored gold table.

    Every step overwrites whole tables, so a retry resumes after the completed steps. It starts over if their tables
    have since been overwritten or have lost files. Once ``retries`` are exhausted, the error is raised.
    On every attempt, ``after_step`` is called with the name of each completed step, including those not rerun.
    """
    completed, file_listings = {}, {}
    steps = {
        "bronze": lambda: medallion.load_bronze(lake, tables),
        "silver": lambda: medallion.build_silver(lake),
        "gold": lambda: medallion.build_gold(lake),
        "quality": lambda: _record_quality_report(
            lake, medallion.check_quality(lake, completed["silver"])
        ),
        "catalog": lambda: catalog.register_lake_table(lake, "gold", DAILY_VOLUME.name),
    }

    def run_attempt() -> DataFrame:
        if any(
            _list_layer_files(lake, name) != listing
            for name, listing in file_listings.items()
        ):
            completed.clear()
        for name, step in steps.items():
            if name not in completed:
                completed[name], file_listings[name] = step(), _list_layer_files(
                    lake, name
                )
            if after_step:
                after_step(name)
        return run_saved_query(catalog)

    for _ in range(retries):
        try:
            return run_attempt()
        except Exception as error:
            log.warning(
                "The daily refresh stopped (%s); trying again in %g seconds.",
                error,
                retry_delay_seconds,
            )
            time.sleep(retry_delay_seconds)
    return run_attempt()
