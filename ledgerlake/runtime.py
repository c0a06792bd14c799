"""Helpers for Spark sessions, scratch storage and execution tuning."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8
ROWS_PER_TASK_SETTING = "spark.ledgerlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session, in any time zone."""
    builder = SparkSession.builder.appName("ledgerlake")
    if master:
        builder = builder.master(master)
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="ledgerlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid as a directory name or SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{scratch_root(spark)}/ledgerlake/{unique_name(prefix)}"


def overwrite_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it gives the planner accurate
    size statistics, so the broadcast threshold is checked against the actual size rather than an estimate.
    """
    return overwrite_parquet(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``measure`` in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized, observation.get["measure"]


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Call ``write``, which must write all of ``rows``, and return the row count observed in the same pass."""
    observation = Observation()
    write(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def ensure_parallelism(
    rows: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan before expensive per-row work if most cores would be idle. Large scans are unchanged.

    A streaming DataFrame has no partition count yet, so pass ``reference_df``, a batch scan of the same files.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        rows if reference_df is None else reference_df
    ).rdd.getNumPartitions()
    return rows.repartition(cores) if num_partitions < cores / 2 else rows


def repartition_by_row_count(
    rows: DataFrame, expected_rows: float, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` so that each task handles a bounded share of the next step's ``expected_rows``.

    Spark sizes tasks by input bytes, which underestimates the work when a join or explode then multiplies the rows.
    """
    spark = rows.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return rows.repartition(
        max(
            math.ceil(expected_rows / rows_per_task),
            spark.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from in-memory records. Missing fields are null."""
    schema = schema.toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def run_concurrently(*jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def for_each(job: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Apply ``job`` to each item using ``run_concurrently``."""
    return run_concurrently(*(partial(job, item) for item in items))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply ``temporary_settings`` only for keys that are not already set on the session."""
    return temporary_settings(
        spark,
        {key: settings[key] for key in settings if spark.conf.get(key, None) is None},
    )
