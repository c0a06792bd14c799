"""Helpers for the steps that run Python on each text."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import chain
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_CACHE_ENTRIES = 340_000
MAX_CACHE_KEY_LENGTH = 48

T = TypeVar("T")
SliceTransform = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


class BoundedCache(dict):
    """A size-bounded cache of ``compute(word)``. Most words in a corpus are repeats, so most lookups are hits.

    A full cache accepts no new entries, since frequent words tend to appear early. It is cleared once misses exceed
    ten times its capacity, in case the vocabulary has drifted.
    """

    __slots__ = ("compute", "entries", "misses")

    def __init__(self, compute: Callable[[Any], Any], entries: int = MAX_CACHE_ENTRIES):
        super().__init__()
        self.compute = compute
        self.entries = entries
        self.misses = 0

    def __missing__(self, word: Hashable) -> Any:
        value = self.compute(word)
        self.misses += 1
        if self.misses > 10 * self.entries:
            self.misses = 1
            self.clear()
        if self.misses <= self.entries and len(word) <= MAX_CACHE_KEY_LENGTH:
            self[word] = value
        return value


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Broadcast ``args`` (plain data of bounded size) and return a getter that tasks call for ``factory(*args)``.

    A Python worker reuses a broadcast across the tasks of a job, so the object is built once per worker.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def map_slices(
    df: DataFrame, column: str, transform: SliceTransform, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on batches of about ``SLICE_BYTES`` of a text or binary column, plus at most one value."""
    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: chain.from_iterable(map(transform, slices(batches, column))),
        schema,
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless explicitly set, since each batch has several off-heap copies."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        starts = np.unique(byte_offsets // SLICE_BYTES, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[[str], tuple], result_ddl: str, column: str = "text"
) -> DataFrame:
    """Replace a text column with the columns in ``result_ddl``, computed by applying ``func`` to each text."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    names = [field.name for field in passthrough_fields]
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        result_columns = zip(*map(func, batch[column].to_pylist()))
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(result_columns, arrow_schema)
        ]
        yield pa.record_batch(
            [*(batch[name] for name in names), *arrays],
            names=[*names, *arrow_schema.names],
        )

    return map_slices(
        df, column, map_batch, StructType([*passthrough_fields, *result_schema])
    )


def filter_by_text(
    df: DataFrame, predicate: Callable[[str], bool], text: Column
) -> DataFrame:
    """Keep the rows whose text satisfies ``predicate``. Only the text is sent to Python; other columns are untouched."""

    def apply_predicate(texts: pa.Array) -> pa.Array:
        return pa.array([predicate(value.as_py()) for value in texts], pa.bool_())

    configure_arrow_batch_size(df.sparkSession)
    return df.where(F.arrow_udf(apply_predicate, "boolean")(text))
