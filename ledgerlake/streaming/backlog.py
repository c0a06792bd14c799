"""Feed stream records to a job in ordered, bounded micro-batches, regardless of file arrival order."""

from __future__ import annotations

import math
from abc import abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.times import DAY, period_number
from ledgerlake.schemas import LONG, STREAM_RECORDS, columns
from ledgerlake.sources import files
from ledgerlake.sources.loads import AppendTable
from ledgerlake.streaming.job import StreamJob

BATCH_RECORDS = 100_000_000
BATCH_DAYS = 7


class OrderedJob(StreamJob):
    """A streaming job whose result depends on record order across micro-batches."""

    @abstractmethod
    def position(self) -> Column:
        """Return the integer sort key that defines the record order."""

    def in_order(
        self, batch_records: int = BATCH_RECORDS, batch_days: int = BATCH_DAYS
    ) -> Backlog:
        """Wrap this job in a ``Backlog``, for sources whose files may be out of order."""
        consumer = replace(self, every=None)
        return Backlog(
            self.spark,
            f"{self.folder}/backlog",
            consumer,
            batch_records,
            batch_days,
            every=self.every,
        )


@dataclass
class Backlog(StreamJob):
    """Range-partition pending records into slices and pass them to ``consumer`` one at a time, in order.

    A slice holds up to roughly ``batch_records`` records and averages ``batch_days`` of arrivals, since each hour adds
    an output partition and each id adds state. Slicing is a single stateless sort. Decoding, deduplication and
    landing run and are checkpointed per slice, so a failure reprocesses only one slice.

    The source must deliver all pending files in one micro-batch, as ``stream_table(..., batch_bytes=None)`` does.
    """

    consumer: OrderedJob
    batch_records: int
    batch_days: int

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        staging = AppendTable(
            self.spark,
            f"{self.folder}/waiting",
            columns(STREAM_RECORDS, slice=LONG),
            ["slice"],
        )

        def process_batch(records: DataFrame, batch_id: int) -> None:
            load_name = f"backlog {batch_id}"
            if staging.has(load_name):
                self._run_consumer()
            else:
                staging.append(
                    records.withColumn("slice", self._slice_number(records)), load_name
                )
            load_dir = staging.folder_of(load_name)
            slice_dirs = [
                name
                for name in files.list_entry_names(self.spark, load_dir)
                if name.startswith("slice=")
            ]
            for slice_id in sorted(
                int(name.removeprefix("slice=")) for name in slice_dirs
            ):
                files.move(
                    self.spark,
                    f"{load_dir}/slice={slice_id}",
                    f"{self.folder}/released/{batch_id}-{slice_id}",
                )
                self._run_consumer()

        return [self._launch(source.writeStream.foreachBatch(process_batch), "slices")]

    def read(self) -> DataFrame:
        return self.consumer.read()

    def _slice_number(self, records: DataFrame) -> Column:
        """Assign slice numbers by approximate quantiles of the sort key. The approximation affects only slice sizes."""
        sort_key = self.consumer.position()
        arrival_days = F.size(F.collect_set(period_number("arrival_ts", DAY)))
        count, days, sketch = records.agg(
            F.count("*"), arrival_days, F.kll_sketch_agg_bigint(sort_key, 2**14)
        ).first()
        num_slices = max(
            math.ceil(count / self.batch_records), math.ceil(days / self.batch_days)
        )
        if num_slices <= 1:
            return F.lit(0)
        ranks = [i / num_slices for i in range(1, num_slices)]
        (bounds,) = (
            self.spark.range(1)
            .select(F.kll_sketch_get_quantile_bigint(F.lit(sketch), F.lit(ranks)))
            .first()
        )
        return _count_boundaries_below(sort_key, sorted(set(bounds)))

    def _run_consumer(self) -> None:
        released_dir = f"{self.folder}/released"
        if files.exists(self.spark, released_dir):
            reader = self.spark.readStream.schema(STREAM_RECORDS).option(
                "recursiveFileLookup", True
            )
            self.consumer.run(reader.parquet(released_dir))


def _count_boundaries_below(
    sort_key: Column, bounds: list[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` less than ``sort_key``."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    above = _count_boundaries_below(sort_key, bounds[mid + 1 :], offset + mid + 1)
    return F.when(sort_key > bounds[mid], above).otherwise(
        _count_boundaries_below(sort_key, bounds[:mid], offset)
    )
