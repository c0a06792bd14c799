"""Publish payment events to a topic that consumers can replay."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.payloads import encode_event
from ledgerlake.runtime import from_records
from ledgerlake.schemas import EVENTS, STREAM_RECORDS
from ledgerlake.sources import files
from ledgerlake.sources.inputs import MICRO_BATCH_BYTES
from ledgerlake.streaming.job import StreamJob


@dataclass(frozen=True)
class Sink:
    """File sink configuration. ``format`` can be any file format that Spark supports for streaming writes."""

    format: str
    path: str
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass
class Publisher(StreamJob):
    """Publishes events as JSON records keyed by customer ID. Events without a key are quarantined.

    The topic is written to ``sink``, which defaults to a Parquet directory under the job's folder. All records in a
    micro-batch share one publish timestamp, which also serves as their sequence number.
    """

    shards: int = 16
    sink: Sink | None = None

    def __post_init__(self) -> None:
        self.sink = self.sink or Sink("parquet", f"{self.folder}/records")

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        has_key = F.isnotnull("customer_id") & (F.col("customer_id") != "")
        records_df = source.filter(has_key).select(
            F.unix_micros(F.current_timestamp()).alias("sequence_number"),
            F.concat(
                F.lit("shard-"), F.pmod(F.hash("customer_id"), F.lit(self.shards))
            ).alias("shard_id"),
            F.col("customer_id").alias("partition_key"),
            F.current_timestamp().alias("arrival_ts"),
            encode_event().alias("payload"),
        )
        writer = records_df.writeStream.format(self.sink.format).options(
            **self.sink.options, path=self.sink.path
        )
        return [
            self._launch(writer, "records"),
            self._append(source.filter(~has_key), "set_aside"),
        ]

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.sink.path):
            return from_records(self.spark, [], STREAM_RECORDS)
        return self.spark.read.load(
            self.sink.path, self.sink.format, STREAM_RECORDS, **self.sink.options
        )

    def set_aside(self) -> DataFrame:
        return self._appended("set_aside", EVENTS)

    def subscribe(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest record."""
        reader = self.spark.readStream.schema(STREAM_RECORDS).option(
            "maxBytesPerTrigger", MICRO_BATCH_BYTES
        )
        return reader.load(self.sink.path, self.sink.format, **self.sink.options)
