"""JDBC access to the reporting warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ledgerlake.runtime import is_local, unique_name

URL_SETTING = "spark.ledgerlake.warehouse.url"


@dataclass(frozen=True)
class Warehouse:
    """A JDBC client. The URL and ``options`` (such as ``user``) may contain secrets and are omitted from ``repr``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Warehouse | None:
        """Return the warehouse set in the Spark session config, or None if there is none."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Warehouse:
        """Create an in-memory Derby warehouse. It is visible only to the driver, so it requires local mode."""
        if not is_local(spark):
            raise RuntimeError(
                f"Executors can't reach an embedded database. Set {URL_SETTING}."
            )
        return cls(spark, f"jdbc:derby:memory:{unique_name('warehouse')};create=true")

    def query(self, statement: str) -> DataFrame:
        """Run a SELECT in the warehouse, using its SQL dialect, and return the result as a DataFrame."""
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, url=self.url, query=statement)
            .load()
        )

    def table(self, name: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, url=self.url, dbtable=name)
            .load()
        )

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Drop the table if it exists, create it with the schema of ``df`` and insert the rows."""
        self._writer(name, df).save(mode="overwrite")

    def overwrite_with_text_limit(
        self, name: str, df: DataFrame, text_column: str, max_length: int
    ) -> None:
        """Like ``overwrite``, but declare ``text_column`` as a VARCHAR that fits ``max_length`` characters."""
        # Derby measures length in UTF-16 code units, and a character may need two.
        width = max_length * 2 if self.url.startswith("jdbc:derby:") else max_length
        column_ddl = f"{text_column} VARCHAR({width})"
        has_text = F.isnotnull(text_column)
        self._writer(name, df.filter(has_text)).save(
            mode="overwrite", createTableColumnTypes=column_ddl
        )
        # Spark binds nulls as the dialect's default text type, which strict databases reject for a
        # VARCHAR column. Omitting the column from the insert also stores a null.
        self._writer(name, df.filter(~has_text).drop(text_column)).save(mode="append")

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        options = {
            "batchsize": 10_000,
            "numPartitions": self.max_connections,
            **self.options,
        }
        return df.write.format("jdbc").options(**options, url=self.url, dbtable=name)


def query_warehouse(
    spark: SparkSession, warehouse: Warehouse | None, statement: str
) -> DataFrame:
    """Run ``Warehouse.query``, or return an empty DataFrame with no columns if there is no warehouse."""
    return warehouse.query(statement) if warehouse else spark.range(0).select()
