"""A persisted corpus, updated incrementally with batches of document inserts, updates and deletes.

Every batch changes the IDF and therefore the weights of all documents. To avoid stale values, only per-document
term counts and per-term document frequencies are stored. Weights are computed on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerlake.functions.text import count_sorted_terms, terms
from ledgerlake.schemas import LONG, TEXT, columns
from ledgerlake.search.index import DOCUMENTS, Corpus, with_idf, remove_stop_words
from ledgerlake.sources.loads import DELETED_COLUMN, KeyedTable, Load

_TERM_COUNTS_TYPE = ArrayType(columns(term=TEXT, term_count=LONG))
# ``replaced_terms`` holds the terms of the previous revision. A deleted file keeps a tombstone entry with null text,
# so that a late-arriving older revision can't restore it.
_ENTRIES_SCHEMA = columns(
    DOCUMENTS,
    revision_id=LONG,
    term_counts=_TERM_COUNTS_TYPE,
    replaced_terms=ArrayType(TEXT),
)


class LiveIndex:
    """An incrementally updated index. Stop words are stored and filtered on read, so the stop list can change."""

    def __init__(self, spark: SparkSession, path: str):
        self._entries = KeyedTable(
            spark, f"{path}/documents", _ENTRIES_SCHEMA, ["file"]
        )
        self._frequencies = KeyedTable(
            spark, f"{path}/frequencies", columns(term=TEXT, df=LONG), ["term"]
        )

    def deliver(self, documents: DataFrame, load_name: str) -> None:
        """Upsert documents by file name, deleting those with null text. Only the incoming texts are read.

        If ``revision_id`` is present, each file's highest revision wins regardless of arrival order. Otherwise the
        latest load wins. An already applied ``load_name`` is skipped, and an interrupted load is resumed.
        """
        if "revision_id" in documents.columns:
            latest_revision = F.max_by(
                F.struct("revision_id", "title", "text"), "revision_id"
            )
            incoming = (
                documents.groupBy("file")
                .agg(latest_revision.alias("newest"))
                .select("file", "newest.*")
            )
        else:
            incoming = documents.withColumn("revision_id", F.lit(None).cast(LONG))
        existing = self._entries.read(
            lambda stored: stored.join(documents.select("file"), "file", "left_semi")
        )
        existing = existing.selectExpr(
            "file", "revision_id AS replaced_id", "term_counts.term AS replaced_terms"
        )
        updates = incoming.join(existing, "file", "left").filter(
            "(revision_id > replaced_id) IS NOT FALSE"
        )
        entries = updates.withColumn("terms", F.sort_array(terms("text")))
        entries = entries.withColumn(
            "term_counts", F.when(F.isnotnull("text"), count_sorted_terms("terms"))
        )
        self._entries.upsert(entries, load_name)
        for load in self._frequencies.lacks(self._entries.loads()):
            self._count_in(load)

    def corpus(self, stop_words: DataFrame) -> Corpus:
        """Return the current corpus, equivalent to scanning the latest revision of every document."""
        entries = self._current()
        document_count = entries.count()
        counts = remove_stop_words(
            entries.select("file", F.inline("term_counts")), stop_words
        )
        vocabulary = with_idf(
            remove_stop_words(self._frequencies.read(), stop_words), document_count
        )
        return Corpus(
            entries.select(DOCUMENTS.names),
            document_count,
            counts,
            vocabulary,
            stop_words,
        )

    def revisions(self) -> DataFrame:
        """Return each current ``file`` and its ``revision_id``, which is null if none was provided."""
        return self._current().select("file", "revision_id")

    def _current(self) -> DataFrame:
        return self._entries.read().filter(F.isnotnull("term_counts"))

    def _count_in(self, load: Load) -> None:
        entries = self._entries.read_load(load)
        increments = entries.select(
            F.explode("term_counts.term").alias("term"), F.lit(1).alias("df")
        )
        decrements = entries.select(
            F.explode("replaced_terms").alias("term"), F.lit(-1).alias("df")
        )
        deltas = (
            increments.unionByName(decrements)
            .groupBy("term")
            .agg(F.sum("df").alias("df"))
            .filter("df != 0")
        )
        existing = self._frequencies.read(
            lambda stored: stored.join(deltas, "term", "left_semi")
        )
        updated = (
            existing.unionByName(deltas).groupBy("term").agg(F.sum("df").alias("df"))
        )
        self._frequencies.upsert(
            updated.withColumn(DELETED_COLUMN, F.col("df") == 0), load.name
        )
