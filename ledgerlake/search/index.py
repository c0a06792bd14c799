"""TF-IDF index, stored as tables of documents, vocabulary and L2-normalized term weights."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import count_sorted_terms, terms
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import (
    for_each,
    repartition_by_row_count,
    materialize,
    ensure_parallelism,
    run_concurrently,
)
from ledgerlake.schemas import DOUBLE, LONG, STOP_WORDS, TEXT, columns
from ledgerlake.sources import files

DOCUMENTS = columns(file=TEXT, title=TEXT, text=TEXT)
_TABLES = {
    "documents": DOCUMENTS,
    "vocabulary": columns(term=TEXT, df=LONG, idf=DOUBLE),
    "postings": columns(file=TEXT, term=TEXT, weight=DOUBLE),
    "stop_words": STOP_WORDS,
}
_COMPLETE = "_COMPLETE"
CHAMPIONS_PER_TERM = 32


def remove_stop_words(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    return rows.join(
        stop_words.select(F.col("word").alias("term")), "term", "left_anti"
    ).select(rows.columns)


def count_terms(
    texts: DataFrame, key: str, text_col: str, stop_words: DataFrame
) -> DataFrame:
    """Return ``key``, ``term`` and ``term_count`` for each term in each text, excluding stop words.

    Terms are sorted and counted within each row to avoid a shuffle.
    """
    sorted_terms = texts.select(key, F.sort_array(terms(text_col)).alias("terms"))
    return remove_stop_words(
        sorted_terms.select(key, F.inline(count_sorted_terms("terms"))), stop_words
    )


def with_idf(frequencies: DataFrame, document_count: int) -> DataFrame:
    """Add the smoothed ``idf`` for the document frequency ``df``. A term found in every document has an IDF of 1."""
    return frequencies.withColumn(
        "idf", F.ln((1 + document_count) / (1 + F.col("df"))) + 1
    )


def build_vocabulary(counts: DataFrame, document_count: int) -> DataFrame:
    """Compute ``df`` and ``idf`` for each ``term`` from per-document term counts."""
    return with_idf(
        counts.groupBy("term").agg(F.count("*").alias("df")), document_count
    )


def count_postings(vocabulary: DataFrame) -> int:
    """Return the total number of postings for the given vocabulary rows."""
    return vocabulary.select(F.zeroifnull(F.sum("df"))).first()[0]


def normalize_tfidf(counts_with_idf: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``term`` and the TF-IDF ``weight``, L2-normalized per key."""
    tfidf = F.col("term_count") * F.col("idf")
    norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(key)))
    return counts_with_idf.select(key, "term", (tfidf / norm).alias("weight"))


@dataclass(frozen=True)
class Corpus:
    """Tokenized documents and their vocabulary."""

    documents: DataFrame
    size: int
    counts: DataFrame
    vocabulary: DataFrame
    stop_words: DataFrame

    @classmethod
    def scan(cls, documents: DataFrame, stop_words: DataFrame) -> Corpus:
        """Tokenize each document once and materialize the term counts for all downstream steps."""
        counts, document_count = run_concurrently(
            lambda: materialize(
                count_terms(ensure_parallelism(documents), "file", "text", stop_words)
            ),
            documents.count,
        )
        return cls(
            documents,
            document_count,
            counts,
            materialize(build_vocabulary(counts, document_count)),
            stop_words,
        )

    def weighted_counts(self) -> DataFrame:
        """Join ``df`` and ``idf`` onto the term counts. Common terms skew the join, so they are treated as hot keys."""
        hot_terms = HotKeys.from_counts(
            self.vocabulary, "df", "term", at_most=self.size
        )
        return hot_terms.lookup(self.counts, self.vocabulary)

    def index(self) -> SearchIndex:
        postings = normalize_tfidf(
            repartition_by_row_count(
                self.weighted_counts(), count_postings(self.vocabulary), "file"
            ),
            "file",
        )
        return SearchIndex(self.documents, self.vocabulary, postings, self.stop_words)

    def vector_sizes(self) -> DataFrame:
        """Return each document's ``distinct_terms`` count and ``vector_length`` (L2 norm before normalization)."""
        tfidf = self.weighted_counts().select(
            "file", (F.col("term_count") * F.col("idf")).alias("raw")
        )
        return (
            tfidf.unionByName(self.documents.select("file"), allowMissingColumns=True)
            .groupBy("file")
            .agg(
                F.count("raw").alias("distinct_terms"),
                F.sqrt(F.zeroifnull(F.sum(F.col("raw") * F.col("raw")))).alias(
                    "vector_length"
                ),
            )
        )


@dataclass(frozen=True)
class SearchIndex:
    """The tables needed for search, including stop words so that questions are tokenized like documents.

    ``champions`` holds each term's highest-weighted postings, which allow searching without scoring every match.
    """

    documents: DataFrame
    vocabulary: DataFrame
    postings: DataFrame
    stop_words: DataFrame
    champions: DataFrame | None = None

    @classmethod
    def build(
        cls, documents: DataFrame, stop_words: DataFrame, path: str
    ) -> SearchIndex:
        """Build the index, overwrite ``path`` with it and reload it. Raise ``ValueError`` if there are no documents."""
        corpus = Corpus.scan(documents, stop_words)
        if not corpus.size:
            raise ValueError("There are no documents to index.")
        index, spark = corpus.index(), documents.sparkSession
        # Sort each postings file by term so that a search reads only the Parquet pages containing its terms.
        index = replace(
            index, postings=index.postings.sortWithinPartitions("term", "file")
        )

        def write_table(table: str) -> None:
            getattr(index, table).write.parquet(f"{path}/{table}", "overwrite")

        # The completion marker is stored in the first table overwritten, so an interrupted rebuild leaves no marker.
        write_table("stop_words")
        for_each(write_table, ["documents", "vocabulary", "postings"])
        files.create_marker(spark, f"{path}/stop_words/{_COMPLETE}")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SearchIndex:
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"There is no complete search index at {path}.")
        return cls(
            **{
                name: spark.read.schema(schema).parquet(f"{path}/{name}")
                for name, schema in _TABLES.items()
            }
        )

    @classmethod
    def load_or_build(
        cls, documents: DataFrame, stop_words: DataFrame, path: str
    ) -> SearchIndex:
        spark = documents.sparkSession
        return (
            cls.load(spark, path)
            if cls.is_saved(spark, path)
            else cls.build(documents, stop_words, path)
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return files.exists(spark, f"{path}/stop_words/{_COMPLETE}")

    def with_champions(self, per_term: int = CHAMPIONS_PER_TERM) -> SearchIndex:
        """Return a copy with each term's top postings and their ``rank``, materialized for reuse across searches."""
        rank = F.row_number().over(
            Window.partitionBy("term").orderBy(F.desc("weight"), F.desc("file"))
        )
        return replace(
            self,
            champions=materialize(
                self.postings.withColumn("rank", rank).filter(f"rank <= {per_term}")
            ),
        )

    def question_vectors(self, questions: DataFrame) -> DataFrame:
        """Return L2-normalized TF-IDF weights for each question. Out-of-vocabulary terms are dropped first."""
        counts = count_terms(questions, "question_id", "question", self.stop_words)
        return normalize_tfidf(counts.join(self.vocabulary, "term"), "question_id")

    def summary(self) -> DataFrame:
        """Return one row of index statistics, with the sum of all weights as a checksum."""
        per_document = self.postings.groupBy("file").agg(
            F.count("*").alias("terms"), F.sum("weight").alias("weight")
        )
        stats = per_document.selectExpr(
            "count(*) AS indexed", "sum(terms) AS postings", "sum(weight) AS weight_sum"
        )
        for name, table in {
            "documents": self.documents,
            "terms": self.vocabulary,
        }.items():
            stats = stats.unionByName(
                table.agg(F.count("*").alias(name)), allowMissingColumns=True
            )
        return stats.agg(
            F.max("documents").alias("documents"),
            (F.max("documents") - F.max("indexed")).alias("empty_documents"),
            *(
                F.zeroifnull(F.max(name)).alias(name)
                for name in ("terms", "postings", "weight_sum")
            ),
        )
