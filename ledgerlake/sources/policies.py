"""Load Markdown policy files as searchable documents."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_text
from ledgerlake.runtime import from_records
from ledgerlake.schemas import POLICY_FILES, STOP_WORDS
from ledgerlake.sources import files
from ledgerlake.sources.inputs import read_table, table_path

MARKDOWN_SUFFIX = ".md"


def read_policy_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each Markdown file as ``file`` and UTF-8 ``text``, including hidden files (``_draft.md``, ``.old.md``)."""
    policies = _read_visible_files(spark, folder)
    if staging_dir := files.stage_hidden_entries(spark, folder, MARKDOWN_SUFFIX):
        original_name = F.substr("file", F.lit(len(files.VISIBLE_PREFIX) + 1))
        policies = policies.unionByName(
            _read_visible_files(spark, staging_dir).withColumn("file", original_name)
        )
    return policies


def _read_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    contents = spark.read.text(
        folder, wholetext=True, pathGlobFilter=f"*{MARKDOWN_SUFFIX}"
    ).select(
        files.decode_file_name(F.col("_metadata.file_name")).alias("file"),
        F.col("value").alias("text"),
    )
    # Spark returns no rows for zero-byte files, but they still count as documents.
    empty = [
        {"file": name, "text": ""}
        for name in files.list_empty_files(spark, folder, f"[^._]*{MARKDOWN_SUFFIX}")
    ]
    return contents.unionByName(from_records(spark, empty, POLICY_FILES))


def parse_policy_documents(policy_files: DataFrame) -> DataFrame:
    """Return ``file``, ``title`` and cleaned ``text`` for each Markdown file, passing through any extra columns."""
    stem = F.left("file", F.length("file") - len(MARKDOWN_SUFFIX))
    extra_columns = policy_files.drop(*POLICY_FILES.names).columns
    return policy_files.filter(F.col("file").endswith(MARKDOWN_SUFFIX)).select(
        "file",
        F.translate(stem, "_", " ").alias("title"),
        clean_text("text").alias("text"),
        *extra_columns,
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``stop_words`` input table, falling back to Spark's English stop words if it is missing."""
    if files.exists(spark, table_path(data_dir, "stop_words")):
        return read_table(spark, data_dir, "stop_words")
    words = StopWordsRemover.loadDefaultStopWords("english")
    return from_records(spark, [{"word": word} for word in words], STOP_WORDS)
