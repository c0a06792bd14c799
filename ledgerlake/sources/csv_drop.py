"""Read a drop folder of CSV files with headers, strictly validating each line.

Spark's CSV reader is permissive: it closes unterminated quotes, pads short lines and parses ``1,250`` as a
number. That is the wrong default for financial data, so each line is validated against the declared schema instead,
and malformed lines are quarantined unchanged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerlake.runtime import materialize
from ledgerlake.schemas import DOUBLE, LONG, TEXT
from ledgerlake.sources import files

# A field is fully quoted with inner quotes doubled, or has no quotes. Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_NUMBER_PATTERNS = {
    LONG: r"\A[+-]?\d++\z",
    DOUBLE: r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z",
}


class CsvDrop(NamedTuple):
    rows: DataFrame
    """``file`` and the declared columns of every valid line."""
    rejected: DataFrame
    """``file``, raw ``line`` and ``reason`` of every invalid line, excluding headers and empty lines.

    The reason is ``layout`` if the line doesn't split into the declared fields, else the first invalid field's name.
    """


def read_csv_drop(spark: SparkSession, folder: str, schema: StructType) -> CsvDrop:
    """Parse every file in ``folder`` by column position, always skipping its first line as the header.

    An entry of the folder may itself be a folder of part files with headers, as Spark writes them; ``file``
    is then the name of that entry, which may start with a dot or an underscore. Empty fields are null.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"The drop folder {folder} does not exist.")
    lines = _read_lines(spark, folder)
    if staging_folder := files.stage_hidden_entries(spark, folder):
        original_name = F.substr("file", F.lit(len(files.VISIBLE_PREFIX) + 1))
        lines = lines.unionByName(
            _read_lines(spark, staging_folder).withColumn("file", original_name)
        )
    lines = lines.withColumn("_position", F.monotonically_increasing_id())
    # Materialize once, because positions are only stable within one scan and both outputs use the parsed lines.
    parsed = materialize(_parse_lines(lines, schema))
    headers = (
        parsed.filter("_opens IS NOT NULL")
        .groupBy("_opens")
        .agg(F.min("_position").alias("_position"))
    )
    data_rows = parsed.join(headers, "_position", "left_anti")
    return CsvDrop(
        rows=data_rows.filter("line IS NULL").select("file", *schema.names),
        rejected=data_rows.filter("line != ''").select(
            "file", "line", F.col("_reason").alias("reason")
        ),
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        _entry_name(files.depth(spark, folder)).alias("file"),
        F.when(
            F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path")
        ).alias("_opens"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def _entry_name(folder_depth: int) -> Column:
    """Return the name of the top-level file or folder in the drop folder that a line comes from."""
    path = F.regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?/", "")
    return files.decode_file_name(
        F.substring_index(F.substring_index(path, "/", folder_depth + 1), "/", -1)
    )


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into the declared columns, keeping the raw ``line`` only for rows with a rejection ``_reason``."""
    # \G anchors each field to the end of the previous match, so splitting stops at the first malformed field.
    fields = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    tokenized = lines.withColumn("_fields", fields)
    is_well_formed = (F.size("_fields") == len(schema)) & (
        F.array_join("_fields", ",") == F.col("line")
    )

    unquoted = tokenized.withColumns(
        {
            field.name: _unquote_field(F.get("_fields", i))
            for i, field in enumerate(schema)
        }
    )
    values = {field.name: _cast_field(field) for field in schema}
    cast_errors = [
        F.when(F.isnotnull(name) & value.isNull(), name)
        for name, value in values.items()
    ]
    validated = unquoted.withColumns(
        {
            **values,
            "_reason": F.coalesce(F.when(~is_well_formed, "layout"), *cast_errors),
        }
    )
    return validated.withColumn(
        "line", F.when(F.isnotnull("_reason"), F.col("line"))
    ).drop("_fields")


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def _cast_field(field: StructField) -> Column:
    """Cast a field's text to its declared type, returning null if it is invalid."""
    text = F.col(field.name)
    if field.dataType == TEXT:
        return text
    number = text.try_cast(field.dataType)
    is_finite = F.abs(number.cast("double")) < float("inf")
    return F.when(text.rlike(_NUMBER_PATTERNS[field.dataType]) & is_finite, number)
