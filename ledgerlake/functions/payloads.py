"""JSON serialization and deserialization of payment events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from ledgerlake.functions.money import finite_or_null
from ledgerlake.schemas import EVENTS, LONG, TEXT, columns

_END_SENTINEL = "end_of_payload"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_event() -> Column:
    """Serialize the event columns to a JSON object, including null fields."""
    event = F.struct(*EVENTS.names).withField("amount", finite_or_null("amount"))
    return F.to_json(event, {"ignoreNullFields": "false"})


def with_decoded_event(
    df: DataFrame, fields: Sequence[str] = tuple(EVENTS.names)
) -> DataFrame:
    """Parse ``payload`` and add the event columns listed in ``fields`` (all by default).

    Missing fields and type mismatches become null. All fields are null unless the payload is exactly one JSON object.
    """
    # Variants preserve each value's JSON type. A string field would silently accept numbers and objects.
    parsed_df = _with_parsed_payload(
        df, columns(**dict.fromkeys([*fields, _END_SENTINEL], VariantType()))
    )
    decoders = {
        name: (
            _variant_to_string if EVENTS[name].dataType == TEXT else _variant_to_number
        )
        for name in fields
    }
    return parsed_df.withColumns(
        {name: decode(F.col("_parsed")[name]) for name, decode in decoders.items()}
    ).drop("_parsed")


def with_payload_fields(df: DataFrame) -> DataFrame:
    """Add a ``fields`` array of the payload's top-level entries, each with a ``key`` and a variant ``value``.

    The array is null unless the payload is exactly one JSON object. For duplicate keys, the last value is kept.
    """
    keys = F.map_keys("_parsed")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    parsed_df = _with_parsed_payload(df, MapType(TEXT, VariantType()))
    return parsed_df.withColumn(
        "fields", F.filter(F.map_entries("_parsed"), is_last_occurrence)
    ).drop("_parsed")


def _with_parsed_payload(df: DataFrame, schema: DataType) -> DataFrame:
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the payload in an array ending
    # with a sentinel that holds the payload's hash. The sentinel is the second element only if nothing intervenes.
    checksum = F.xxhash64("payload")
    wrapped_json = F.concat(
        F.lit("["),
        "payload",
        F.lit(f',{{"{_END_SENTINEL}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    # The explode prevents the optimizer from repeating the parse in each downstream filter.
    parsed_df = df.withColumn(
        "_parsed",
        F.explode(
            F.array(F.from_json(wrapped_json, ArrayType(schema), _STRICT_JSON_OPTIONS))
        ),
    )
    is_valid = (F.size("_parsed") == 2) & (
        F.get("_parsed", 1)[_END_SENTINEL].try_cast(LONG) == checksum
    )
    return parsed_df.withColumn("_parsed", F.when(is_valid, F.get("_parsed", 0)))


def _variant_to_string(value: Column) -> Column:
    # Any JSON value can be cast to string, but only a JSON string can be cast to binary.
    return value.try_cast("binary").cast("string")


def _variant_to_number(value: Column) -> Column:
    number = value.try_cast("double")
    return F.when(
        (F.abs(number) < float("inf"))
        & ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        number,
    )
