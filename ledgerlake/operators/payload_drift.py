"""Schema drift detection on raw payloads. Parsing with the event schema hides drift by dropping or nulling fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.payloads import with_payload_fields
from ledgerlake.functions.times import utc_date
from ledgerlake.schemas import EVENTS, TEXT

DECLARED_TYPES = {
    field.name: "string" if field.dataType == TEXT else "number" for field in EVENTS
}
# Maps Spark variant types to JSON types. Unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report the ``status``, record count and first sequence number per arrival date, ``field`` and ``json_type``.

    A declared field missing from an object has the type ``absent``. A payload that is not a JSON object counts once,
    with a null field. Field types are partially aggregated into counts in the task that parses the payload.
    """
    present_fields = F.transform(
        "fields",
        lambda field: _field_type_struct(field["key"], _json_type(field["value"])),
    )
    absent_names = F.array_except(F.lit(list(DECLARED_TYPES)), F.col("fields.key"))
    all_fields = F.concat(
        present_fields,
        F.transform(
            absent_names, lambda name: _field_type_struct(name, F.lit("absent"))
        ),
    )
    field_types = F.coalesce(
        all_fields,
        F.array(_field_type_struct(F.lit(None).cast("string"), F.lit("unreadable"))),
    )

    declared_type = _map_lookup(F.col("field"), DECLARED_TYPES)
    status = (
        F.when(F.isnull("field"), "unreadable")
        .when(declared_type.isNull(), "undeclared")
        .when(F.col("json_type").isin("null", "absent"), "missing")
        .when(F.col("json_type") == declared_type, "ok")
        .otherwise("wrong_type")
    )
    return (
        with_payload_fields(records)
        .select(
            "sequence_number",
            "arrival_ts",
            F.inline(field_types).alias("field", "json_type"),
        )
        .groupBy(utc_date("arrival_ts").alias("arrival_date"), "field", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("sequence_number").alias("first_sequence_number"),
        )
        .select(
            "arrival_date",
            "field",
            "json_type",
            status.alias("status"),
            "records",
            "first_sequence_number",
        )
    )


def _field_type_struct(name: Column, json_type: Column) -> Column:
    return F.struct(name.alias("field"), json_type.alias("json_type"))


def _json_type(value: Column) -> Column:
    variant_type = F.coalesce(
        F.substring_index(F.schema_of_variant(value), "<", 1), F.lit("VOID")
    )
    return F.coalesce(_map_lookup(variant_type, _JSON_TYPES), F.lit("number"))


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return F.coalesce(*(F.when(key == name, value) for name, value in mapping.items()))
