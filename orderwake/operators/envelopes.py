"""Validate, route and flatten CDC envelopes for ingestion into the lake.

An envelope is `{"payload": {"before", "after", "source", "op", "ts_ms"}}`. This module does not
depend on the schema of a row image, so new source columns reach the lake without a release. All
functions are row-wise and work on both batch and streaming DataFrames.

Nearly all records are well-formed and need a single JSON parse. Only the rest fall back to
field-by-field parsing to identify the error.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    from_json,
    json_object_keys,
    left,
    length,
    lit,
    replace,
    size,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from orderwake.functions import json
from orderwake.functions.columns import case_of, is_true, let
from orderwake.functions.dates import business_day
from orderwake.operators.frames import with_columns_once
from orderwake.schemas import ENTITIES, SOURCE_SCHEMA, Entity

# CDC operations ingested into the lake: create, update and snapshot read.
LAKE_OPS = ("c", "u", "r")

# Metadata fields at the start of every JSON line in the lake.
LINE_METADATA = ("op", "db", "schema", "table_name", "_ingest_date")

KEPT = "kept"
UNROUTED = "unrouted"

# Reasons for dropping a record, in evaluation order.
DROP_REASONS = (
    "bad_json",
    "no_payload",
    "bad_payload",
    "no_after",
    "op_filtered",
    "bad_after",
    "bad_date",
    "no_source",
)

_KEEP_NULLS = {"ignoreNullFields": "false"}
_SOURCE_FIELDS = {"db": "string", "schema": "string", "table": "string"}

# A variant preserves JSON null, so these fields detect which metadata names a row contains.
_IMAGE_FIELDS = {"date": "string", **dict.fromkeys(LINE_METADATA, "variant")}
_PAYLOAD_FIELDS = {
    "op": "string",
    "ts_ms": "bigint",
    "source": _SOURCE_FIELDS,
    "after": _IMAGE_FIELDS,
}


def _parse_payload_fast(value: Column) -> Column:
    """Summarize a well-formed envelope's payload in a single parse; return null otherwise."""

    def build_summary(payload: Column) -> Column:
        image = payload["after"]
        has_date = image["date"].isNotNull()
        fields = struct(
            *[payload[name].alias(name) for name in ("op", "ts_ms", "source")],
            has_date.alias("has_row"),
            has_date.alias("has_date"),
            image["date"].alias("date"),
            sum(image[name].isNotNull().cast("int") for name in LINE_METADATA).alias(
                "overrides"
            ),
            when(image.isNull(), "no_after").alias("fault"),
        )
        return when(payload["op"].isNotNull() & (has_date | image.isNull()), fields)

    return let(
        json.parse_strict_object(value, {"payload": _PAYLOAD_FIELDS})["payload"],
        build_summary,
    )


def _parse_payload_fallback(value: Column) -> Column:
    """Build the same summary as `_parse_payload_fast` for any value, parsing field by field."""

    def build_summary(payload: Column, members: Column) -> Column:
        op, ts_ms, source, after = (
            json.find_entry(members, name) for name in _PAYLOAD_FIELDS
        )
        drop_reason = (
            when(payload.isNull() & ~json.is_object(value), "bad_json")
            .when(json.is_empty(payload), "no_payload")
            .when(members.isNull(), "bad_payload")
            .when(json.is_empty(after), "no_after")
        )
        parsed_source = from_json(
            json.value_if_type(source, "object"), json.to_struct_type(_SOURCE_FIELDS)
        )
        return let(
            json.entries(json.value_if_type(after, "object")),
            lambda image: struct(
                op["value"].alias("op"),
                json.value_if_type(ts_ms, "number").try_cast("bigint").alias("ts_ms"),
                parsed_source.alias("source"),
                is_true(size(image) > 0).alias("has_row"),
                is_true(array_contains(image["key"], "date")).alias("has_date"),
                json.find_entry(image, "date")["value"].alias("date"),
                size(array_intersect(image["key"], lit([*LINE_METADATA]))).alias(
                    "overrides"
                ),
                drop_reason.alias("fault"),
            ),
        )

    def parse_payload(payload: Column) -> Column:
        members = json.parse_members(json.value_if_type(payload, "object"))
        return let(members, lambda parsed: build_summary(payload, parsed))

    return let(
        when(
            json.is_object(value), json.find_entry(json.parse_members(value), "payload")
        ),
        parse_payload,
    )


@cache
def _build_decoded_columns() -> dict[str, Column]:
    """Build the `decode` expressions. Cached, since this takes longer than running a small batch."""
    value, payload = col("value"), col("payload")
    return {
        "payload": coalesce(_parse_payload_fast(value), _parse_payload_fallback(value)),
        "business_date": business_day(payload["date"]),
        "folder": case_of(
            payload["source"]["table"],
            {entity.table: entity.name for entity in ENTITIES},
        ),
        "outcome": (
            when(payload["fault"].isNotNull(), payload["fault"])
            .when(~is_true(payload["op"].isin(*LAKE_OPS)), "op_filtered")
            .when(~payload["has_row"], "bad_after")
            .when(payload["has_date"] & col("business_date").isNull(), "bad_date")
            .when(payload["source"].isNull(), "no_source")
            .when(col("folder").isNull(), UNROUTED)
            .otherwise(KEPT)
        ),
    }


def decode(records: DataFrame) -> DataFrame:
    """Parse and classify each log record, without dropping records or raising on bad input.

    Adds these columns:

    - `payload`: a struct with `op`, `ts_ms`, `source`, `has_row` (`after` is a non-empty object),
      `has_date` (it has a date field), the raw `date`, and `overrides` (the number of row columns
      whose names collide with `LINE_METADATA`).
    - `business_date`: the row's date converted to the shop's business day.
    - `folder`: the lake folder for `payload.source.table`.
    - `outcome`: `KEPT`, `UNROUTED` for a valid record from an unknown table, or the first of
      `DROP_REASONS` that applies.
    """
    return with_columns_once(records, **_build_decoded_columns())


def is_kept() -> Column:
    """Return whether a decoded record should be written to the lake."""
    return col("outcome") == KEPT


def is_valid() -> Column:
    """Return whether a decoded record passed validation, even if it has no destination folder."""
    return col("outcome").isin(KEPT, UNROUTED)


@cache
def row_text(keep_escapes: bool = False) -> Column:
    """Return a record's `after` image, if any, as compact JSON with number literals preserved."""

    def extract_after(value: Column, restore: json.RestoreFn) -> Column:
        return restore(
            from_json(value, "payload struct<after:string>")["payload"]["after"]
        )

    def extract_with_escapes(value: Column, restore: json.RestoreFn) -> Column:
        return restore(json.preserve_numbers(value, extract_after))

    if keep_escapes:
        return json.preserve_escapes(col("value"), extract_with_escapes)
    return json.preserve_numbers(col("value"), extract_after)


def build_lake_line(ingest_date: date | Column) -> Column:
    """Serialize a valid decoded record as a flat JSON object: `LINE_METADATA`, then the row image.

    `date` becomes the business date, and a row column with a metadata name overrides that value
    in place. The image's text is usually spliced in whole. It is merged field by field only if it
    overrides metadata or has multiple `date` keys when the date must change. Number literals are
    preserved.
    """

    def format_date_field(text: Column) -> Column:
        return concat(lit('"date":"'), text, lit('"'))

    payload = col("payload")
    raw_date = payload["date"]
    business_date = col("business_date").cast("string")

    def build_line(header: Column, image: Column) -> Column:
        body = when(raw_date.eqNullSafe(business_date), image).when(
            size(split(image, '"date":', 3)) == 2,
            replace(
                image, format_date_field(raw_date), format_date_field(business_date)
            ),
        )
        spliced = concat(
            left(header, length(header) - 1), lit(","), substr(body, lit(2))
        )
        date_json = concat_ws("", lit("{"), format_date_field(business_date), lit("}"))
        parts = array(header, image, date_json)
        members = flatten(
            transform(parts, lambda part: json.parse_members(part, json.exact_entries))
        )
        merged = json.serialize_object(json.deduplicate_keys(members))
        return coalesce(when(payload["overrides"] == 0, spliced), merged)

    source = [payload["source"][name] for name in _SOURCE_FIELDS]
    values = [payload["op"], *source, lit(ingest_date).cast("string")]
    metadata = struct(
        *[value.alias(name) for name, value in zip(LINE_METADATA, values)]
    )
    json_parts = array(to_json(metadata, _KEEP_NULLS), row_text())
    return let(json_parts, lambda pair: build_line(pair[0], pair[1]))


def wrap_bare_payloads(records: DataFrame) -> DataFrame:
    """Add an envelope to JSON objects with no `payload` key, as written by schemaless converters."""
    value = col("value")
    is_bare = ~array_contains(json_object_keys(value), "payload") & json.is_object(
        value
    )
    wrapped = concat(lit('{"payload":'), value, lit("}"))
    return with_columns_once(records, value=when(is_bare, wrapped).otherwise(value))


def build_envelope(
    entity: Entity, database: str, op: Column, ts_ms: int, before: Column, after: Column
) -> Column:
    """Serialize a change to a row of `entity` as a JSON envelope. The images are structs or null."""
    source = struct(
        lit(database).alias("db"),
        lit(SOURCE_SCHEMA).alias("schema"),
        lit(entity.table).alias("table"),
    )
    payload = struct(
        before.alias("before"),
        after.alias("after"),
        source.alias("source"),
        op.alias("op"),
        lit(ts_ms).alias("ts_ms"),
    )
    return to_json(
        struct(lit(None).alias("schema"), payload.alias("payload")), _KEEP_NULLS
    )
