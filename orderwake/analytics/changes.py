"""CDC record reports: date shifts, routing, schema drift, field changes and consistency checks."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from orderwake.functions import json
from orderwake.functions.columns import case_of
from orderwake.functions.dates import extract_iso_date
from orderwake.functions.rows import extract_row_id
from orderwake.operators.envelopes import decode, is_valid, build_lake_line, row_text
from orderwake.operators.events import (
    EVENT_KEY,
    EVENT_ORDER,
    ROW_KEY,
    parse_change_events,
    deduplicate_events,
    get_latest_events,
    entity_from_topic,
    with_images,
)
from orderwake.operators.frames import union_all, with_columns_once
from orderwake.operators.ordered import Ordering
from orderwake.operators.versions import get_current_rows
from orderwake.schemas import ENTITIES, LOG_POSITION, Entity


def _source_table() -> Column:
    return col("payload.source.table").alias("source_table")


def detect_date_shifts(records: DataFrame) -> DataFrame:
    """For each row image with a `date`, return its business date and whether the two differ."""
    raw_date = col("payload.date")
    # Only a string can be a valid date, so the JSON type is looked up only for invalid dates.
    json_type = json.find_entry(json.parse_members(row_text()), "date")["kind"]
    is_string = col("business_date").isNotNull() | (json_type == "string")
    return (
        decode(records)
        .filter("payload.has_date")
        .select(
            *LOG_POSITION,
            when(is_string, raw_date).alias("raw_date"),
            "business_date",
            (col("business_date") != extract_iso_date(raw_date)).alias("moved"),
        )
    )


def count_by_route(records: DataFrame) -> DataFrame:
    """Count valid records by topic, source table, operation and target folder."""
    valid_records = decode(records).filter(is_valid())
    group_keys = ("topic", _source_table(), "payload.op", "folder")
    return valid_records.groupBy(*group_keys).agg(F.count("*").alias("records"))


def flatten_records(records: DataFrame, ingest_date: date) -> DataFrame:
    """Return the metadata, field names and row overrides of each valid record's lake line."""
    fields = json.deduplicate_keys(json.exact_entries(build_lake_line(ingest_date)))
    values = col("fields.value")
    metadata_columns = ("op", "db", "schema_name", "table_name", "ingest_date")
    return with_columns_once(decode(records).filter(is_valid()), fields=fields).select(
        *LOG_POSITION,
        _source_table(),
        *[values[i].alias(name) for i, name in enumerate(metadata_columns)],
        array_join("fields.key", ",").alias("field_names"),
        (size(values) - size(array_compact(values))).alias("null_fields"),
        col("payload.overrides").alias("overridden"),
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report every field and JSON type seen in the row images, and any missing declared columns.

    Images are aggregated by schema signature first. There are few distinct signatures, and only
    those are exploded into fields.
    """

    def occurrence_aggs(
        count: Column, first_column: str, last_column: str
    ) -> list[Column]:
        return [
            count.alias("records"),
            F.min(first_column).alias("first_seen"),
            F.max(last_column).alias("last_seen"),
        ]

    def build_field(name: Column, json_type: Column) -> Column:
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    signatures = (
        decode(records)
        .filter("payload.has_row")
        .groupBy(
            entity_from_topic().alias("entity"),
            json.schema_signature(row_text()).alias("outline"),
        )
        .agg(*occurrence_aggs(F.count("*"), "record_ts", "record_ts"))
        .withColumn(
            "members", json.deduplicate_keys(json.parse_members(col("outline")))
        )
    )
    declared = case_of(col("entity"), {e.name: lit(e.columns) for e in ENTITIES})
    present = transform(
        "members", lambda member: build_field(member["key"], member["kind"])
    )
    missing = transform(
        array_except(declared, "members.key"),
        lambda name: build_field(name, lit("missing")),
    )
    return (
        signatures.select("*", inline(concat(present, missing)))
        .withColumn("declared", array_contains(declared, col("field_name")))
        .groupBy("entity", "field_name", "json_type", "declared")
        .agg(*occurrence_aggs(F.sum("records"), "first_seen", "last_seen"))
    )


def extract_field_changes(records: DataFrame) -> DataFrame:
    """Return one row per business column changed by an update, deduplicating redeliveries."""

    def diff_images(entity: Entity) -> Column:
        def diff_column(name: str) -> Column:
            old = col("before")[name]
            new = col("after")[name]
            change = struct(
                lit(name).alias("column_name"),
                old.alias("old_value"),
                new.alias("new_value"),
            )
            return when(~old.eqNullSafe(new), change)

        return array(*map(diff_column, entity.business_columns))

    columns = [name for entity in ENTITIES for name in entity.business_columns]
    changes = array_compact(
        case_of(col("entity"), {e.name: diff_images(e) for e in ENTITIES})
    )
    return (
        with_images(records, ENTITIES, after=columns, before=columns)
        .filter("op = 'u' AND before IS NOT NULL AND after IS NOT NULL")
        .withColumn("row_id", extract_row_id(col("after"), col("entity")))
        .select(*ROW_KEY, "ts_ms", "lsn", inline(changes))
        .distinct()
    )


def find_before_image_mismatches(records: DataFrame) -> DataFrame:
    """Detect lost changes: events whose before image differs from the row's prior after image."""
    events = parse_change_events(
        records, ENTITIES, after=["_row_hash"], before=["_row_hash"]
    ).select(
        *LOG_POSITION,
        *EVENT_KEY,
        col("before").isNotNull().alias("has_before"),
        col("before._row_hash").alias("before_hash"),
        col("after._row_hash").alias("after_hash"),
    )
    events, ordering = Ordering(ROW_KEY, EVENT_ORDER).balanced(
        deduplicate_events(events)
    )
    with_previous = ordering.previous(events, previous=struct("ts_ms", "after_hash"))
    return with_previous.filter(
        "has_before AND previous IS NOT NULL AND NOT before_hash <=> previous.after_hash"
    ).select(
        *LOG_POSITION,
        "row_id",
        "ts_ms",
        col("previous.ts_ms").alias("previous_ts_ms"),
        "before_hash",
        col("previous.after_hash").alias("previous_hash"),
    )


def detect_ordering_risks(records: DataFrame) -> DataFrame:
    """Count rows per entity that would be wrong if a consumer applied events in arrival order.

    `split_rows` have events in multiple partitions, so the log does not guarantee their order. For
    `stale_rows`, the last record to arrive is not the latest change. `revived_rows` are the stale
    rows that were deleted but would be reinserted.
    """
    event = struct("op", "ts_ms", "lsn", "gone")
    return (
        parse_change_events(records, ENTITIES)
        .groupBy(*ROW_KEY)
        .agg(
            (F.min("partition_no") < F.max("partition_no")).alias("split"),
            max_by(event, struct(*EVENT_ORDER)).alias("newest"),
            max_by(event, struct("record_ts", "partition_no", "offset_no")).alias(
                "arrived"
            ),
        )
        .groupBy("entity")
        .agg(
            F.count("*").alias("changed_rows"),
            count_if("split").alias("split_rows"),
            count_if(expr("NOT newest <=> arrived")).alias("stale_rows"),
            count_if(expr("newest.gone AND NOT arrived.gone")).alias("revived_rows"),
        )
    )


def reconcile_snapshot(
    records: DataFrame, raw_tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Reconcile the log's snapshot against its source tables, per entity.

    Each id's latest snapshot read counts as `matching` or `differing` by row hash, or `unknown` if
    it has no current row. Current rows without a snapshot read count as `unread`.
    """
    reads = parse_change_events(records, list(raw_tables), after=["_row_hash"]).filter(
        "op = 'r'"
    )
    reads = reads.select(
        *ROW_KEY, *EVENT_ORDER, struct("after._row_hash").alias("read")
    )
    current_rows = union_all(
        get_current_rows(raw, entity, ["_row_hash"]).select(
            lit(entity.name).alias("entity"),
            col(entity.id_column).alias("row_id"),
            struct("_row_hash").alias("stored"),
        )
        for entity, raw in raw_tables.items()
    )
    snapshot_hash = col("read")
    stored_hash = col("stored")
    return (
        get_latest_events(reads)
        .join(current_rows, list(ROW_KEY), "full")
        .groupBy("entity")
        .agg(
            count_if(snapshot_hash == stored_hash).alias("matching"),
            count_if(snapshot_hash != stored_hash).alias("differing"),
            count_if(stored_hash.isNull()).alias("unknown"),
            count_if(snapshot_hash.isNull()).alias("unread"),
        )
    )
