"""Parse log records into typed change events, including deletes.

Unlike lake ingestion, which passes every column through, these functions parse only the requested
fields and derive the table from the topic. They are row-wise, so they also work on streams.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index, when

from orderwake.functions.columns import case_of, is_true
from orderwake.functions.json import parse_object, string_only
from orderwake.functions.rows import id_column_name, extract_row_id, image_schema
from orderwake.operators.frames import with_columns_once
from orderwake.operators.versions import get_latest_per_key
from orderwake.schemas import ENTITIES, Entity

# Events are applied in source database order; partition and offset only break ties.
EVENT_ORDER = ("ts_ms", "lsn", "partition_no", "offset_no")

ROW_KEY = ("entity", "row_id")

# Deduplication key: identical for a redelivered event, different for a real update.
EVENT_KEY = (*ROW_KEY, "op", "ts_ms", "lsn")


def entity_from_topic(entities: Sequence[Entity] = ENTITIES) -> Column:
    """Map a record's topic to its entity name."""
    return case_of(
        substring_index("topic", ".", -1), {e.table: e.name for e in entities}
    )


def with_header(records: DataFrame) -> DataFrame:
    """Add only the payload's `op` and `ts_ms` to records from any topic."""
    schema = {"payload": {"op": "string", "ts_ms": "bigint"}}
    parsed = with_columns_once(
        records, payload=parse_object(col("value"), schema)["payload"]
    )
    return parsed.select(*records.columns, "payload.*")


@cache
def _build_image_columns(
    entities: tuple[Entity, ...], after: tuple[str, ...], before: tuple[str, ...]
) -> dict[str, Column]:
    """Build the parsing expressions. Cached, since this takes longer than running a small batch."""
    schema = {
        "op": "string",
        "ts_ms": "bigint",
        "source": {"lsn": "bigint"},
        "before": image_schema(entities, before),
        "after": image_schema(entities, after),
    }
    value = col("value")
    payload = col("payload")
    entity = col("entity")
    is_delete = payload["op"] == "d"
    before_id, after_id = (
        extract_row_id(payload[image], entity, entities)
        for image in ("before", "after")
    )
    id_path = [
        "payload",
        when(is_delete, "before").otherwise("after"),
        id_column_name(entity, entities),
    ]
    return {
        "entity": entity_from_topic(entities),
        "payload": parse_object(value, {"payload": schema})["payload"],
        "row_id": string_only(
            when(is_delete, before_id).otherwise(after_id), value, id_path
        ),
    }


def with_images(
    records: DataFrame,
    entities: Sequence[Entity],
    after: Sequence[str] = (),
    before: Sequence[str] = (),
) -> DataFrame:
    """Add `entity`, `op`, `ts_ms`, `lsn`, `row_id` and the row images to every record.

    The structs `after` and `before` hold the ids and the requested columns, and are null where the
    payload has no such object. `row_id` is null unless the id is a JSON string.
    """
    parsed = with_columns_once(
        records, **_build_image_columns(tuple(entities), tuple(after), tuple(before))
    )
    fields = [
        f"payload.{name}" for name in ("op", "ts_ms", "source.lsn", "before", "after")
    ]
    return parsed.select(*records.columns, *ROW_KEY, *fields)


def is_change_event() -> Column:
    """Return whether a `with_images` record is a create, update, read or delete with a row id."""
    return is_true(col("op").isin("c", "u", "r", "d")) & col("row_id").isNotNull()


def is_delete_event() -> Column:
    """Return whether an event is a hard delete or a soft delete (`_is_deleted`)."""
    return (col("op") == "d") | is_true(col("after._is_deleted"))


def parse_change_events(
    records: DataFrame,
    entities: Sequence[Entity],
    after: Sequence[str] = (),
    before: Sequence[str] = (),
) -> DataFrame:
    """Parse records using `with_images`, keep the change events and flag deletes as `gone`."""
    parsed = with_images(records, entities, ["_is_deleted", *after], before)
    return parsed.filter(is_change_event()).withColumn("gone", is_delete_event())


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each row's latest event. Deletes are kept so a late older event can't restore it."""
    return get_latest_per_key(events, ROW_KEY, EVENT_ORDER)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the copy with the lowest partition and offset."""
    return get_latest_per_key(
        events, EVENT_KEY, [-col("partition_no"), -col("offset_no")]
    )
