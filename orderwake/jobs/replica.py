"""Replicas of the source tables, kept in sync from the change log."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from orderwake.functions.rows import from_image
from orderwake.functions.times import to_epoch_millis
from orderwake.operators.events import (
    EVENT_KEY,
    EVENT_ORDER,
    ROW_KEY,
    parse_change_events,
    get_latest_events,
)
from orderwake.operators.versions import get_current_rows, get_latest_per_key
from orderwake.schemas import ENTITIES, LOG_POSITION, Entity, get_distinct_columns
from orderwake.session import checkpoint
from orderwake.sources.store import Store, Table, Transaction


def replica_table(entity: Entity) -> Table:
    """Define a replica table: all bronze columns plus the latest event's `op`, order and `gone` flag.

    Rows are merged by event order, not write time, so applying events is idempotent and
    order-independent. Deletes are kept as tombstones so late, older events cannot restore a row.
    """
    return Table(
        entity.name,
        merge=lambda df: get_latest_per_key(df, [entity.id_column], EVENT_ORDER),
    )


def _base_states(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the current bronze rows with a null event order, so any event supersedes them."""
    null_event_order = {name: lit(None).cast("bigint") for name in EVENT_ORDER}
    return get_current_rows(raw_df, entity).withColumns(
        {"op": lit(None).cast("string"), **null_event_order, "gone": lit(False)}
    )


def _event_states(events: DataFrame, entity: Entity) -> DataFrame:
    return (
        events.filter(col("entity") == entity.name)
        .select("row_id", *from_image(col("after"), entity), "op", *EVENT_ORDER, "gone")
        .withColumn(entity.id_column, col("row_id"))
        .drop("row_id")
    )


def seed_replicas(store: Store, raw_tables: Mapping[Entity, DataFrame]) -> None:
    """Initialize missing replicas from the current rows of their bronze tables."""
    new_replicas = {
        replica_table(entity): _base_states(raw_df, entity)
        for entity, raw_df in raw_tables.items()
        if not store.has(replica_table(entity))
    }
    if new_replicas:
        with store.transaction() as transaction:
            transaction.replace_all(new_replicas)


def extract_replica_events(records: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Parse the change events in `records`, including their full after images."""
    events = parse_change_events(
        records, entities, after=get_distinct_columns(entities)
    )
    return events.select(*ROW_KEY, "op", *EVENT_ORDER, "gone", "after")


def apply_events(
    transaction: Transaction, events: DataFrame, entities: Sequence[Entity]
) -> None:
    """Merge the output of `extract_replica_events` into the replicas, writing only changed rows."""
    latest_events = get_latest_events(events)
    if len(entities) > 1:
        latest_events = checkpoint(latest_events)
    transaction.append_all(
        {replica_table(e): _event_states(latest_events, e) for e in entities}
    )


def read_replica(store: Store, entity: Entity) -> DataFrame:
    return store.read(replica_table(entity)).filter(~col("gone")).drop("gone")


def restore_as_of(
    store: Store, entity: Entity, raw_df: DataFrame, records: DataFrame, as_of: datetime
) -> DataFrame:
    """Write a snapshot of the state just before `as_of` to a separate table and return it.

    Changes are filtered by event time, not arrival time.
    """
    events = extract_replica_events(records, [entity]).filter(
        col("ts_ms") < to_epoch_millis(as_of)
    )
    states = _base_states(raw_df, entity).unionByName(_event_states(events, entity))
    active_df = replica_table(entity).merge(states).filter(~col("gone"))
    snapshot_table = Table(f"{entity.name}_as_of_{to_epoch_millis(as_of)}")
    return store.replace(snapshot_table, active_df.select(*entity.columns))


def compact_log(records: DataFrame) -> DataFrame:
    """Return the latest record for each non-deleted row, with event metadata and a `changes` count.

    The latest events are selected on a narrow projection, then joined to their envelopes by log position.
    """
    row_hash = col("after._row_hash").alias("row_hash")
    event_metadata = struct(*EVENT_ORDER, "topic", "op", "gone", row_hash)
    latest_events = (
        parse_change_events(records, ENTITIES, after=["_row_hash"])
        .groupBy(*EVENT_KEY)
        .agg(F.max(event_metadata).alias("last"))
        .groupBy(*ROW_KEY)
        .agg(F.max("last").alias("last"), count("*").alias("changes"))
        .select(*ROW_KEY, "last.*", "changes")
    )
    return records.join(
        latest_events.filter(~col("gone")).drop("gone"), list(LOG_POSITION)
    )
