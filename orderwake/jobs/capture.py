"""Generate CDC events from an initial table snapshot or by diffing two snapshots."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from orderwake.functions.columns import join_matching_names
from orderwake.functions.rows import to_image
from orderwake.functions.times import to_epoch_millis
from orderwake.operators.envelopes import build_envelope
from orderwake.operators.frames import union_all
from orderwake.operators.versions import get_current_rows
from orderwake.schemas import LIVE_DATABASE, Entity
from orderwake.sources.files import BATCH_BYTES, JSON_LINES
from orderwake.sources.store import Store, Table

SNAPSHOT = Table(
    "snapshot", partition_by=("topic",), format=JSON_LINES, clustered=False
)


def build_snapshot_envelopes(
    raw_tables: Mapping[Entity, DataFrame],
    snapshot_time: datetime,
    database: str = LIVE_DATABASE,
) -> DataFrame:
    """Build a read event (`value`, `topic`) for every row, including duplicate and deleted rows."""
    read_op, null_image = lit("r"), lit(None)
    return union_all(
        entity.check(raw_df).select(
            build_envelope(
                entity,
                database,
                read_op,
                to_epoch_millis(snapshot_time),
                null_image,
                to_image(entity),
            ).alias("value"),
            lit(entity.topic(database)).alias("topic"),
        )
        for entity, raw_df in raw_tables.items()
    )


def publish_snapshot(
    store: Store,
    raw_tables: Mapping[Entity, DataFrame],
    snapshot_time: datetime,
    database: str = LIVE_DATABASE,
) -> DataFrame:
    """Write the snapshot as JSON Lines partitioned by topic, unless the store already has one."""
    if not store.has(SNAPSHOT):
        store.replace(
            SNAPSHOT, build_snapshot_envelopes(raw_tables, snapshot_time, database)
        )
    return store.read(SNAPSHOT)


def stream_snapshot(store: Store, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream a published snapshot as `value` and `topic`, in micro-batches of `batch_bytes`."""
    (path,) = store.paths(SNAPSHOT)
    reader = store.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.schema("value string, topic string").text(path, lineSep="\n")


def diff_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    entity: Entity,
    captured_at: datetime,
    database: str = LIVE_DATABASE,
) -> DataFrame:
    """Generate change events by diffing the current rows of two raw tables.

    Returns the ID, `op`, the `changed_columns` of an update, both row images, and the envelope as
    `topic` and `value`. Only business columns are compared.
    """

    def select_row_images(raw_df: DataFrame, alias: str) -> DataFrame:
        current_df = get_current_rows(entity.check(raw_df), entity)
        return current_df.select(entity.id_column, to_image(entity).alias(alias))

    before = col("before")
    after = col("after")
    op = col("op")
    changed_columns = join_matching_names(
        {c: ~before[c].eqNullSafe(after[c]) for c in entity.business_columns}
    )
    return (
        select_row_images(old_df, "before")
        .join(select_row_images(new_df, "after"), entity.id_column, "full")
        .filter(changed_columns != "")
        .withColumn(
            "op", when(before.isNull(), "c").when(after.isNull(), "d").otherwise("u")
        )
        .withColumns(
            {
                "changed_columns": when(op == "u", changed_columns),
                "topic": lit(entity.topic(database)),
                "value": build_envelope(
                    entity, database, op, to_epoch_millis(captured_at), before, after
                ),
            }
        )
    )
