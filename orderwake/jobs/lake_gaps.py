"""Detect and backfill source rows that are missing from the lake.

The source and the lake are reconciled by *version*: a row's folder, ID and ingestion time.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit

from orderwake.functions.times import truncate_to_hour, epoch_micros, timestamp_literal
from orderwake.jobs.capture import build_snapshot_envelopes
from orderwake.jobs.lake_maintenance import with_parsed_records
from orderwake.operators.envelopes import decode, is_kept, build_lake_line
from orderwake.operators.frames import union_all
from orderwake.operators.versions import get_latest_versions
from orderwake.schemas import Entity
from orderwake.session import checkpoint
from orderwake.sources.lake import LINES, Lake

_VERSION_KEY = ["folder", "row_id", "micros"]


def _filter_ingested_since(
    raw_df: DataFrame, entity: Entity, since: datetime
) -> DataFrame:
    is_recent = col("_ingestion_time") >= timestamp_literal(since)
    return raw_df.filter(is_recent & col(entity.id_column).isNotNull())


def _source_version(entity: Entity) -> list[Column]:
    return [
        lit(entity.name).alias("folder"),
        col(entity.id_column).alias("row_id"),
        epoch_micros(col("_ingestion_time")).alias("micros"),
    ]


def _lake_versions(
    lines_df: DataFrame, entities: Sequence[Entity], since: datetime
) -> DataFrame:
    micros = col("record._ingestion_time")
    return (
        with_parsed_records(lines_df, entities, ["_ingestion_time"])
        .filter(
            col("row_id").isNotNull()
            & (micros >= epoch_micros(timestamp_literal(since)))
        )
        .select("folder", "row_id", micros.alias("micros"))
    )


def audit_gaps(
    lines_df: DataFrame, raw_tables: Mapping[Entity, DataFrame], since: datetime
) -> DataFrame:
    """Count missing, duplicate and unexpected lake versions per folder and hour from `since` on."""
    source_versions_df = union_all(
        _filter_ingested_since(raw_df, entity, since).select(_source_version(entity))
        for entity, raw_df in raw_tables.items()
    )
    lake_versions_df = _lake_versions(lines_df, list(raw_tables), since)
    is_expected = col("expected")
    lake_count = col("copies")
    return (
        source_versions_df.withColumn("from_source", lit(True))
        .unionByName(lake_versions_df.withColumn("from_source", lit(False)))
        .groupBy(*_VERSION_KEY)
        .agg(
            bool_or("from_source").alias("expected"),
            count_if(~col("from_source")).alias("copies"),
        )
        .groupBy("folder", truncate_to_hour(col("micros")).alias("hour_start"))
        .agg(
            count_if(is_expected).alias("source_versions"),
            count_if(lake_count == 0).alias("missing"),
            count_if(is_expected & (lake_count > 1)).alias("doubled"),
            count_if(~is_expected).alias("unexpected"),
        )
    )


def repair_gaps(
    lake: Lake,
    lines_df: DataFrame,
    raw_tables: Mapping[Entity, DataFrame],
    since: datetime,
    now: datetime,
) -> DataFrame:
    """Backfill versions missing from `lines_df` as snapshot read events and return the new lines.

    Events go through the ingest job's decoder, so rows it would reject are excluded. Previous
    backfills are treated as part of `lines_df`, which makes reruns idempotent.
    """
    store = lake.repair_store()
    existing_df = lines_df.select("folder", "line")
    if store.has(LINES):
        existing_df = existing_df.unionByName(
            store.read(LINES).select("folder", "line")
        )
    lake_versions_df = checkpoint(
        _lake_versions(existing_df, list(raw_tables), since).distinct()
    )

    def find_missing_versions(raw_df: DataFrame, entity: Entity) -> DataFrame:
        recent_df = _filter_ingested_since(raw_df, entity, since)
        versions_df = get_latest_versions(
            recent_df, entity, entity.columns, per=["_ingestion_time"]
        )
        keyed_df = versions_df.select("*", *_source_version(entity))
        return keyed_df.join(lake_versions_df, _VERSION_KEY, "left_anti").drop(
            *_VERSION_KEY
        )

    envelopes_df = build_snapshot_envelopes(
        {
            entity: find_missing_versions(raw_df, entity)
            for entity, raw_df in raw_tables.items()
        },
        now,
    )
    valid_df = decode(checkpoint(envelopes_df)).filter(is_kept())
    ingest_date = lit(now.date().isoformat())
    with store.transaction() as transaction:
        return transaction.append(
            LINES,
            valid_df.select(
                build_lake_line(ingest_date).alias("line"),
                "folder",
                ingest_date.alias("ingest_date"),
            ),
        )
