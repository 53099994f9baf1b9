"""Capture records rejected from the lake as dead letters and replay the recoverable ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from orderwake.functions.columns import digest
from orderwake.operators.envelopes import (
    KEPT,
    decode,
    build_lake_line,
    wrap_bare_payloads,
)
from orderwake.operators.versions import get_latest_per_key
from orderwake.schemas import LOG_POSITION
from orderwake.session import checkpoint
from orderwake.sources.lake import DEAD_LETTER_SCHEMA, LAYOUT, LINES, Lake
from orderwake.sources.store import Store, Table

# Every record's outcome. The partition `dead=true` holds the dead letters, with their values.
OUTCOMES = Table("outcomes", partition_by=("dead",), clustered=False)

RECOVERED = Table("recovered")
UNRECOVERED = Table("still_dead")


def capture_dead_letters(store: Store, records_df: DataFrame) -> DataFrame:
    """Classify records in one pass, store the dead letters, and return every record's outcome."""
    is_dead_letter = col("outcome") != KEPT
    classified_df = decode(records_df).select(
        *DEAD_LETTER_SCHEMA.fieldNames(), is_dead_letter.alias("dead")
    )
    stored_df = store.replace(
        OUTCOMES, classified_df.withColumn("value", when(is_dead_letter, col("value")))
    )
    return stored_df.select(*LOG_POSITION, "outcome")


def read_dead_letters(store: Store) -> DataFrame:
    return store.read(OUTCOMES).filter("dead").drop("dead")


def replay_dead_letters(
    lake: Lake, dead_letters_df: DataFrame, ingest_date: date
) -> DataFrame:
    """Replay dead letters missing only the payload wrapper; return all records recovered so far.

    Each value is recovered once per topic across all replays, because its lake line and recovery
    record are committed atomically. The remaining dead letters are written to `UNRECOVERED`.
    """
    is_repaired = col("outcome") == KEPT
    decoded_df = decode(
        wrap_bare_payloads(dead_letters_df.withColumn("original", col("value")))
    )
    # Build `line` first: in a single select, its lambdas would resolve `value` to the new alias.
    retried_df = checkpoint(
        decoded_df.withColumn(
            "line", when(is_repaired, build_lake_line(ingest_date))
        ).select(
            *LOG_POSITION,
            "record_ts",
            "record_key",
            col("original").alias("value"),
            "outcome",
            "payload.op",
            "folder",
            "line",
        )
    )
    repaired_df = retried_df.filter(is_repaired).select(
        *LOG_POSITION,
        digest(col("value")).alias("digest"),
        "op",
        "line",
        "folder",
        lit(ingest_date.isoformat()).alias("ingest_date"),
    )
    new_df = get_latest_per_key(
        repaired_df, ["topic", "digest"], [-col("partition_no"), -col("offset_no")]
    )
    unrecovered_df = retried_df.filter(~is_repaired).select(
        *DEAD_LETTER_SCHEMA.fieldNames()
    )

    store = lake.replay_store()
    if store.has(RECOVERED):
        new_df = new_df.join(store.read(RECOVERED), ["topic", "digest"], "left_anti")
    with store.transaction() as transaction:
        appended_df = transaction.append(RECOVERED, new_df)
        transaction.append(LINES, appended_df.select("line", *LAYOUT))
        transaction.replace(UNRECOVERED, unrecovered_df)
    return store.read(RECOVERED)
