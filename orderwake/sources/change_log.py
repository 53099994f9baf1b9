"""Kafka and Parquet change log readers. Both return DataFrames with `LOG_SCHEMA`."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderwake.functions.times import from_instant, to_epoch_millis, timestamp_literal
from orderwake.operators.frames import union_raw_records
from orderwake.operators.joins import broadcast_if_small
from orderwake.schemas import LOG_PARTITION, LOG_SCHEMA
from orderwake.session import checkpoint
from orderwake.sources.files import BATCH_BYTES, stream_parquet
from orderwake.sources.store import Store, Table

# Cap the records per task so that a skewed Kafka partition is still read in parallel.
RECORDS_PER_TASK = 100_000

# Maps (source progress entry, records read so far) to the number of unread records.
Backlog = Callable[[dict, int], int]

_START_POSITIONS = Table("start_positions")


class ChangeLog(Protocol):
    """Interface for batch and streaming reads of CDC records."""

    def read(self, topics: Sequence[str], since: datetime | None = None) -> DataFrame:
        """Read available records, optionally from each partition's first at or after `since`."""

    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Stream all records, starting from the earliest offsets."""

    def stream_new(self, topics: Sequence[str], state_folder: str) -> DataFrame:
        """Stream only the records that arrive after the job first starts."""

    def backlog(self, topics: Sequence[str], state_folder: str) -> Backlog:
        """Return a function that counts a job's unread records at the end of a batch."""


def with_start_offsets(records: DataFrame, start_time: datetime) -> DataFrame:
    """Add `start_offset`, each partition's first offset written at or after `start_time`."""
    recent_df = records.filter(col("record_ts") >= timestamp_literal(start_time))
    offsets_df = recent_df.groupBy(*LOG_PARTITION).agg(
        F.min("offset_no").alias("start_offset")
    )
    return records.join(
        broadcast_if_small(checkpoint(offsets_df)), list(LOG_PARTITION), "left"
    )


@dataclass(frozen=True)
class FileLog:
    """A change log archived as a Parquet file or an append-only folder of Parquet files.

    `present` sets a historical timestamp to treat as the job's initial start time.
    Micro-batches are limited to `batch_bytes`, unless a single file exceeds that size.
    """

    spark: SparkSession
    path: str
    present: datetime | None = None
    batch_bytes: int = BATCH_BYTES

    def scan(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read all records, optionally filtered to `topics`."""
        records = self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        return records if topics is None else records.filter(col("topic").isin(*topics))

    def read(
        self, topics: Sequence[str] | None, since: datetime | None = None
    ) -> DataFrame:
        records = self.scan(topics)
        if since is not None:
            # Timestamps can be out of order, so seek by offset instead of filtering by time.
            in_range_df = with_start_offsets(records, since).filter(
                "offset_no >= start_offset"
            )
            # Filtering on the minimum timestamp lets the payload scan skip all earlier files.
            min_ts = in_range_df.agg(F.min("record_ts")).first()[0] or since
            records = in_range_df.filter(col("record_ts") >= timestamp_literal(min_ts))
        return records.select(*LOG_SCHEMA.fieldNames())

    def stream(self, topics: Sequence[str]) -> DataFrame:
        return self._files().filter(col("topic").isin(*topics))

    def stream_new(self, topics: Sequence[str], state_folder: str) -> DataFrame:
        state = Store(self.spark, state_folder)
        if not state.has(_START_POSITIONS):
            history_df = self.scan()
            if self.present:
                history_df = history_df.filter(
                    col("record_ts") < timestamp_literal(self.present)
                )
            offsets_df = history_df.groupBy(*LOG_PARTITION).agg(
                F.max("offset_no").alias("skip_through")
            )
            state.replace(_START_POSITIONS, offsets_df)
        return _filter_after_start_offsets(self.stream(topics), state)

    def backlog(self, topics: Sequence[str], state_folder: str) -> Backlog:
        state, seen_files, total_records = Store(self.spark, state_folder), set(), 0

        def count_unread(source_progress: dict, records_read: int) -> int:
            """Count unread records. Log files are immutable, so each is counted only once."""
            nonlocal total_records
            if new_files := set(self.scan().inputFiles()) - seen_files:
                new_df = self.spark.read.schema(LOG_SCHEMA).parquet(
                    *map(unquote, new_files)
                )
                records = new_df.filter(col("topic").isin(*topics))
                has_start_offsets = state.has(_START_POSITIONS)
                total_records += (
                    _filter_after_start_offsets(records, state)
                    if has_start_offsets
                    else records
                ).count()
                seen_files.update(new_files)
            return total_records - records_read

        return count_unread

    def replay(self, cutoffs: Sequence[datetime]) -> Iterator["FileLog"]:
        """Yield a log that streams up to each cutoff, then the full log, without copying data."""
        for num_periods in range(1, len(cutoffs) + 2):
            yield _ReplayedLog(**vars(self), pauses=cutoffs, delivered=num_periods)

    def _files(self, delivered: bool = True) -> DataFrame:
        return stream_parquet(
            self.spark, self.path, LOG_SCHEMA, self.batch_bytes, delivered
        )


def _filter_after_start_offsets(records: DataFrame, state: Store) -> DataFrame:
    return (
        records.join(
            broadcast_if_small(state.read(_START_POSITIONS)),
            list(LOG_PARTITION),
            "left",
        )
        .filter("skip_through IS NULL OR offset_no > skip_through")
        .select(*records.columns)
    )


@dataclass(frozen=True, kw_only=True)
class _ReplayedLog(FileLog):
    """An archived log, split at `pauses`, that streams only its first `delivered` periods.

    Each period is a separate file source that matches no files until the period is delivered.
    """

    pauses: Sequence[datetime]
    delivered: int

    def stream(self, topics: Sequence[str]) -> DataFrame:
        period_dfs = []
        for index, (start, end) in enumerate(pairwise([None, *self.pauses, None])):
            records = self._files(delivered=index < self.delivered)
            if start:
                records = records.filter(col("record_ts") >= timestamp_literal(start))
            if end:
                records = records.filter(col("record_ts") < timestamp_literal(end))
            period_dfs.append(records)
        return union_raw_records(period_dfs).filter(col("topic").isin(*topics))


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka change log. Requires `spark-sql-kafka`; `options` are passed to that source.

    Each query's consumer group ID is prefixed with `group`, so the groups can be authorized and
    monitored together. Micro-batches are limited to `batch_records` records.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    group: str = "orderwake"
    batch_records: int = 10_000_000

    def read(self, topics: Sequence[str], since: datetime | None = None) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.batch_options(topics, since)
        )
        return from_kafka(reader.load())

    def stream(self, topics: Sequence[str]) -> DataFrame:
        return self._stream(self.stream_options(topics, "earliest"))

    def stream_new(self, topics: Sequence[str], state_folder: str) -> DataFrame:
        return self._stream(self.stream_options(topics, "latest"))

    def backlog(self, topics: Sequence[str], state_folder: str) -> Backlog:
        def sum_offsets(offsets: dict) -> int:
            return sum(sum(offsets.get(topic, {}).values()) for topic in topics)

        def count_unread(source_progress: dict, records_read: int) -> int:
            end_offsets = source_progress.get("endOffset") or {}
            return sum_offsets(
                source_progress.get("latestOffset") or end_offsets
            ) - sum_offsets(end_offsets)

        return count_unread

    def batch_options(
        self, topics: Sequence[str], since: datetime | None
    ) -> dict[str, str]:
        if since is None:
            return self._options(topics, startingOffsets="earliest")
        return self._options(
            topics,
            startingTimestamp=str(to_epoch_millis(since)),
            startingOffsetsByTimestampStrategy="latest",
        )

    def stream_options(
        self, topics: Sequence[str], starting_offsets: str
    ) -> dict[str, str]:
        limit = str(self.batch_records)
        return self._options(
            topics, startingOffsets=starting_offsets, maxOffsetsPerTrigger=limit
        )

    def _options(self, topics: Sequence[str], **offset_options: str) -> dict[str, str]:
        base_options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "groupIdPrefix": self.group,
            "maxRecordsPerPartition": str(RECORDS_PER_TASK),
        }
        return base_options | offset_options | self.options

    def _stream(self, options: dict[str, str]) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `LOG_SCHEMA`."""
    return messages.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        from_instant(col("timestamp")).alias("record_ts"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("value"),
    )
