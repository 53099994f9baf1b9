"""Main ingest job: decode the CDC topics and write each table's rows to its lake directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timezone, tzinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    format_string,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from orderwake.functions.times import from_instant, lag_millis
from orderwake.jobs.capture import publish_snapshot, stream_snapshot
from orderwake.operators.envelopes import (
    DROP_REASONS,
    KEPT,
    UNROUTED,
    decode,
    is_kept,
    is_valid,
    build_lake_line,
    wrap_bare_payloads,
)
from orderwake.operators.frames import union_raw_records
from orderwake.schemas import Entity, get_topics
from orderwake.sources.change_log import ChangeLog
from orderwake.sources.files import BATCH_BYTES, JSON_LINES
from orderwake.sources.lake import LINES, Lake, to_lines
from orderwake.sources.store import Store
from orderwake.streaming.runtime import await_all, start_query

NORMAL = "normal"
BACKFILL = "backfill"

# Name of the observed metrics that hold each batch's outcome counts in query progress reports.
OBSERVATION = "ingest"


def _today() -> date:
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class IngestConfig:
    """Configuration for the ingest job.

    In normal mode, the first run reads only newly arriving records unless `from_start` is set;
    later runs resume from `checkpoint`. For the whole run, lines are written to the `ingest_date`
    partition, which defaults to the UTC date at startup. Without `follow`, the job stops once it
    has caught up. `roll_over` uses each batch's date as the ingest date instead, and
    `hourly_folders` adds a subpartition for the processing hour. `debug` also prints every valid
    record, including unrouted ones, to the executor logs. `write_tasks` repartitions each batch
    into that many tasks, so a batch writes at most that many files per directory.

    In backfill mode, the log is read from `hour` on `day` in `zone`, and only that business day
    is written.

    In both modes, `accept_bare` also accepts payloads without the envelope wrapper.
    """

    checkpoint: str | None = None
    mode: str = NORMAL
    topics: tuple[str, ...] = get_topics()
    ingest_date: date = field(default_factory=_today)
    from_start: bool = False
    follow: bool = True
    debug: bool = False
    roll_over: bool = False
    hourly_folders: bool = False
    accept_bare: bool = False
    write_tasks: int | None = None
    day: date | None = None
    hour: int = 0
    zone: tzinfo = timezone.utc

    def __post_init__(self) -> None:
        if self.mode not in (NORMAL, BACKFILL):
            raise ValueError(
                f"The mode must be {NORMAL} or {BACKFILL}, not {self.mode!r}"
            )
        if not self.topics:
            raise ValueError("At least one topic is needed")
        if self.mode == NORMAL and not self.checkpoint:
            raise ValueError("Normal mode needs a checkpoint location")
        if self.mode == BACKFILL and (
            type(self.day) is not date or self.hour not in range(24)
        ):
            raise ValueError("A backfill needs a day and an hour from 0 to 23")

    @property
    def start_folder(self) -> str:
        """The directory that stores the log's starting offsets from the first run."""
        return f"{self.checkpoint}/start"


def run_ingest(log: ChangeLog, lake: Lake, config: IngestConfig) -> None:
    """Run the job in the configured mode and block until it terminates."""
    if config.mode == BACKFILL:
        backfill(log, lake, config)
    else:
        await_all(start_ingest(log, lake, config))


def ingest_databases(
    log: ChangeLog,
    lake: Lake,
    config: IngestConfig,
    databases: Sequence[str],
    entities: Sequence[Entity],
) -> dict[str, Lake]:
    """Ingest each database into its own lake under `lake`. Streaming queries run concurrently."""
    lakes = {
        database: Lake(lake.spark, f"{lake.root}/{database}") for database in databases
    }
    queries = []
    for database, db_lake in lakes.items():
        db_config = replace(
            config,
            topics=get_topics(entities, [database]),
            checkpoint=config.checkpoint and f"{config.checkpoint}/{database}",
        )
        if config.mode == BACKFILL:
            backfill(log, db_lake, db_config)
        else:
            queries += start_ingest(log, db_lake, db_config)
    await_all(queries)
    return lakes


def ingest_with_snapshot(
    log: ChangeLog,
    lake: Lake,
    config: IngestConfig,
    raw_tables: Mapping[Entity, DataFrame],
    snapshot_time: datetime,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Publish a snapshot of the tables, then stream it and the full log through the same decoder.

    The snapshot is stored with the checkpoint, so a restart reuses it. It is streamed in batches of
    `batch_bytes`, which limits how much is reprocessed after a failure.
    """
    snapshot_store = Store(lake.spark, f"{config.checkpoint}/snapshot")
    publish_snapshot(snapshot_store, raw_tables, snapshot_time)
    sources = [stream_snapshot(snapshot_store, batch_bytes), log.stream(config.topics)]
    await_all(stream_to_lake(union_raw_records(sources), lake, config))


def start_ingest(
    log: ChangeLog, lake: Lake, config: IngestConfig
) -> list[StreamingQuery]:
    """Start normal mode. Return the lake query, followed by the debug query if enabled."""
    if config.from_start:
        records = log.stream(config.topics)
    else:
        records = log.stream_new(config.topics, config.start_folder)
    return stream_to_lake(records, lake, config)


def stream_to_lake(
    records: DataFrame, lake: Lake, config: IngestConfig
) -> list[StreamingQuery]:
    """Write a stream of log records to the lake.

    One query, shuffle-free by default, writes all partitions, so each record is read and parsed
    once. The file sink lists a batch's files only on commit, which gives exactly-once output.
    """
    decoded = _decode(records, config)
    # In a streaming query this is the batch timestamp, which is stable across batch retries.
    now = from_instant(current_timestamp())
    ingest_date = now.cast("date") if config.roll_over else config.ingest_date
    lines = to_lines(
        decoded.observe(OBSERVATION, *_build_health_metrics()), ingest_date
    )
    if config.hourly_folders:
        hour = format_string("%s--%02d", now.cast("date").cast("string"), F.hour(now))
        lines = lines.withColumn("hour", hour)
    if config.write_tasks:
        lines = lines.repartition(config.write_tasks)
    writer = (
        lines.writeStream.format(JSON_LINES.source)
        .options(path=lake.stream_path, **JSON_LINES.options)
        .partitionBy(*lines.drop("line").columns)
    )
    queries = [start_query(writer, f"{config.checkpoint}/lake", config.follow)]
    if config.debug:
        line = build_lake_line(ingest_date).alias("line")
        debug_rows = decoded.filter(is_valid()).select("payload.source.table", line)
        # The console sink would collect each batch to the driver just to show its first rows.
        debug_writer = debug_rows.writeStream.foreach(
            lambda row: print(*row, flush=True)
        )
        queries.append(
            start_query(debug_writer, f"{config.checkpoint}/debug", config.follow)
        )
    return queries


def backfill(log: ChangeLog, lake: Lake, config: IngestConfig) -> None:
    """Write one business day plus any undated rows, overwriting that day's previous backfill."""
    start_time = datetime.combine(config.day, time(config.hour), config.zone)
    date_filter = ~col("payload.has_date") | (col("business_date") == lit(config.day))
    decoded = _decode(log.read(config.topics, start_time), config)
    backfill_rows = decoded.filter(is_kept() & date_filter)
    lake.backfill_store(config.day).replace(LINES, to_lines(backfill_rows, config.day))


def _decode(records: DataFrame, config: IngestConfig) -> DataFrame:
    return decode(wrap_bare_payloads(records) if config.accept_bare else records)


def _build_health_metrics() -> list[Column]:
    outcomes = (KEPT, UNROUTED, *DROP_REASONS)
    return [
        count("*").alias("records"),
        *[count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes],
        F.max(lag_millis(col("payload.ts_ms"))).alias("max_lag_ms"),
    ]
