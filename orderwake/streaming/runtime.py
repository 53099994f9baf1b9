"""Shared runtime for streaming jobs: triggers, checkpoints and exactly-once table updates."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderwake.schemas import LIVE_DATABASE, Entity, get_topics
from orderwake.session import checkpoint, get_state_store_settings
from orderwake.sources.change_log import ChangeLog
from orderwake.sources.files import Location
from orderwake.sources.store import Store, Table, Transaction

logger = logging.getLogger(__name__)

COMMIT_INTERVAL = "5 seconds"

_SETTINGS_LOCK = Lock()


def start_query(
    writer: DataStreamWriter, checkpoint_folder: str, follow: bool
) -> StreamingQuery:
    """Start a query that triggers every `COMMIT_INTERVAL` if `follow`, or stops once caught up."""
    trigger = {"processingTime": COMMIT_INTERVAL} if follow else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_folder)
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `get_state_store_settings` to unset session keys while a query starts."""
    with _SETTINGS_LOCK:
        settings = get_state_store_settings(spark)
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _start_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_folder: str,
    follow: bool,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to `write_batch`."""
    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    with _apply_state_store_settings(df.sparkSession):
        return start_query(writer, checkpoint_folder, follow)


class StreamJob(ABC):
    """A streaming job that consumes the topics of `entities` and maintains tables under `folder`.

    A batch's table updates are committed atomically with its batch id. A batch that Spark replays
    after a failure is detected and skipped, so each record is applied exactly once.

    `copy_memory` and `lanes` must not change after the first start. Jobs that deduplicate keep
    state for every record, unless `copy_memory` sets the maximum delay of a duplicate. Jobs that
    store a key's events shard them across `lanes` tasks; each shard of a key must fit in memory.
    """

    entities: tuple[Entity, ...]
    copy_memory: timedelta | None = None
    lanes = 4

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = Store(spark, f"{folder}/tables")
        self.checkpoint_folder = f"{folder}/checkpoint"

    @property
    def last_batch(self) -> int | None:
        """The id of the last committed batch. `result` is unavailable until the first commit."""
        return self.store.notes.get("batch_id")

    def set_up(self) -> None:
        """Write data the batches depend on. Runs only on start, so readers can open the job too."""

    @abstractmethod
    def prepare(self, records_df: DataFrame) -> DataFrame:
        """Build the streaming transformation from log records to the input of `merge`."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, transaction: Transaction) -> None:
        """Merge a batch into the tables. `self.store` still reads the pre-batch snapshot."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(
        self, change_log: ChangeLog, database: str = LIVE_DATABASE, follow: bool = True
    ) -> list[StreamingQuery]:
        """Start the job on its topics for `database`, or resume it from its checkpoint."""
        return self.start_on(
            change_log.stream(get_topics(self.entities, [database])), follow
        )

    def start_on(
        self, records_df: DataFrame, follow: bool = True
    ) -> list[StreamingQuery]:
        """Start the job on the given stream of log records, or resume it from its checkpoint."""
        has_checkpoint = Location(self.spark, self.checkpoint_folder).exists()
        if self.last_batch is not None and not has_checkpoint:
            raise RuntimeError(
                f"The tables {self.store.root} have lost their checkpoint"
            )
        self.set_up()
        return self._launch(records_df, follow)

    def catch_up(
        self, change_log: ChangeLog, database: str = LIVE_DATABASE
    ) -> DataFrame:
        """Process all currently available log records, stop, and return the result."""
        await_all(self.start(change_log, database, follow=False))
        return self.result()

    def _launch(self, records_df: DataFrame, follow: bool) -> list[StreamingQuery]:
        return [
            _start_foreach_batch(
                self.prepare(records_df), self.commit, self.checkpoint_folder, follow
            )
        ]

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run `merge` in a single transaction, unless the batch has already been committed."""
        if batch_id == self.last_batch:
            logger.info("%s already has batch %d", self.store.root, batch_id)
            # Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        expected_batch_id = 0 if self.last_batch is None else self.last_batch + 1
        if batch_id != expected_batch_id:
            raise RuntimeError(
                f"The checkpoint is at batch {batch_id}, its tables need {expected_batch_id}"
            )
        with self.store.transaction() as transaction:
            self.merge(batch_df, transaction)
            transaction.notes["batch_id"] = batch_id


class TableStream(StreamJob):
    """A job that appends each batch directly to a single `table`."""

    table: Table

    def merge(self, batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.append(self.table, batch_df)

    def result(self) -> DataFrame:
        return self.store.read(self.table)


class RoutedStream(StreamJob):
    """A job that chains two queries because its state uses two different grouping keys.

    The first query groups records by their own keys (`gather`), re-keys the output (`route`) and
    writes it to a Parquet directory. The second is a `StreamJob` over that directory. Its result
    must not be affected by routed rows being duplicated after a failure or split across batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.routed_folder = f"{folder}/routed"

    @abstractmethod
    def gather(self, records_df: DataFrame) -> DataFrame:
        """Build the streaming transformation for the first query."""

    @abstractmethod
    def route(self, batch_df: DataFrame) -> DataFrame:
        """Convert a `gather` batch into rows for `prepare`. The batch may be read repeatedly."""

    def _launch(self, records_df: DataFrame, follow: bool) -> list[StreamingQuery]:
        def write_routed_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.route(checkpoint(batch_df)).write.mode("append").parquet(
                self.routed_folder
            )

        gathered_df = self.gather(records_df)
        schema = self.route(self.spark.createDataFrame([], gathered_df.schema)).schema
        Location(self.spark, self.routed_folder).make_folder()
        prepared_df = self.prepare(
            self.spark.readStream.schema(schema).parquet(self.routed_folder)
        )

        router_query = _start_foreach_batch(
            gathered_df, write_routed_batch, f"{self.checkpoint_folder}/router", follow
        )
        if not follow:
            router_query.awaitTermination()
        try:
            tables_checkpoint = f"{self.checkpoint_folder}/tables"
            return [
                router_query,
                _start_foreach_batch(
                    prepared_df, self.commit, tables_checkpoint, follow
                ),
            ]
        except Exception:
            router_query.stop()
            raise
