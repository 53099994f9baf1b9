"""Ingest job monitoring: record outcome metrics and per-batch progress."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from orderwake.functions.times import (
    truncate_to_hour,
    epoch_micros,
    from_epoch_millis,
    lag_millis,
    to_epoch_millis,
)
from orderwake.operators.envelopes import (
    DROP_REASONS,
    KEPT,
    UNROUTED,
    decode,
    is_kept,
    is_valid,
)
from orderwake.schemas import ENTITIES
from orderwake.sources.change_log import Backlog, ChangeLog
from orderwake.sources.store import Store, Table, upsert
from orderwake.streaming.ingest import OBSERVATION, IngestConfig
from orderwake.streaming.runtime import TableStream

PROGRESS = Table("batch_progress")

# Spark keeps a query's last 100 progress reports, which cover at least 500 seconds.
POLL_SECONDS = 60

_PROGRESS_SCHEMA = """
    batch_id bigint, started_at bigint, duration_ms bigint, records bigint, rows_per_second double,
    kept bigint, unrouted bigint, dropped bigint, max_lag_ms bigint, unread_records bigint,
    checkpoint_age_ms bigint
"""


class IngestMetrics(TableStream):
    """Track input, dropped, unrouted and per-operation write counts and lag by topic and hour."""

    entities = ENTITIES
    table = Table("ingest_metrics", merge=upsert("topic", "hour_start"))

    def prepare(self, records: DataFrame) -> DataFrame:
        hour_start = truncate_to_hour(epoch_micros(col("record_ts")))
        op_by_metric = {"creates": "c", "updates": "u", "snapshot_reads": "r"}
        written_op = when(is_kept(), col("payload.op"))
        return (
            decode(records)
            .groupBy("topic", hour_start.alias("hour_start"))
            .agg(
                count("*").alias("records"),
                count_if(~is_valid()).alias("dropped"),
                count_if(col("outcome") == UNROUTED).alias("unrouted"),
                *[
                    count_if(written_op == op).alias(name)
                    for name, op in op_by_metric.items()
                ],
                F.max(when(is_valid(), lag_millis(col("payload.ts_ms")))).alias(
                    "max_lag_ms"
                ),
            )
        )


def record_progress(
    query: StreamingQuery,
    log: ChangeLog,
    config: IngestConfig,
    store: Store,
    poll_seconds: float = POLL_SECONDS,
) -> None:
    """Poll the ingest query until it terminates, appending one row per batch to `PROGRESS`.

    `unread_records` is the backlog beyond the batch's end offset, measured when the row is written.
    `checkpoint_age_ms` is the age of the previous checkpoint when the batch committed. A poll that
    finds no new batch writes a heartbeat instead: a row with a null `batch_id`, whose checkpoint
    age and backlog both grow if the job hangs.
    """
    backlog = log.backlog(config.topics, config.start_folder)
    monitor_start_ms, terminated = _now_ms(), False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        reports = [json.loads(progress.json) for progress in query.recentProgress]
        last_batch_id = store.notes.get("batch_id", -1)
        new_reports = [
            r
            for r in reports
            if r["batchId"] > last_batch_id and "addBatch" in r["durationMs"]
        ]
        with store.transaction() as transaction:
            metadata = transaction.notes
            rows = _build_progress_rows(new_reports, backlog, metadata)
            if not rows and not terminated:
                source = reports[-1]["sources"][0] if reports else {}
                unread_records = backlog(source, metadata.get("records_read", 0))
                age_ms = _now_ms() - metadata.get("committed_ms", monitor_start_ms)
                rows = [
                    (
                        None,
                        _now_ms(),
                        None,
                        0,
                        0.0,
                        0,
                        0,
                        0,
                        None,
                        unread_records,
                        age_ms,
                    )
                ]
            progress_df = store.spark.createDataFrame(rows, _PROGRESS_SCHEMA).coalesce(
                1
            )
            transaction.append(
                PROGRESS,
                progress_df.withColumn(
                    "started_at", from_epoch_millis(col("started_at"))
                ),
            )


def _now_ms() -> int:
    return to_epoch_millis(datetime.now(timezone.utc))


def _build_progress_rows(
    reports: list[dict], backlog: Backlog, metadata: dict
) -> list[tuple]:
    """Build one row per report, updating running state in `metadata` for later calls and runs."""
    rows = []
    for report in reports:
        metrics = report["observedMetrics"][OBSERVATION]
        duration_ms = report["durationMs"]["triggerExecution"]
        started_at = datetime.fromisoformat(report["timestamp"])
        committed_ms = to_epoch_millis(started_at + timedelta(milliseconds=duration_ms))
        metadata["records_read"] = metadata.get("records_read", 0) + metrics["records"]
        rows.append(
            (
                report["batchId"],
                to_epoch_millis(started_at),
                duration_ms,
                metrics["records"],
                1000 * metrics["records"] / max(duration_ms, 1),
                metrics[KEPT],
                metrics[UNROUTED],
                sum(metrics[reason] for reason in DROP_REASONS),
                metrics["max_lag_ms"],
                backlog(report["sources"][0], metadata["records_read"]),
                (
                    committed_ms - metadata["committed_ms"]
                    if "committed_ms" in metadata
                    else None
                ),
            )
        )
        metadata.update(batch_id=report["batchId"], committed_ms=committed_ms)
    return rows
