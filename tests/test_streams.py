"""Test that streaming results are independent of batch boundaries. All records are synthetic."""

import json
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from random import Random

import pytest

from orderwake.schemas import PAYMENTS, SHIPPING
from orderwake.sources.change_log import FileLog
from orderwake.sources.lake import stream_line_tree
from orderwake.streaming import orders
from orderwake.streaming.board import LakeOrderBoard
from orderwake.streaming.runtime import StreamJob, await_all
from tests.builders import (
    make_change_record,
    append_log_file,
    make_order_lifecycle,
    make_order_insert,
)
from tests.compare import assert_same_rows, parametrize_queries


class MicroBatchRunner:
    """Run a streaming job one batch at a time, restarting from its persisted state for each."""

    def __init__(self, spark, folder: Path, kind: type[StreamJob], *job_args):
        self.folder = folder
        self.new_job = lambda: kind(spark, str(folder / "job"), *job_args)

    def feed(self, *records: dict):
        append_log_file(self.folder / "log", records)
        self.job = self.new_job()
        return self.job.catch_up(FileLog(self.job.spark, str(self.folder / "log")))


def test_payment_match_window_bounds_are_inclusive(spark, tmp_path):
    def make_confirmation(minute: float) -> dict:
        return make_change_record(
            PAYMENTS, "u", "p", minute, order_id="a", payment_status="PAID"
        )

    runner = MicroBatchRunner(spark, tmp_path, orders.PaymentMatches)
    minutes_per_day = 24 * 60
    runner.feed(
        make_confirmation(-5.01),
        make_confirmation(-5),
        make_order_insert("a", 0, price=1),
    )
    for minute in (minutes_per_day, minutes_per_day + 0.01, 2 * minutes_per_day):
        assert runner.feed(make_confirmation(minute)).first().confirmations == 2


@parametrize_queries(["stream_provisional_gmv"], ["small", "tangled", "empty"])
def test_provisional_gmv_drops_only_sales_arriving_after_window_close(result):
    expected_sql = """
        WITH judged AS (
            SELECT *, date_trunc('hour', sold_at) AS opens, record_ts < '2026-03-11' AS first_run,
                max(sold_at) FILTER (first_run) OVER () AS newest_then,
                max(sold_at) OVER () AS newest
            FROM sale_records
        ), counted AS (
            SELECT DISTINCT value, opens, gross, net, newest FROM judged
            WHERE first_run OR opens + INTERVAL 2 HOUR > newest_then
        )
        SELECT opens, opens + INTERVAL 1 HOUR, count(*), $total(gross), $total(net),
            opens + INTERVAL 2 HOUR <= newest
        FROM counted GROUP BY opens, newest"""
    assert_same_rows(result.rows, result.sql(expected_sql))


def test_stalled_shipment_alert_clears_when_on_time_delivery_event_arrives(
    spark, tmp_path
):
    def make_update(shipping_id: str, hour: int, status: str) -> dict:
        return make_change_record(
            SHIPPING, "u", shipping_id, hour * 60, shipping_status=status
        )

    runner = MicroBatchRunner(spark, tmp_path, orders.StalledShipments)
    assert runner.feed(
        make_update("silent", 0, "IN_TRANSIT"), make_update("other", 72, "CREATED")
    ).isEmpty()
    alerts_df = runner.feed(make_update("other", 73, "IN_TRANSIT"))
    assert_same_rows(
        alerts_df.select("shipping_id", "delivered_ts_ms"), [("silent", None)]
    )
    assert runner.feed(make_update("silent", 72, "DELIVERED")).isEmpty()


def test_order_stage_reverts_when_payment_is_reassigned(spark, tmp_path):
    def make_confirmation(order_id: str, minute: int) -> dict:
        return make_change_record(
            PAYMENTS, "u", "p", minute, order_id=order_id, payment_status="PAID"
        )

    runner = MicroBatchRunner(spark, tmp_path, orders.OrderStages)
    stages_df = runner.feed(
        make_confirmation("a", 0),
        make_order_insert("a", 1, price=1),
        make_order_insert("b", 1, price=1),
    )
    assert_same_rows(
        stages_df.select("order_id", "stage"), [("a", "PAID"), ("b", "NEW")]
    )
    stages_df = runner.feed(make_confirmation("b", 2))
    assert_same_rows(
        stages_df.select("order_id", "stage"), [("a", "NEW"), ("b", "PAID")]
    )


@contextmanager
def counting_rows(spark, folder: Path) -> Iterator[Counter]:
    """Yield a counter of input and shuffle rows read per query run ID, populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    rows_by_run_id = Counter()
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        spark_context.getConf().set("spark.eventLog.compress", "false"),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield rows_by_run_id
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()

    run_id_by_stage = {}
    for line in (
        line for file in sorted(folder.rglob("events_*")) for line in file.open()
    ):
        event = json.loads(line)
        if event["Event"] == "SparkListenerJobStart":
            run_id = event["Properties"].get("spark.jobGroup.id")
            run_id_by_stage |= dict.fromkeys(event["Stage IDs"], run_id)
        elif metrics := event.get("Task Metrics"):
            input_metrics = metrics["Input Metrics"]
            shuffle_metrics = metrics["Shuffle Read Metrics"]
            rows_read = (
                input_metrics["Records Read"] + shuffle_metrics["Total Records Read"]
            )
            rows_by_run_id[run_id_by_stage.get(event["Stage ID"])] += rows_read


@pytest.mark.parametrize(
    "kind",
    [
        orders.OrderStages,
        orders.StageTransitions,
        orders.EnrichedSales,
        orders.PaymentMatches,
        orders.StalledShipments,
    ],
)
def test_rows_read_per_batch_do_not_scale_with_history_size(spark, tmp_path, kind):
    def run_incremental_batch(history_size: int) -> list[str]:
        runner = MicroBatchRunner(spark, tmp_path / str(history_size), kind)
        runner.feed(
            *(record for i in range(history_size) for record in make_order_lifecycle(i))
        )
        append_log_file(runner.folder / "log", make_order_lifecycle(history_size))
        queries = runner.new_job().start(
            FileLog(spark, f"{runner.folder}/log"), follow=False
        )
        await_all(queries)
        return [query.runId for query in queries]

    with counting_rows(
        spark, tmp_path / "events"
    ) as rows_by_run_id, ThreadPoolExecutor() as pool:
        batch_run_ids = list(pool.map(run_incremental_batch, (96, 960)))
    baseline_reads, scaled_reads = (
        sum(rows_by_run_id[run_id] for run_id in run_ids) for run_ids in batch_run_ids
    )
    assert 0 < scaled_reads < 1.5 * baseline_reads


def test_order_board_ingests_each_lake_file_exactly_once(spark, tmp_path):
    def write_lake_file(path: str, *lines: dict | str) -> None:
        file = tmp_path / "the lake" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        serialized_lines = [
            line if isinstance(line, str) else json.dumps(line) for line in lines
        ]
        file.write_text("".join(f"{text}\n" for text in serialized_lines))

    def run_board() -> LakeOrderBoard:
        board = LakeOrderBoard(spark, f"{tmp_path}/job")
        await_all(
            board.start_on(
                stream_line_tree(spark, f"{tmp_path}/the lake"), follow=False
            )
        )
        return board

    order = {"order_id": "a", "date": "2026-02-23", "quantity": 2, "item_price": 5.25}
    undated_order = {"order_id": "b"}
    payment = {"payment_id": "p", "order_id": "a", "payment_status": "PAID"}
    write_lake_file(
        "orders/2026-02-23/a b.json",
        order | {"quantity": 9},
        order,
        '{"torn',
        undated_order,
    )
    write_lake_file("payments/2026-02-23/.p.json.inprogress.1", payment)
    day = date(2026, 2, 23)
    assert_same_rows(run_board().result(), [(day, "NEW", 1, 10.5), (None, "NEW", 1, 0)])

    write_lake_file("payments/2026-02-01/late.json", payment)
    write_lake_file(
        "orders/2026-02-01/late.json",
        undated_order | {"_ingestion_time": 1, "_is_deleted": True},
    )
    board = run_board()
    assert_same_rows(board.result(), [(day, "PAID", 1, 10.5)])
    corrupt_df = board.store.read(board.corrupt_lines)
    assert_same_rows(corrupt_df, [("orders/2026-02-23/a b.json", 3, '{"torn')])
