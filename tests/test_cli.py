"""End-to-end tests for the CLI commands, from data generation to reporting."""

import os
import shlex

import pytest

from orderwake.cli import main
from orderwake.cli.ingest import STREAM_JOBS
from orderwake.jobs import (
    bronze,
    capture,
    customer_history,
    lake_maintenance,
    sales_mart,
    silver,
)
from orderwake.schemas import ENTITIES, ORDERS, PRODUCT
from orderwake.sources.lake import Lake, read_line_tree
from orderwake.sources.store import Store, Table
from orderwake.streaming import monitoring, orders
from orderwake.streaming.traffic import start_order_generator
from tests.builders import make_change_record, append_log_file, make_order_insert
from tests.compare import assert_same_rows


def run(command: str) -> None:
    main(shlex.split(command))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    source_dir = os.path.relpath(tmp_path_factory.mktemp("generated"))
    run(f"create-bronze --database generated --location {source_dir}")
    run(f"generate-orders --database generated --location {source_dir} --orders 20")
    return f"--source {source_dir}"


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory) -> str:
    log_dir = tmp_path_factory.mktemp("log")
    staging_record = make_change_record(PRODUCT, "c", "p") | {
        "topic": PRODUCT.topic("data_staging")
    }
    inserts = [
        make_order_insert(order_id, 0, price=50, date="2026-03-01") for order_id in "ab"
    ]
    append_log_file(
        log_dir, [*inserts, make_change_record(ORDERS, "d", "b", 10), staging_record]
    )
    return f"--log {log_dir}"


def test_lake_ingestion_and_maintenance_end_to_end(spark, tmp_path, source, log):
    lake = f"--lake {tmp_path}/lake"
    store = f"--store {tmp_path}/store"
    run(
        f"ingest {log} {lake} --checkpoint {tmp_path}/checkpoint --once --snapshot {source}"
    )
    run(f"replay-dead-letters {lake} --ingest-date 2026-03-02")
    run(f"repair-lake {lake} {source} --since 2026-01-01")
    assert Lake(spark, f"{tmp_path}/lake").read().count() == 5 * 20 + 2

    run(f"audit-lake {lake} {source} --since 2026-01-01 --output {tmp_path}/audit")
    audit_df = spark.read.parquet(f"{tmp_path}/audit").drop("hour_start")
    assert_same_rows(audit_df, [(entity.name, 20, 0, 0, 0) for entity in ENTITIES])

    def count_lines(dir_name: str) -> int:
        return read_line_tree(spark, f"{tmp_path}/{dir_name}").count()

    run(
        f"compact-lake {lake} --open-from 9999-01-01 {store} --target {tmp_path}/compacted"
    )
    assert count_lines("compacted") == 102
    run(
        f"erase-deleted --tree {tmp_path}/compacted {log} {store} --target {tmp_path}/cleaned"
    )
    assert count_lines("cleaned") == 101
    run(
        f"replace-lake {lake} {log} --open-from 9999-01-01 {store} --target {tmp_path}/new"
    )
    assert count_lines("new") == 101

    job_options = f"--folder {tmp_path}/job --checkpoint {tmp_path}/resume --once"
    run(f"follow-lake --tree {tmp_path}/new {job_options} --output {tmp_path}/board")
    assert spark.read.parquet(f"{tmp_path}/board").groupBy().sum("orders").first() == (
        21,
    )
    run(f"lake-tables {lake} {store}")
    current_df = Store(spark, f"{tmp_path}/store").read(
        lake_maintenance.current_table(ORDERS)
    )
    assert current_df.count() == 22


def test_table_commands_share_a_store(spark, tmp_path, source, log):
    for command in (
        f"load-silver {source} --tables orders",
        f"publish-snapshot {source} --tables orders product",
        f"merge-customer-history {source}",
        f"restore-table orders --moment 2026-03-01T00:05 {source} {log}",
        f"build-sales-mart {log}",
        f"refresh-daily-sales {source} {log} --output {tmp_path}/days",
    ):
        run(f"{command} --store {tmp_path}/store")
    expected = {
        silver.silver_table(ORDERS): 20,
        capture.SNAPSHOT: 40,
        customer_history.HISTORY: 20,
        Table("orders_as_of_1772323500000"): 22,
        sales_mart.MART: 1,
    }
    store = Store(spark, f"{tmp_path}/store")
    assert {table: store.read(table).count() for table in expected} == expected
    daily_sales_df = spark.read.parquet(f"{tmp_path}/days")
    assert_same_rows(
        daily_sales_df.select("orders_before", "orders"), [(0, 1), (20, 20)]
    )


def test_backfill_of_two_databases(spark, tmp_path, log):
    databases = "--databases data_lake data_staging"
    run(
        f"ingest {log} --lake {tmp_path} --mode backfill --day 2026-03-01 --zone Etc/GMT-7 {databases}"
    )
    assert Lake(spark, f"{tmp_path}/data_lake").read().count() == 2
    assert Lake(spark, f"{tmp_path}/data_staging").read().count() == 1


def test_ingest_records_progress_metrics(spark, tmp_path, log):
    path_options = f"--lake {tmp_path}/lake --checkpoint {tmp_path}/checkpoint"
    run(f"ingest {log} {path_options} --from-start --once --progress {tmp_path}/health")
    progress_df = Store(spark, f"{tmp_path}/health").read(monitoring.PROGRESS)
    assert_same_rows(
        progress_df.select("kept", "dropped", "unread_records"), [(2, 1, 0)]
    )


def test_stream_job_with_lookup_tables(spark, tmp_path, source, log):
    command = f"stream sales-by-category-and-city --folder {tmp_path}/job --once"
    run(f"{command} {log} {source} --copy-memory-days 30 --output {tmp_path}/result")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result").select("orders", "gmv"), [(2, 100)]
    )


def test_query_accepts_typed_parameters(spark, shops, tmp_path):
    run(
        f"query top_products --data {shops['small']} --set size=3 --output {tmp_path}/top"
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3


def test_order_generator_inserts_rows_until_stopped(spark, tmp_path):
    database = bronze.BronzeDatabase(spark, "busy", f"{tmp_path}/tables")
    database.create()
    query = start_order_generator(
        database, orders_per_batch=4, checkpoint_folder=f"{tmp_path}/checkpoint"
    )
    while not query.lastProgress:
        query.awaitTermination(1)
    query.stop()
    for entity in ENTITIES:
        assert (
            spark.read.parquet(f"{database.location}/{entity.table}.parquet").count()
            >= 4
        )


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("ingest --log l --lake k --mode backfill", "needs a day"),
        ("ingest --log l --lake k --mode backfill --day 2026-02-30", "--day"),
        (
            "ingest --log l --lake k --mode backfill --day 2026-03-01 --hour 24",
            "0 to 23",
        ),
        ("ingest --log l --lake k --checkpoint c --zone Nowhere", "time zone"),
        ("ingest --log l --lake k --checkpoint c --tables vouchers", "none of"),
        ("ingest --log l --lake k", "needs a checkpoint"),
        ("stream upsert-tables --log l --folder f", "needs --source"),
        ("query gmv_total --data d --set size=3", "no parameter size"),
        ("query stuck_orders --data d --set now=soon", "now:"),
    ],
)
def test_invalid_options_exit_with_error_message(spark, capsys, command, complaint):
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err.splitlines()[-1]
