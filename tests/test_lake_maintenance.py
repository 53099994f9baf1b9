"""Tests for the output of the lake maintenance jobs. The corrupt lines are synthetic."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from orderwake.jobs import lake_maintenance
from orderwake.jobs.lake_gaps import audit_gaps, repair_gaps
from orderwake.jobs.lake_maintenance import CORRUPT_LINES, ERASED_IDS
from orderwake.schemas import ORDERS
from orderwake.sources.lake import (
    Lake,
    filter_committed,
    publishing_tree,
    read_line_tree,
)
from tests.builders import (
    START,
    create_bronze_df,
    make_change_record,
    create_log_df,
    make_bronze_row,
)
from tests.compare import assert_same_rows, parametrize_queries

RETAINED_LINE = (
    '{"order_id": "kept",  "date": "2026-02-22", "quantity": 2, "note": "\\u00e9"}'
)
SOFT_DELETED_LINE = ' {"order_id":\t"marked", "_is_deleted": true}\r'
DELETED_LINE = '{"order_id": "deleted"}'
PAYMENT_LINE = '{"payment_id": "p", "order_id": "deleted"}'
TRUNCATED_LINE = '{"order_id": "dele'

FIRST_OPEN_DATE = date(2026, 2, 27)

FILES = {
    "orders/2026-02-22/2026-02-22--01/a.json": [
        RETAINED_LINE,
        TRUNCATED_LINE,
        "",
        SOFT_DELETED_LINE,
    ],
    "orders/2026-02-22/2026-02-22--02/b.json": [RETAINED_LINE, DELETED_LINE],
    "orders/2026-02-22/2026-02-22--02/.c.json.inprogress.1": [
        '{"order_id": "unfinished"}'
    ],
    "payments/2026-02-27/2026-02-27--00/d.json": [PAYMENT_LINE],
}


@pytest.fixture
def lines(spark, tmp_path):
    for name, content in FILES.items():
        path = tmp_path / "old lake" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in content))
    return filter_committed(read_line_tree(spark, str(tmp_path / "old lake")))


@pytest.fixture
def deletes(spark):
    return create_log_df(spark, [make_change_record(ORDERS, "d", "deleted")])


def read_published_lines(root: Path) -> list[str]:
    """Read the published files under `root` without Spark and return their lines, sorted."""
    contents = (path.read_bytes().decode() for path in root.glob("*/*/[!.]*.json"))
    return sorted(
        line for text in contents for line in text.removesuffix("\n").split("\n")
    )


def read_table_lines(store, table) -> list[str]:
    return sorted(row.line for row in store.read(table).collect())


@pytest.mark.parametrize("split_bytes", ["20", "128MB"])
def test_committed_line_numbers_are_independent_of_file_splits(
    settings, lines, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    expected = [
        (name, line_no, line)
        for name, content in FILES.items()
        for line_no, line in enumerate(content, start=1)
        if "inprogress" not in name
    ]
    assert_same_rows(lines.select("file_path", "line_no", "line"), expected)


def test_read_folder_quarantines_corrupt_lines_with_path_and_line_number(store, lines):
    assert lake_maintenance.read_folder(store, lines, ORDERS).count() == 4
    first_file = next(iter(FILES))
    assert_same_rows(
        store.read(CORRUPT_LINES),
        [(first_file, 2, TRUNCATED_LINE), (first_file, 3, "")],
    )


def test_compaction_deduplicates_valid_lines_in_closed_partitions(
    store, lines, tmp_path
):
    report_df = lake_maintenance.compact(
        store, lines, FIRST_OPEN_DATE, f"{tmp_path}/new"
    )
    assert_same_rows(report_df, [("orders", "2026-02-22", 2, 6, 2, 1, 3, 1)])
    assert read_published_lines(tmp_path / "new") == sorted(
        [RETAINED_LINE, SOFT_DELETED_LINE, DELETED_LINE]
    )
    assert len(list(tmp_path.glob("new/orders/2026-02-22/orders*.json"))) == 1
    assert read_table_lines(store, CORRUPT_LINES) == ["", TRUNCATED_LINE]


@parametrize_queries(["lake_compaction"], ["small", "tangled", "empty"])
def test_compaction_report(result):
    counts_sql = """
        SELECT folder, ingest_date, count(DISTINCT file_path), count(*), count(*) - count(record),
            count(record) - count(DISTINCT line) FILTER (record IS NOT NULL),
            count(DISTINCT line) FILTER (record IS NOT NULL)
        FROM committed_lines WHERE ingest_date < '2026-02-27' GROUP BY ALL"""
    assert_same_rows([row[:-1] for row in result.rows], result.sql(counts_sql))
    assert all(row.files_after <= row.files_before for row in result.rows)


def test_erasure_preserves_other_lines_and_does_not_cascade(
    store, lines, deletes, tmp_path
):
    lake_maintenance.erase_deleted(store, lines, deletes, f"{tmp_path}/new")
    assert read_published_lines(tmp_path / "new") == sorted(
        [RETAINED_LINE, RETAINED_LINE, TRUNCATED_LINE, "", PAYMENT_LINE]
    )
    assert_same_rows(
        store.read(ERASED_IDS), [("orders", "deleted"), ("orders", "marked")]
    )


def test_compaction_erasure_and_audit_can_be_chained(
    spark, store, lines, deletes, tmp_path
):
    def read_committed(name: str):
        return filter_committed(read_line_tree(spark, f"{tmp_path}/{name}"))

    timestamped_line = '{"order_id": "timed", "_ingestion_time": 1772323200000000}'
    (tmp_path / "old lake/orders/2026-02-22/timed.json").write_text(
        f"{timestamped_line}\n{timestamped_line}\n"
    )
    lake_maintenance.compact(
        store, read_committed("old lake"), FIRST_OPEN_DATE, f"{tmp_path}/compacted"
    )
    lake_maintenance.erase_deleted(
        store, read_committed("compacted"), deletes, f"{tmp_path}/cleaned"
    )
    assert read_published_lines(tmp_path / "cleaned") == [
        RETAINED_LINE,
        timestamped_line,
    ]

    source_df = create_bronze_df(
        spark,
        ORDERS,
        [make_bronze_row(ORDERS, "timed"), make_bronze_row(ORDERS, "lost")],
    )
    audit_df = audit_gaps(read_committed("cleaned"), {ORDERS: source_df}, START)
    assert_same_rows(audit_df, [("orders", START, 2, 1, 0, 0)])


def test_publish_replacement_is_complete_and_idempotent(
    spark, store, lines, deletes, tmp_path
):
    (tmp_path / "old lake/payments/2026-02-27/open.json").write_text(
        f"{PAYMENT_LINE}\n\n{TRUNCATED_LINE}\n"
    )
    for source_dir, target_dir in (("old lake", "new"), ("new", "newer")):
        lines = filter_committed(read_line_tree(spark, f"{tmp_path}/{source_dir}"))
        target_path = f"{tmp_path}/{target_dir}"
        report_df = lake_maintenance.publish_replacement(
            store, lines, deletes, FIRST_OPEN_DATE, target_path
        )
        assert read_published_lines(tmp_path / target_dir) == sorted(
            [RETAINED_LINE, PAYMENT_LINE, PAYMENT_LINE, "", TRUNCATED_LINE]
        )
        if source_dir == "old lake":
            assert read_table_lines(store, CORRUPT_LINES) == ["", TRUNCATED_LINE]
            assert_same_rows(
                report_df.drop("ingest_date"),
                [("orders", 6, 2, 1, 2, 1), ("payments", 4, 0, 0, 0, 4)],
            )


def test_publish_rolls_back_on_failure_and_rejects_existing_target(lines, tmp_path):
    with pytest.raises(ArithmeticError), publishing_tree(
        lines, f"{tmp_path}/new"
    ) as staged_df:
        assert staged_df.count() == 7 and not (tmp_path / "new").exists()
        raise ArithmeticError
    assert [path.name for path in tmp_path.iterdir()] == ["old lake"]
    with pytest.raises(FileExistsError), publishing_tree(lines, f"{tmp_path}/old lake"):
        pass


@parametrize_queries(["lake_replacement_publish"], ["small", "tangled", "empty"])
def test_replacement_drops_only_erased_corrupt_and_duplicate_lines(result):
    expected_sql = """
        WITH by_lake AS (
            SELECT folder, row_id, bool_or(is_deleted) AS gone
            FROM (
                FROM committed_lines
                QUALIFY 1 = rank() OVER (PARTITION BY folder, row_id ORDER BY ingestion_us DESC)
            )
            GROUP BY ALL
        ), by_log AS (SELECT entity AS folder, row_id, gone FROM change_events WHERE age = 1)
        SELECT folder, ingest_date, line
        FROM committed_lines
        LEFT JOIN by_log USING (folder, row_id) LEFT JOIN by_lake USING (folder, row_id)
        WHERE NOT coalesce(by_log.gone, by_lake.gone, false)
        QUALIFY ingest_date >= '2026-02-27'
            OR record IS NOT NULL AND 1 = row_number() OVER (PARTITION BY folder, ingest_date, line)
    """
    actual = [(row.folder, row.ingest_date, row.line) for row in result.rows]
    assert_same_rows(actual, result.sql(expected_sql))
    for folder, day, path, _ in result.rows:
        assert re.fullmatch(rf"{folder}/{day}/{folder}[^/]*\.json", path)


def test_current_tables_have_all_columns_and_are_partitioned_by_business_day(
    store, lines
):
    lake_maintenance.build_current_tables(store, lines)
    table = lake_maintenance.current_table(ORDERS)
    orders_df = store.read(table)
    assert orders_df.columns == [*ORDERS.columns, "business_day"]
    assert_same_rows(
        orders_df.select("order_id", "quantity"), [("kept", "2"), ("deleted", None)]
    )
    assert (Path(*store.paths(table)) / "business_day=2026-02-22").is_dir()


def test_gap_repair_restores_decodable_rows_and_is_idempotent(spark, tmp_path, lines):
    missing_row = make_bronze_row(ORDERS, "lost", date="2026-02-28T20:00")
    raw_tables = {
        ORDERS: create_bronze_df(
            spark,
            ORDERS,
            [missing_row, missing_row, make_bronze_row(ORDERS, "undated")],
        )
    }
    lake = Lake(spark, str(tmp_path / "lake"))
    since = datetime(2026, 2, 22)
    assert [
        repair_gaps(lake, lines, raw_tables, since, START).count() for _ in range(2)
    ] == [1, 0]
    assert_same_rows(
        audit_gaps(lake.numbered_lines(), raw_tables, since),
        [("orders", START, 2, 1, 0, 0)],
    )
