from pathlib import Path

import pytest
from pyspark.sql.functions import col, md5, when

from orderwake.sources.files import VERBATIM_LINES
from orderwake.sources.store import (
    SMALL_PARTS,
    Store,
    Table,
    sum_by_key,
    replace_by_key,
    upsert,
)
from tests.builders import create_df
from tests.compare import assert_same_rows

PLAIN, OTHER = Table("plain"), Table("other")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, "key string, value bigint")


def append(store: Store, table: Table, df) -> None:
    with store.transaction() as transaction:
        transaction.append(table, df)


def test_commit_is_atomic_for_readers(spark, store, pairs):
    snapshot_df = store.replace(PLAIN, pairs(("a", 1)))
    with store.transaction() as transaction:
        transaction.replace_all({PLAIN: pairs(("a", 2)), OTHER: pairs(("b", 3))})
        pre_commit_store = Store(spark, store.root)
        assert not pre_commit_store.has(OTHER)
        assert_same_rows(pre_commit_store.read(PLAIN), [("a", 1)])

    post_commit_store = Store(spark, store.root)
    assert_same_rows(
        post_commit_store.read(PLAIN).union(post_commit_store.read(OTHER)),
        [("a", 2), ("b", 3)],
    )
    assert_same_rows(snapshot_df, [("a", 1)])


def test_failed_transaction_leaves_only_orphan_files(spark, store, pairs):
    store.replace(PLAIN, pairs(("a", 1)))
    with pytest.raises(InterruptedError), store.transaction() as transaction:
        transaction.append(PLAIN, pairs(("lost", 2)))
        transaction.notes["batch_id"] = 1
        raise InterruptedError

    append(store, PLAIN, pairs(("b", 3)))
    reopened_store = Store(spark, store.root)
    assert_same_rows(reopened_store.read(PLAIN), [("a", 1), ("b", 3)])
    assert (reopened_store.notes, len(reopened_store.unused_paths())) == ({}, 1)


def test_concurrent_writer_is_rejected(spark, store, pairs):
    concurrent_store = Store(spark, store.root)
    store.replace(PLAIN, pairs(("a", 1)))
    with pytest.raises(FileExistsError):
        concurrent_store.replace(PLAIN, pairs(("b", 2)))
    assert_same_rows(Store(spark, store.root).read(PLAIN), [("a", 1)])


@pytest.mark.parametrize(
    "merge, expected",
    [
        (upsert("key"), [("a", 1), ("b", 5), (None, 2)]),
        (replace_by_key("key"), [("a", 1), ("b", 5), (None, 2)]),
        (sum_by_key("key"), [("a", 10), ("b", 5), (None, 9)]),
    ],
)
def test_appends_merge_with_null_safe_keys(store, pairs, merge, expected):
    table = Table("merged", merge=merge)
    append(store, table, pairs(("a", 9), ("b", 5), (None, 7)))
    append(store, table, pairs(("a", 1), (None, 2)))
    assert_same_rows(store.read(table), expected)


def test_compaction_merges_small_parts_and_skips_large_part(spark, store, pairs):
    table = Table("merged", merge=upsert("key"))
    key_col = (
        when(col("id") == 0, "a").otherwise(md5(col("id").cast("string"))).alias("key")
    )
    store.replace(table, spark.range(5000).select(key_col, col("id").alias("value")))
    (large_part_path,) = store.paths(table)
    for value in range(SMALL_PARTS + 1, 0, -1):
        append(store, table, pairs(("a", value)))

    assert store.paths(table)[0] == large_part_path and len(store.paths(table)) == 3
    assert_same_rows(store.read(table).filter("key = 'a'"), [("a", 1)])
    assert store.read(table).count() == 5000


def test_cleanup_deletes_only_files_written_by_same_store_instance(spark, store, pairs):
    store.replace(PLAIN, pairs(("a", 1)))
    reopened_store = Store(spark, store.root, retention_seconds=0)
    reopened_store.replace(PLAIN, pairs(("a", 2)))
    (previous_run_path,), (current_run_path,) = store.paths(
        PLAIN
    ), reopened_store.paths(PLAIN)
    for value in (3, 4):
        reopened_store.replace(PLAIN, pairs(("a", value)))
    assert Path(previous_run_path).exists() and not Path(current_run_path).exists()


def test_lines_and_partition_values_round_trip(spark, store):
    table = Table("lines", partition_by=("day",), format=VERBATIM_LINES)
    rows = [
        (' {"a": "é\\"",\r"b": 1} ', "2026-03-01"),
        ("", "007"),
        ("\x01\t", "a/b=c"),
    ]
    assert_same_rows(
        store.replace(table, create_df(spark, rows, "line string, day string")), rows
    )


def test_read_unknown_table_raises_with_table_name(store):
    with pytest.raises(LookupError, match="plain"):
        store.read(PLAIN)
