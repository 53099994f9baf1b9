"""Atomic multi-table commits on top of plain Spark file tables.

Spark's built-in file tables have neither MERGE nor an atomic overwrite. Instead, a job writes rows
to a new directory (a *part*) and then publishes a small commit file listing the live parts:

    <root>/<table>/part=<commit number>-<token>/...
    <root>/_commits/<commit number>.json

Readers see all of a commit or none of it, a failed attempt leaves only unreferenced files, and the
cost of a change is proportional to the rows written. Reading, writing and merging are ordinary
DataFrame operations. A store supports one writer at a time.
"""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderwake.operators.versions import get_latest_per_key
from orderwake.session import new_run_folder, run_concurrently
from orderwake.sources.files import PARQUET, FileFormat, Location, read_lines

logger = logging.getLogger(__name__)

Merge = Callable[[DataFrame], DataFrame]

# The column that merge functions use to order rows by commit.
PART = "part"

# Number of small parts that triggers compaction, since streams append every few seconds.
SMALL_PARTS = 8

# How long replaced parts are retained for readers that started before the replacement.
RETENTION_SECONDS = 6 * 3600


@dataclass(frozen=True)
class Table:
    """A table's name and storage layout.

    `merge` reconciles rows from multiple appends on read; without it the table is append-only.
    A text table has one text column, followed by its partition columns. A `clustered` table is
    rebalanced by its partition columns before writing, producing evenly sized files; a table with
    only a few partitions is better off without that shuffle.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    merge: Merge | None = None
    format: FileFormat = PARQUET
    clustered: bool = True


def upsert(*keys: str) -> Merge:
    """Return a merge function that keeps the latest row for each key."""
    return lambda rows: get_latest_per_key(rows, keys, [PART])


def replace_by_key(key: str) -> Merge:
    """Return a merge function that keeps, for each key, all rows from its latest append."""

    def merge(rows: DataFrame) -> DataFrame:
        latest_parts = rows.groupBy(key).agg(F.max(PART)).toDF("_key", "_part")
        join_condition = col(key).eqNullSafe(col("_key")) & (col(PART) == col("_part"))
        return rows.join(latest_parts, join_condition, "left_semi")

    return merge


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Merge parts by deduplicating identical rows."""
    return rows.drop(PART).distinct()


def sum_by_key(*keys: str) -> Merge:
    """Return a merge function that sums all non-key columns per key."""

    def merge(rows: DataFrame) -> DataFrame:
        measures = [
            (name, dtype) for name, dtype in rows.dtypes if name not in (*keys, PART)
        ]
        sums = [F.sum(name).cast(dtype).alias(name) for name, dtype in measures]
        return rows.groupBy(*keys).agg(*sums)

    return merge


class Store:
    """The tables under `root`, as of the latest commit when the store was opened or written."""

    def __init__(
        self, spark: SparkSession, root: str, retention_seconds: int = RETENTION_SECONDS
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._retention_seconds = retention_seconds
        self._own_paths: dict[str, float | None] = {}
        commits_dir = Location(spark, f"{self.root}/_commits")
        commit_files = commits_dir.names()
        self._commit = (
            json.loads((commits_dir / commit_files[-1]).read_text())
            if commit_files
            else {"number": 0, "tables": {}, "notes": {}}
        )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Store":
        """Create an empty store in the cluster's shared directory."""
        return cls(spark, new_run_folder(spark, label))

    @property
    def notes(self) -> dict:
        """Small metadata values that a job commits with its tables, such as its last batch ID."""
        return self._commit["notes"]

    def has(self, table: Table) -> bool:
        return table.name in self._commit["tables"]

    def paths(self, table: Table) -> list[str]:
        """Return the directories that contain the table's live files."""
        return [self._path(table.name, part) for part in self._entry(table)["parts"]]

    def size(self, table: Table) -> int:
        """Return the size in bytes of the table's live files, or 0 if the table does not exist."""
        return _get_table_bytes(self._commit["tables"], table)

    def read(self, table: Table) -> DataFrame:
        return self._merged(table, **self._entry(table))

    def unmerged(self, table: Table) -> DataFrame:
        """Return all appended rows, so that a job can filter by key before an expensive merge."""
        return self._scan(table, **self._entry(table)).drop(PART)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` in a separate commit, and read them back."""
        with self.transaction() as transaction:
            return transaction.replace(table, rows)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage changes and commit them atomically. Store reads do not see uncommitted changes."""
        pending_commit = {
            **deepcopy(self._commit),
            "number": self._commit["number"] + 1,
        }
        yield Transaction(self, pending_commit)
        path = self._commit_path(pending_commit)
        Location(self.spark, path).publish_text(json.dumps(pending_commit))
        logger.info("Published commit %d of %s", pending_commit["number"], self.root)
        self._commit = pending_commit
        self._own_paths[path] = None
        self._remove_expired()

    def unused_paths(self) -> list[str]:
        """List parts unreferenced by the latest commit. Those of earlier runs are never deleted."""
        existing_paths = {
            f"{self.root}/{table}/{name}"
            for table in self._commit["tables"]
            for name in Location(self.spark, f"{self.root}/{table}").names()
        }
        return sorted(existing_paths - self._live_paths())

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise LookupError(
                f"No table {table.name} has been committed under {self.root}"
            )
        return self._commit["tables"][table.name]

    def _path(self, table_name: str, part: dict) -> str:
        return f"{self.root}/{table_name}/{PART}={part['name']}"

    def _commit_path(self, commit: dict) -> str:
        return f"{self.root}/_commits/{commit['number']:010d}.json"

    def _live_paths(self) -> set[str]:
        tables = self._commit["tables"].items()
        parts = {
            self._path(name, part) for name, entry in tables for part in entry["parts"]
        }
        return parts | {self._commit_path(self._commit)}

    def _remove_expired(self) -> None:
        """Delete unreferenced paths written by this instance once their retention has expired."""
        now = time.monotonic()
        for path in self._own_paths.keys() - self._live_paths():
            unused_since = self._own_paths[path] = self._own_paths[path] or now
            if now - unused_since > self._retention_seconds:
                Location(self.spark, path).remove()
                del self._own_paths[path]

    def _scan(self, table: Table, schema: dict, parts: list[dict]) -> DataFrame:
        read_schema = StructType.fromJson(schema).add(PART, "string")
        reader = self.spark.read.option("basePath", f"{self.root}/{table.name}")
        paths = [self._path(table.name, part) for part in parts]
        if table.format != PARQUET:
            return read_lines(reader, paths, read_schema.fieldNames())
        return (
            reader.schema(read_schema).parquet(*paths).select(*read_schema.fieldNames())
        )

    def _merged(self, table: Table, schema: dict, parts: list[dict]) -> DataFrame:
        rows = self._scan(table, schema, parts)
        columns = rows.columns[:-1]
        return (table.merge(rows) if table.merge and len(parts) > 1 else rows).select(
            *columns
        )

    def _write(
        self, table: Table, rows: DataFrame, commit_number: int, rebalance: bool
    ) -> dict:
        part = {"name": _new_part_name(commit_number)}
        path = self._path(table.name, part)
        if rebalance:
            rows = rows.hint("rebalance", *table.partition_by)
        writer = rows.write.format(table.format.source).options(**table.format.options)
        writer.mode("errorifexists").partitionBy(*table.partition_by).save(path)
        self._own_paths[path] = None
        return part | {"bytes": Location(self.spark, path).size()}


class Transaction:
    """Changes staged for one commit, at most one per table. Tables may be written concurrently."""

    def __init__(self, store: Store, pending_commit: dict):
        self.notes = pending_commit["notes"]
        self._store = store
        self._number = pending_commit["number"]
        self._tables = pending_commit["tables"]

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, and read them back."""
        self._tables.pop(table.name, None)
        return self.append(table, rows)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows`, which must not need merging with each other, and read them back.

        The table schema evolves to include new columns; missing columns are read as null.
        """
        store = self._store
        empty_entry = {"schema": rows.schema.jsonValue(), "parts": []}
        entry = self._tables.setdefault(table.name, empty_entry)
        schema, parts = entry["schema"], entry["parts"]
        existing_columns = {field["name"] for field in schema["fields"]}
        schema["fields"] += [
            field.jsonValue()
            for field in rows.schema
            if field.name not in existing_columns
        ]
        rebalance = table.clustered and bool(table.partition_by)
        new_part = store._write(table, rows, self._number, rebalance)
        parts.append(new_part)

        if len(small_parts := _select_small_parts(parts)) >= SMALL_PARTS:
            merged = store._merged(table, schema, small_parts)
            parts[-len(small_parts) :] = [
                store._write(table, merged, self._number, rebalance=True)
            ]
        return store._merged(table, schema, [new_part])

    def replace_all(self, rows_by_table: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        writes = [
            partial(self.replace, table, rows) for table, rows in rows_by_table.items()
        ]
        return run_concurrently(self._store.spark, writes)

    def append_all(self, rows_by_table: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Append to several tables concurrently."""
        writes = [
            partial(self.append, table, rows) for table, rows in rows_by_table.items()
        ]
        return run_concurrently(self._store.spark, writes)

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this transaction's uncommitted changes."""
        return self._store._merged(table, **self._tables[table.name])

    def size(self, table: Table) -> int:
        """Return the table's size in bytes, including this transaction's uncommitted changes."""
        return _get_table_bytes(self._tables, table)

    def new_path(self, name: str) -> str:
        """Allocate a path for a non-table artifact, such as a model; record it in `notes[name]`."""
        self.notes[name] = f"{self._store.root}/{name}/{_new_part_name(self._number)}"
        return self.notes[name]


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to the table `name` in a new store, and read them back."""
    return Store.fresh(rows.sparkSession, name).replace(Table(name), rows)


def _new_part_name(commit_number: int) -> str:
    """Generate a part name that sorts by commit number and is unique across retries."""
    return f"{commit_number:010d}-{uuid.uuid4().hex[:8]}"


def _get_table_bytes(tables: dict, table: Table) -> int:
    return sum(part["bytes"] for part in tables.get(table.name, {}).get("parts", []))


def _select_small_parts(parts: list[dict]) -> list[dict]:
    """Select parts for compaction.

    Skip each leading part that is larger than all later parts combined, such as a big initial load.
    """
    while parts and parts[0]["bytes"] > sum(part["bytes"] for part in parts[1:]):
        parts = parts[1:]
    return parts
