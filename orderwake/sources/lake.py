"""Data lake storage: CDC records as JSON lines, partitioned by table and ingest date.

    <root>/normal/folder=orders/ingest_date=2026-03-01/*.json     streaming ingest output
    <root>/backfill/<day>/...                                     latest backfill for that day
    <root>/replay/...                                             recovered dead letters
    <root>/repair/...                                             missing rows re-read from source

Each writer has a separate path with the same `folder=/ingest_date=` layout, so a backfill can
overwrite its output while the streaming job runs, without either affecting the other's data.

Maintenance jobs take *numbered lines*: `file_path`, `line_no`, `line` and the `LAYOUT` columns.
They publish a *tree*: a lake with the non-Hive layout `<folder>/<ingest date>/<folder>-*.json`.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    split,
    struct,
    substring_index,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from orderwake.functions import json
from orderwake.functions.rows import extract_row_id
from orderwake.operators.envelopes import is_kept, build_lake_line
from orderwake.operators.frames import union_all, with_columns_once
from orderwake.schemas import ENTITIES, LOG_SCHEMA
from orderwake.session import run_concurrently
from orderwake.sources.files import (
    BATCH_BYTES,
    JSON_LINES,
    VERBATIM_LINES,
    Location,
    read_lines,
)
from orderwake.sources.store import Store, Table

LAYOUT = ("folder", "ingest_date")
LINES = Table("lines", partition_by=LAYOUT, format=JSON_LINES)

# The streaming job writes rejected records here, in the same commit as the accepted records.
DEAD_LETTER_FOLDER = "_dead_letters"
DEAD_LETTER_SCHEMA = StructType(list(LOG_SCHEMA)).add("outcome", "string")

# Spark's placeholder for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_lines(decoded_df: DataFrame, ingest_date: date | Column) -> DataFrame:
    """Serialize decoded records for the lake, routing rejected ones to the dead-letter folder."""
    dead_letter = to_json(struct(*DEAD_LETTER_SCHEMA.fieldNames()), _TIMESTAMP_OPTIONS)
    return decoded_df.select(
        when(is_kept(), build_lake_line(ingest_date))
        .otherwise(dead_letter)
        .alias("line"),
        when(is_kept(), col("folder")).otherwise(DEAD_LETTER_FOLDER).alias("folder"),
        lit(ingest_date).cast("string").alias("ingest_date"),
    )


@dataclass(frozen=True)
class Lake:
    """The data lake under `root`. Reads return only committed data."""

    spark: SparkSession
    root: str

    @property
    def stream_path(self) -> str:
        return f"{self.root}/normal"

    def backfill_store(self, day: date | str) -> Store:
        return Store(self.spark, f"{self.root}/backfill/{day}")

    def replay_store(self) -> Store:
        return Store(self.spark, f"{self.root}/replay")

    def repair_store(self) -> Store:
        return Store(self.spark, f"{self.root}/repair")

    def read(self) -> DataFrame:
        """Read every `line` with its `folder`, `ingest_date` and `origin`."""
        dfs = [
            lines.withColumn("origin", lit(origin)) for origin, lines in self._areas()
        ]
        return union_all(dfs or [self._nothing("line", *LAYOUT, "origin")])

    def read_with(self, compacted_root: str, cutoff_date: date) -> DataFrame:
        """Like `read`, but read ingest dates before `cutoff_date` from `compacted_root`."""
        is_open = col("ingest_date") >= cutoff_date.isoformat()
        compacted_df = filter_committed(
            read_line_tree(self.spark, compacted_root)
        ).filter(~is_open)
        origin = lit("compacted").alias("origin")
        return (
            self.read()
            .filter(is_open)
            .unionByName(compacted_df.select("line", *LAYOUT, origin))
        )

    def numbered_lines(self) -> DataFrame:
        """Read every line with its file path and line number, for the maintenance jobs."""
        dfs = [with_line_numbers(lines) for _, lines in self._areas()]
        if not dfs:
            raise LookupError(
                f"Nothing has been committed to the lake under {self.root}"
            )
        return union_all(dfs)

    def dead_letters(self) -> DataFrame:
        """Read the original log records rejected by the streaming job, with their `outcome`."""
        lines = (
            self._streamed() if self._has_streamed() else self._nothing("line", *LAYOUT)
        )
        dead_letters_df = lines.filter(col("folder") == DEAD_LETTER_FOLDER)
        parsed_record = from_json("line", DEAD_LETTER_SCHEMA, _TIMESTAMP_OPTIONS)
        return with_columns_once(dead_letters_df, letter=parsed_record).select(
            "letter.*"
        )

    def _areas(self) -> list[tuple[str, DataFrame]]:
        days = Location(self.spark, f"{self.root}/backfill").names()
        stores = [("backfill", self.backfill_store(day)) for day in days]
        stores += [("replay", self.replay_store()), ("repair", self.repair_store())]
        sources = [
            (origin, store.read(LINES)) for origin, store in stores if store.has(LINES)
        ]
        if self._has_streamed():
            sources.append(
                ("normal", self._streamed().filter(col("folder") != DEAD_LETTER_FOLDER))
            )
        return sources

    def _has_streamed(self) -> bool:
        return Location(self.spark, f"{self.stream_path}/_spark_metadata").exists()

    def _streamed(self) -> DataFrame:
        """Read the streaming output. Spark reads only files committed to the sink's metadata log."""
        return read_lines(self.spark.read, [self.stream_path], ["line", *LAYOUT])

    def _nothing(self, *columns: str) -> DataFrame:
        return self.spark.range(0).select([lit("").alias(name) for name in columns])


def with_line_fields(lines: DataFrame, *field_names: str) -> DataFrame:
    """Parse ingested lines to add `row_id`, `business_date` and the requested `fields`."""
    field_types = dict.fromkeys(
        [*(entity.id_column for entity in ENTITIES), "date", *field_names], "string"
    )
    parsed_df = with_columns_once(
        lines, fields=from_json("line", json.to_struct_type(field_types))
    )
    fields = col("fields")
    return parsed_df.withColumns(
        {
            "row_id": extract_row_id(fields, col("folder")),
            "business_date": fields["date"],
        }
    )


def count_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count lines and distinct IDs grouped by `keys`, which may include `business_date`."""
    counts = (count("*").alias("lines"), count_distinct("row_id").alias("ids"))
    return with_line_fields(lines).groupBy(*keys).agg(*counts)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `file_path` and `line_no` to rows read directly from text files."""
    indexed_df = lines.select(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start", "place")
    line_no = row_number().over(file_window).cast("bigint").alias("line_no")
    return indexed_df.select("file_path", line_no, *lines.columns)


def read_line_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a tree's `<folder>/<ingest date>/...` files as `file_path`, `line_no` and `line`.

    Paths are relative to `root`. Pass the result to `filter_committed` to get numbered lines.
    """
    text_df = spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
    lines = with_line_numbers(text_df.withColumnRenamed("value", "line"))
    return lines.withColumn(
        "file_path", _relative_path(Location(spark, root), col("file_path"))
    )


def stream_line_tree(
    spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream numbered lines from a tree's committed files, including late-arriving files.

    Each file is read once, as a single row, so it must fit in a task's memory.
    """
    files_df = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    ).text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    path = _relative_path(Location(spark, root), col("_metadata.file_path")).alias(
        "file_path"
    )
    lines = posexplode(split(regexp_replace("value", r"\n\z", ""), "\n"))
    exploded_df = with_columns_once(
        files_df.select(path, "value"), file_path=col("file_path")
    ).select("file_path", lines.alias("line_no", "line"))
    return filter_committed(
        exploded_df.withColumn("line_no", col("line_no").cast("bigint") + 1)
    )


def _relative_path(root: Location, uri: Column) -> Column:
    path = regexp_replace(uri, rf"\A[^:/]+:(//[^/]*)?/([^/]+/){{{root.depth()}}}", "")
    return url_decode(replace(path, lit("+"), lit("%2B")))


@contextmanager
def publishing_tree(lines: DataFrame, root: str) -> Iterator[DataFrame]:
    """Write each `line` byte for byte to a new tree and publish it atomically at `root`.

    Yields the numbered lines read back from a hidden staging folder; raising in the `with` block
    aborts the publish. AQE sizes the files: one for a small partition, several for a large one.
    """
    spark = lines.sparkSession
    target = Location(spark, root)
    if target.exists():
        raise FileExistsError(root)
    parent = target.absolute().rpartition("/")[0]
    temp_dir, staging_dir = (
        Location(spark, f"{parent}/.{uuid.uuid4().hex}") for _ in range(2)
    )
    tree = staging_dir / "tree"
    try:
        writer = (
            lines.select("line", *LAYOUT)
            .hint("rebalance", *LAYOUT)
            .write.partitionBy(*LAYOUT)
        )
        writer.options(**VERBATIM_LINES.options).save(
            temp_dir.path, VERBATIM_LINES.source
        )
        tree.make_folder()
        move_actions = [
            partial(
                _move_files,
                temp_dir / folder / day,
                tree,
                _parse_partition_value(folder),
                _parse_partition_value(day),
            )
            for folder in temp_dir.names()
            if "=" in folder
            for day in (temp_dir / folder).names()
        ]
        run_concurrently(spark, move_actions)
        yield filter_committed(read_line_tree(spark, tree.path))
        tree.move_to(target)
    finally:
        temp_dir.remove()
        staging_dir.remove()


def _parse_partition_value(partition_folder: str) -> str:
    return unquote(partition_folder.partition("=")[2])


def _move_files(partition: Location, tree: Location, folder: str, day: str) -> None:
    target_dir = tree / folder / day
    target_dir.make_folder()
    for name in partition.names():
        (partition / name).move_to(
            target_dir / f"{folder}-{name.removesuffix('.txt')}.json"
        )


def is_committed() -> Column:
    """Return a predicate matching lines in committed files. In-progress files have hidden names."""
    path = col("file_path")
    return path.endswith(".json") & ~substring_index(path, "/", -1).startswith(".")


def with_partition_columns(lines: DataFrame) -> DataFrame:
    """Add `folder` and `ingest_date` from the first two segments of `file_path`."""
    segments = split("file_path", "/", len(LAYOUT) + 1)
    parsed_df = lines.withColumns(
        {name: get(segments, i) for i, name in enumerate(LAYOUT)}
    )
    return parsed_df.replace(_NULL_PARTITION, "", list(LAYOUT))


def filter_committed(lines: DataFrame) -> DataFrame:
    """Keep the lines from a tree's committed files and add their partition columns."""
    return with_partition_columns(lines.filter(is_committed()))
