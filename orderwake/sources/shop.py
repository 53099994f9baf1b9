"""Reader for the shop dataset, stored as one `<table>.parquet` file or folder per table."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orderwake.operators.frames import union_all, with_columns_once
from orderwake.operators.versions import get_current_rows, placed_orders, cast_columns
from orderwake.schemas import ENTITIES, ORDERS, Entity, get_topics
from orderwake.sources.change_log import FileLog
from orderwake.sources.files import stream_parquet
from orderwake.sources.lake import filter_committed

_LINE_SCHEMA = "file_path string, line_no bigint, line string"


@dataclass(frozen=True)
class ShopData:
    STAGING_ORDERS = "staging_orders_raw"

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with its stored schema, for jobs that validate their input."""
        return self.spark.read.parquet(self.path(table))

    def raw(self, entity: Entity) -> DataFrame:
        """Read a bronze table, including all row versions."""
        return self.spark.read.schema(entity.schema).parquet(self.path(entity.table))

    def raw_tables(
        self, entities: Sequence[Entity] = ENTITIES
    ) -> dict[Entity, DataFrame]:
        return {entity: self.raw(entity) for entity in entities}

    def current(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the ID and typed `columns` (default: all) of current, non-deleted rows."""
        return cast_columns(get_current_rows(self.raw(entity), entity, columns or None))

    def placed_orders(self, *columns: str) -> DataFrame:
        return placed_orders(self.raw(ORDERS), *columns)

    @property
    def log(self) -> FileLog:
        return FileLog(self.spark, self.path("change_log"))

    def changes(self, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
        """Read the live database's CDC records for `entities`."""
        return self.log.read(get_topics(entities))

    def lake_files(self) -> DataFrame:
        """Read all files of the existing lake, including uncommitted ones, as one row per line."""
        return self.spark.read.schema(_LINE_SCHEMA).parquet(self.path("lake_lines"))

    def lake_lines(self) -> DataFrame:
        """Read numbered lines from the existing lake's committed files."""
        return filter_committed(self.lake_files())

    def replay_lake(self, starts: int) -> Iterator[DataFrame]:
        """Yield `starts` streams of the lake's committed lines, each exposing more files.

        Files arrive out of order, so later runs can include files for older ingest dates.
        """
        read_stream = partial(
            stream_parquet, self.spark, self.path("lake_lines"), _LINE_SCHEMA
        )
        bucket = pmod(xxhash64("file_path"), lit(starts))
        for run in range(starts):
            lines = union_all(
                read_stream(delivered=n <= run).filter(bucket == n)
                for n in range(starts)
            )
            yield filter_committed(with_columns_once(lines, line=col("line")))
