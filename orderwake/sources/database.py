"""PostgreSQL source for snapshots and initial loads. Requires the PostgreSQL JDBC driver."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderwake.schemas import ENTITIES, SOURCE_SCHEMA, Entity

# Number of 8 kB database pages read per task (256 MB).
PAGES_PER_TASK = 32_768


def build_page_predicates(
    num_pages: int, pages_per_task: int = PAGES_PER_TASK
) -> list[str]:
    """Build JDBC partition predicates over `ctid` page ranges. The last range is open-ended.

    The tables have no keys or indexes, so partitioning by a column would require a full table
    scan per task, and a frequent value would cause skew.
    """
    *start_pages, last_start = range(0, max(num_pages, 1), pages_per_task)
    bounded = [
        f"ctid >= '({page},0)' AND ctid < '({page + pages_per_task},0)'"
        for page in start_pages
    ]
    return [*bounded, f"ctid >= '({last_start},0)'"]


@dataclass(frozen=True)
class SourceDatabase:
    """JDBC reader for the bronze tables at `url`. `options` are connection properties (e.g. user)."""

    spark: SparkSession
    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def raw(self, entity: Entity) -> DataFrame:
        """Read a bronze table, including all row versions."""
        table = f"{SOURCE_SCHEMA}.{entity.table}"
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        size_query = f"SELECT pg_relation_size('{table}') / current_setting('block_size')::int AS pages"
        (num_pages,) = self.spark.read.jdbc(
            self.url, f"({size_query}) measured", properties=options
        ).first()
        predicates = build_page_predicates(num_pages)
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )
        return df.to(entity.schema)

    def raw_tables(
        self, entities: Sequence[Entity] = ENTITIES
    ) -> dict[Entity, DataFrame]:
        return {entity: self.raw(entity) for entity in entities}
