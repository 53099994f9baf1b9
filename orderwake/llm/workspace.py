"""Manage a job's intermediate tables on the cluster's shared storage."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from orderwake.session import new_run_folder
from orderwake.sources.files import Location

_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Truncates lineage by writing to Parquet, so executor loss recomputes at most one step.

    Tables are written to a new directory under `spark.checkpoint.dir` and deleted when the `with`
    block exits, except those stored with `keep=True` because the job's result depends on them.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_run_folder(spark, label)
        self._numbers = count()
        self._temporary: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._temporary)

    def store(self, df: DataFrame, keep: bool = False) -> DataFrame:
        """Write `df` to Parquet and read it back. With `keep`, the table is not deleted on exit."""
        path = f"{self._folder}/{next(self._numbers)}"
        with _enable_shuffle_cleanup(self._spark):
            df.write.options(**_COMPRESSION).parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        if not keep:
            self._temporary[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of temporary `tables`, which must not be read afterwards."""
        for table in tables:
            Location(self._spark, self._temporary.pop(table)).remove()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a write finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
