"""Helpers for Spark session configuration, shared storage and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"

# These settings do not affect results, so the library also works with an externally built session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("orderwake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming state store defaults to use where the session sets none.

    State can exceed the heap, so it is stored on disk in RocksDB with changelog checkpointing.
    The partition count is fixed on the first run, so the cluster default includes headroom.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(
            cores if _is_local(spark) else max(2 * cores, 200)
        ),
    }


def get_shared_folder(spark: SparkSession) -> str:
    """Return the durable folder shared by all executors (`spark.checkpoint.dir`)."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderwake-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique output path for one run, under the shared folder."""
    return f"{get_shared_folder(spark)}/orderwake/{label}_{uuid.uuid4().hex[:12]}"


def is_run_folder(path: str, label: str) -> bool:
    """Return whether `path` matches the `new_run_folder` naming pattern for `label`."""
    return bool(re.search(rf"/orderwake/{re.escape(label)}_[0-9a-f]{{12}}/?\Z", path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
