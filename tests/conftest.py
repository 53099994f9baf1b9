import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderwake.plans.catalog import QUERIES
from orderwake.session import build_session
from orderwake.sources.store import Store
from tests.builders import EdgeCaseDataset, write_dataset
from tests.compare import QueryResult


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with a half-hour UTC offset and DST to catch time zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


class DatasetRegistry(dict):
    """Maps dataset names to directories. Only the realistic datasets require TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        scale_factor = {"tiny": "sf0.001", "small": "sf0.01", "large": "sf0.1"}[name]
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"Set TEST_DATA_DIR to the folder that holds {scale_factor}",
                pytrace=False,
            )
        return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def shops(tmp_path_factory: pytest.TempPathFactory) -> DatasetRegistry:
    """Return the dataset directories: realistic data at three scales, edge cases, and empty."""
    return DatasetRegistry(
        tangled=write_dataset(
            tmp_path_factory.mktemp("tangled"), EdgeCaseDataset(seed=1).tables()
        ),
        empty=write_dataset(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="module")
def running_queries(request, spark, shops) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the module's selected `parametrize_queries` cases in parallel, as each uses few cores."""

    def run_query(name: str, shop: str) -> QueryResult:
        df = QUERIES[name](spark, shops[shop])
        return QueryResult(name, shops[shop], df.columns, df.collect())

    cases = [
        (item.callspec.params["name"], item.callspec.params["shop"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, name: str, shop: str) -> QueryResult:
    return running_queries[name, shop].result()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings until the end of the test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        spark.conf.set(key, value)
