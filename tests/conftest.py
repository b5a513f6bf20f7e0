"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from obsflow.operators import spread
from obsflow.session import local_options, start_session
from obsflow.storage.warehouse import Warehouse
from tests.support.dataset import Dataset, MakeDataset
from tests.support.odd_tables import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = local_options(cores=8, memory="6g") | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Keep parallelism low because the test datasets are small.
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    session = start_session("obsflow-tests", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the row thresholds so a few hundred rows exercise the large-input code paths."""
    monkeypatch.setattr(spread, "SMALL_ROWS", 2)
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 30)


@pytest.fixture(scope="session")
def tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> MakeDataset:
    """Return a factory that writes a new dataset from rows by table name. Other tables are empty."""
    return lambda **rows_by_table: Dataset.of_rows(
        spark, tmp_path_factory.mktemp("input"), rows_by_table
    )


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Dataset:
    """Return the sample dataset: two months of weather data for about seventy cities."""
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tables: MakeDataset) -> Dataset:
    return tables(**odd_tables())


@pytest.fixture(scope="session")
def empty(tables: MakeDataset) -> Dataset:
    return tables()


@pytest.fixture(
    params=[
        "odd",
        *(pytest.param(name, marks=pytest.mark.slow) for name in ("sample", "empty")),
    ]
)
def dataset(request: pytest.FixtureRequest) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def head_start(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Precompute the selected tests' queries concurrently, as serial runs leave most cores idle."""
    pool = ThreadPoolExecutor(max_workers=3)
    for test in reversed(request.session.items):
        params = test.callspec.params if hasattr(test, "callspec") else {}
        if "dataset" in params and "query" in params:
            request.getfixturevalue(params["dataset"]).start(params["query"], pool)
    yield
    pool.shutdown(cancel_futures=True)
