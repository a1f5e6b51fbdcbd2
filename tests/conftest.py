"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linefill.session import build_session
from tests.building import InputFolderBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of generated input tables, which cover every kind of data quality issue."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def folder(tmp_path: Path) -> InputFolderBuilder:
    return InputFolderBuilder(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Yield a function that submits an action to a thread pool for each selected ``job`` parameter in the module.

    Running small jobs concurrently overlaps their wait times.
    """
    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"] for item in items if "job" in item.callspec.params
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield lambda action: {job: pool.submit(action, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)
