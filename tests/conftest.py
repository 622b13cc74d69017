from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import SparkSession

from seqrec import runtime
from seqrec.session import build_session
from tests.odd_tables import FIXED_TABLES, write_edge_case_tables

# Thresholds low enough that a few hundred rows exercise the code paths for large and skewed data.
LARGE_DATA_CONF = {
    runtime.HEAVY_KEY_ROWS.key: "25",
    runtime.BROADCAST_BYTES.key: "0",
    runtime.TILE_ROWS.key: "120",
    runtime.LARGE_INPUT_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda item: item.get_closest_marker("run_ahead") is not None)


@pytest.fixture(scope="session", autouse=True)
def started_ahead(request: pytest.FixtureRequest):
    """Run the checks of all selected ``run_ahead`` tests in a thread pool, since one test leaves most cores idle."""
    checks = {}
    for item in request.session.items:
        if marker := item.get_closest_marker("run_ahead"):
            try:
                checks[item] = marker.kwargs["make"](
                    request.getfixturevalue, **item.callspec.params
                )
            except pytest.skip.Exception as exc:
                checks[item] = partial(pytest.skip, exc.msg)
    pool = ThreadPoolExecutor(4)
    yield {item: pool.submit(check) for item, check in checks.items()}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms6g",
        # Reduce Spark UI overhead: the suite runs thousands of tiny jobs that are never inspected in the UI.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "5",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session that plans as if every table were too large to broadcast and many keys were skewed."""
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with a catalog and a model, but no users or logs."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_dir, only=FIXED_TABLES, files=1)
    return str(data_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
