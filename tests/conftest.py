"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoal.storage.scratch import CHECKPOINT_DIR_CONF
from tests import brute_force
from tests.awkward_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, so fast JIT compilation matters more than peak throughput.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shoal tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a non-UTC zone to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_CONF, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def set_conf(spark):
    """Override session config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(set_conf):
    """Disable automatic broadcast joins so Spark plans joins as it would for large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), keep_rows=False)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def best_error(small_dir) -> float:
    """Return the lowest SSE across ten K-Means++ runs with 11 clusters on the small dataset."""
    return brute_force.best_kmeans_error(
        brute_force.read_points(small_dir).to_numpy(), 11
    )


@pytest.fixture(scope="module")
def start_plan(spark):
    """Provide a function that runs a plan on a data directory in the background, caching the future per module."""
    with ThreadPoolExecutor(4) as pool:
        yield cache(lambda plan, input_dir: pool.submit(plan, spark, input_dir))
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def plan_result(request, start_plan, plan):
    """Provide a function that returns the result of the test's ``plan`` for a data directory.

    It also starts the plans of the test's other parametrized cases, since a single plan leaves most cores idle.
    """

    def get_result(input_dir: str):
        for item in request.session.items:
            if item.function is request.function:
                start_plan(item.callspec.params["plan"], input_dir)
        return start_plan(plan, input_dir).result()

    return get_result
