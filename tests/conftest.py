"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from repostnet.session import build_session
from tests.awkward import write_edge_case_warehouse, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # The tests run thousands of tiny jobs, so startup time matters more than throughput.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Simulate large-cluster plans by disabling auto broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.minPartitionNum": "8",
        }
    )


@pytest.fixture(scope="session")
def crawl():
    """Return the path to a warehouse with realistic data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path to a small warehouse in which most rows are edge cases."""
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a warehouse with empty tables."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["crawl", "awkward", "empty"])
def warehouse(request):
    """Parametrize a test over the three warehouses."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def on_every_warehouse(spark, crawl, awkward, empty):
    """Provide a function that precomputes queries on every warehouse and returns a result lookup.

    Six queries run concurrently because small queries spend most of their time waiting.
    """

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    def precompute_results(*queries):
        with ThreadPoolExecutor(6) as executor:
            cases = product(queries, (crawl, awkward, empty))
            futures = {case: executor.submit(run_query, *case) for case in cases}
        return lambda query, data_dir: futures[query, data_dir].result()

    return precompute_results
