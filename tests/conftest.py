"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from funnelboard.operators import skew
from funnelboard.session import build_session
from funnelboard.sinks import layered, revised
from tests.awkward import generate_edge_case_tables
from tests.builders import make_example_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": False,
        # Use a time zone with DST to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def low_size_limits() -> Iterator[None]:
    """Lower the size thresholds so that small test tables also exercise the hot-key and compaction paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SMALL_GROUP_ROWS", 20)
        patch.setattr(skew, "BROADCAST_ROWS", 1500)
        patch.setattr(revised, "BATCHES_PER_COMPACTION", 3)
        patch.setattr(layered, "BUCKET_ROWS", 8000)
        patch.setattr(layered, "MAX_LAYERS", 3)
        yield


@pytest.fixture(scope="module")
def start_cases(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable]:
    """Yield a function that submits a check per selected parameter value; each test waits on its own future.

    Single-threaded query planning dominates on small tables, so running cases concurrently is much faster.
    """
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)

    def submit_cases(param_name: str, check: Callable) -> dict[object, Future]:
        tests = (
            item for item in request.session.items if item.module is request.module
        )
        values = (
            item.callspec.params[param_name]
            for item in tests
            if param_name in item.fixturenames
        )
        return {value: pool.submit(check, value) for value in values}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset with about 7,000 orders."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Sample dataset with about 70,000 orders, enough to evaluate estimates and models."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generated edge-case dataset with many ties, nulls, duplicates, hot keys and boundary timestamps."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def sparse_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case dataset with only 12 orders, so most territories and days have little or no data."""
    return write_tables(
        tmp_path_factory.mktemp("sparse"),
        **generate_edge_case_tables(seed=102, orders=12),
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset of seven orders with a hand-computed expected report."""
    return write_tables(tmp_path_factory.mktemp("example"), **make_example_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
