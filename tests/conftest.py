import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        # Retry a failed task once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a large, fractional UTC offset to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        # Keep small test tables spread over several partitions, as large tables would be.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionNum", "3")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def session_settings(spark) -> Callable:
    """Return a context manager that temporarily overrides the session's SQL settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]) -> Iterator[None]:
        original = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original.items():
                spark.conf.set(key, value)

    return override_settings


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the full-featured sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory containing the small edge-case tables from ``made_up``."""
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.TABLES)


@pytest.fixture
def folder_with(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that creates a directory like ``odd_dir`` with the given tables overridden."""
    return lambda **overrides: made_up.write_tables(
        tmp_path_factory.mktemp("data"), made_up.TABLES | overrides
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def side_by_side(request) -> Iterator[Callable]:
    """Run ``fn`` concurrently on the parameters of a module's selected tests, as one small job leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    cases = [item for item in request.session.items if item.module is request.module]
    yield lambda fn: {case: pool.submit(fn, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)
