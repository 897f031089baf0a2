import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fundcast.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.fundcast.parallelJobs": "6",
        "spark.ui.showConsoleProgress": "false",
        # Test tables are tiny, so large buffers and many input partitions would only add overhead.
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "256k",
        "spark.default.parallelism": "2",
    }
    session = build_session("fundcast tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory under TEST_DATA_DIR with a sample of a few thousand campaigns."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("odd"), **samples.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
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
def stop_at(monkeypatch) -> Callable[..., None]:
    """Return a helper that makes a function's next call raise, before or ``after`` it runs."""

    def inject_failure(target: object, name: str, after: bool = False) -> None:
        original = getattr(target, name)

        def fail_once(*args, **kwargs):
            monkeypatch.setattr(target, name, original)
            if after:
                original(*args, **kwargs)
            raise InterruptedError("stopped on purpose")

        monkeypatch.setattr(target, name, fail_once)

    return inject_failure
