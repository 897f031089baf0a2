"""SparkSession setup and concurrent job helpers. Library functions work with any session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum number of concurrent jobs. Each model fit caches its own training vectors, so this also
# limits the memory and disk usage of a grid search.
PARALLEL_JOBS_SETTING = "spark.fundcast.parallelJobs"
_DEFAULT_PARALLEL_JOBS = "2"

# Adaptive query execution handles skewed joins. The other two settings only reduce overhead by
# disabling the Spark UI and Python call site capture for column expressions.
_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "fundcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def create_observation_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same config for a job that uses an ``Observation``.

    Spark 4.1 cannot serialise a session that has used an ``Observation``. Fitted Spark ML models
    reference their session, so using the caller's session would break task serialisation for its
    models.
    """
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-wide configs cannot be modified, and already apply to the new session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, overlapping Spark jobs to reduce idle time."""
    n_threads = int(spark.conf.get(PARALLEL_JOBS_SETTING, _DEFAULT_PARALLEL_JOBS))
    with ThreadPoolExecutor(n_threads) as pool:
        # Each call gets its own copy of the job group and other thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)
