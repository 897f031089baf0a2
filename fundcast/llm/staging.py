"""Materialize the intermediate results of long-running jobs as tables in shared storage."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fundcast.sources.files import TemporaryFolder
from fundcast.sources.workspace import new_scratch_path

# Evaluates a DataFrame once and returns a DataFrame backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are no longer needed once a step is written. Small Arrow batches reduce off-heap
# memory use in both the JVM and Python.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, in shared storage by default, and read it back."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with _temporary_conf_defaults(spark, _STEP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted when the ``with`` block exits."""
    table_ids = count()
    with TemporaryFolder(spark, new_scratch_path(spark, "steps")) as temp_dir:
        yield lambda rows: stored(rows, f"{temp_dir.path}/{next(table_ids)}")


def with_deterministic_order(rows: DataFrame, keep: Materializer) -> DataFrame:
    """Return ``rows`` with a row order that is stable across task retries.

    This matters when a row's partition depends on its position or on adjacent rows. File scans have
    a deterministic order but shuffles do not, so a plan containing a shuffle is materialized first.
    """
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return keep(rows) if "Exchange" in plan else rows


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings without overriding any that the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
