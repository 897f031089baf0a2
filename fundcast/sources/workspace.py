"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is stored there outlives any executor, so a lost one costs a re-read and never a different
random draw or sort boundary.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundcast.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. Falls back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/fundcast/{prefix}-{uuid.uuid4().hex}"
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared folder, even if configured after startup."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that the caller can reuse it without recomputation."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise a DataFrame as a temporary Parquet table that is deleted on context exit."""
    spark = rows.sparkSession
    with TemporaryFolder(spark, new_scratch_path(spark, "scratch")) as folder:
        table_path = (folder / "rows").path
        rows.write.parquet(table_path)
        yield spark.read.schema(rows.schema).parquet(table_path)
