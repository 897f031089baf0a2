"""Versioned model storage. The latest committed version at a path is the active model.

A version is a fitted pipeline or a weights table. It is written alongside previous versions and
its commit marker is written last, so an interrupted write always leaves a loadable model. A path
with no versions is read directly as an externally written pipeline or table.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fundcast import schemas
from fundcast.sources import commits
from fundcast.sources.files import Location
from fundcast.sources.tables import validate_overwrite_path, read_table

_MODEL_ENTRIES = f"{{{commits.FOLDER_GLOB},metadata,stages}}"


def check_model_location(
    spark: SparkSession, path: str, inputs: Collection[str] = ()
) -> None:
    """Raise if ``path`` contains anything other than saved models or overlaps ``inputs``."""
    validate_overwrite_path(spark, path, _MODEL_ENTRIES, inputs)


@contextmanager
def next_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path for a new model version and commit it if the ``with`` block succeeds."""
    check_model_location(spark, path)
    with commits.new_commit(Location(spark, path), "model") as version_dir:
        yield version_dir.path


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save a pipeline as the active model version.

    This includes its stop words, vocabulary, IDF, labels, weights and params. Returns the version's
    path, which can be passed to ``PipelineModel.load``.
    """
    with next_version(spark, path) as version_path:
        model.write().session(spark).save(version_path)
    return version_path


def save_weights(weights_df: DataFrame, path: str) -> None:
    """Save a weights table as the active model version."""
    with next_version(weights_df.sparkSession, path) as version_path:
        weights_df.write.parquet(version_path)


def is_pipeline(spark: SparkSession, path: str) -> bool:
    """Return whether the active model is a pipeline rather than a weights table."""
    return (_get_active_model_location(spark, path) / "stages").exists()


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    return (
        PipelineModel.read()
        .session(spark)
        .load(_get_active_model_location(spark, path).path)
    )


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    return read_table(
        spark, _get_active_model_location(spark, path).path, schemas.MODEL_WEIGHTS
    )


def _get_active_model_location(spark: SparkSession, path: str) -> Location:
    root = Location(spark, path)
    latest_commit = commits.get_latest_commit(root)
    return latest_commit.folder if latest_commit else root
