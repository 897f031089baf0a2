"""Load the tables in ``schemas.TABLES``, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from fundcast import schemas
from fundcast.sources.tables import read_stop_words, read_table


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder with its declared schema."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return read_stop_words(spark, table_path(data_dir, "stop_words"))


def load_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Load the prepared campaigns and stop words used by text processing and modelling jobs."""
    return load(spark, data_dir, "campaigns_prepared"), load_stop_words(spark, data_dir)
