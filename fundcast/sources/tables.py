"""Read Parquet tables with schema enforcement and overwrite them safely."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundcast import schemas
from fundcast.sources.files import Location

# Export headers abbreviate one column, and tables ingested from them may keep that name.
HEADER_NAMES = {"description": "desc"}

# Optional receipt file that a job writes to a table's folder once the table is complete.
RECEIPT_NAME = "_RECEIPT.json"

# Entries that a batch write leaves in a table's folder: data files, markers, checksums and, if
# interrupted, the committer's staging folder. Streaming checkpoints are not included.
_TABLE_ENTRIES_GLOB = (
    f"{{part-*.parquet,_SUCCESS,{RECEIPT_NAME},.*.crc,_temporary,__magic*}}"
)


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str, extra_columns: bool = False
) -> DataFrame:
    """Select and cast the schema's columns in order, appending the rest if ``extra_columns``.

    Raises ``SchemaError`` if a required column is missing.
    """
    df = df.withColumnsRenamed(
        {alias: name for name, alias in HEADER_NAMES.items() if name not in df.columns}
    )
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    extras = get_extra_columns(df, schema) if extra_columns else []
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema), *extras
    )


def get_extra_columns(df: DataFrame, schema: StructType) -> list[str]:
    """Return column names not in ``schema``, backtick-quoted to escape special characters."""
    return [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name not in schema.names
    ]


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with a schema. Fails if the table is partially written."""
    folder = Location(spark, path)
    if (folder / "_temporary").exists() and not (folder / "_SUCCESS").exists():
        raise RuntimeError(f"{path} is half-written; run the job that writes it again")
    return conform_to_schema(spark.read.parquet(path), schema, path)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet folders that were written with ``schema``."""
    if not folders:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


def validate_overwrite_path(
    spark: SparkSession,
    path: str,
    output_glob: str = _TABLE_ENTRIES_GLOB,
    inputs: Iterable[str] = (),
) -> None:
    """Raise if ``path`` overlaps ``inputs`` or contains anything other than previous output.

    This prevents data loss from a mistyped output path. ``output_glob`` matches the names of the
    entries that a previous run may have written.
    """
    target = Location(spark, path)
    for source in (Location(spark, input_path) for input_path in inputs):
        if target.contains(source) or source.contains(target):
            raise ValueError(f"the output {path} overlaps {source.path}")
    if target.exists() and target.count(output_glob) < target.count("*"):
        raise FileExistsError(f"{path} holds files that are not an earlier output")


def overwrite_table(df: DataFrame, path: str, inputs: Iterable[str] = ()) -> None:
    """Write ``df`` as Parquet, replacing previous output. Fails if ``path`` overlaps ``inputs``."""
    validate_overwrite_path(df.sparkSession, path, inputs=inputs)
    df.write.mode("overwrite").parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, such as a fitted vocabulary, using one Arrow batch."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(struct)), struct
    )


def read_stop_words(spark: SparkSession, path: str | None = None) -> list[str]:
    """Read stop words from a table, or return Spark's English defaults if ``path`` is None."""
    if path is None:
        return StopWordsRemover.loadDefaultStopWords("english")
    words = read_table(spark, path, schemas.STOP_WORDS).dropna()
    return sorted(words.toArrow()["word"].to_pylist())
