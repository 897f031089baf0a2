"""Read a folder of incoming files as a stream and write that stream to a table."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fundcast.sources.files import Location, TemporaryFolder
from fundcast.sources.versioned import VersionedTable
from fundcast.sources.workspace import new_scratch_path

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default, Spark ignores files more than a week older than the newest file.
_NO_AGE_LIMIT = "36500d"

# Minimum target rows per file when splitting a replayed batch into one file per core.
_MIN_TASK_ROWS = 10_000


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source for Parquet files in ``folder``, with its trigger settings.

    With a trigger ``interval`` such as ``"1 minute"``, a job runs until stopped. Without one, it
    processes the available files and returns. ``files_per_batch`` limits the micro-batch size.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": _NO_AGE_LIMIT,
        }
        reader = spark.readStream.schema(schema).options(**options)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def append_to(self, stream: DataFrame, output_path: str) -> None:
        """Append a stream to a Parquet folder. The sink's metadata log hides incomplete batches."""
        self._run(
            stream,
            stream.writeStream.format("parquet").option("path", output_path),
            output_path,
        )

    def append_each(
        self,
        stream: DataFrame,
        output_path: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Transform each micro-batch and append it to a Parquet folder as ``batch=<n>``.

        Batches are staged in a hidden folder and renamed, so each appears atomically, exactly once.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            folder = Location(batch_df.sparkSession, output_path)
            staging = folder / f"_writing-{uuid.uuid4().hex}"
            target = folder / f"batch={batch_id}"
            if not target.exists():
                transform(batch_df).write.parquet(staging.path)
                staging.rename(target)

        self._run(stream, stream.writeStream.foreachBatch(write_batch), output_path)

    def add_to(
        self,
        stream: DataFrame,
        table: VersionedTable,
        summarize: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> None:
        """Commit a summary of each micro-batch to ``table``, using the batch ID as the version."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.add(summarize(batch_df), batch_id):
                # Already committed before a restart, but it must still run to update stream state.
                batch_df.write.format("noop").mode("append").save()

        self._run(
            stream,
            stream.writeStream.outputMode("update").foreachBatch(commit_batch),
            table.path,
        )

    def _run(
        self, stream: DataFrame, writer: DataStreamWriter, output_path: str
    ) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{output_path}/_progress"
        ).trigger(**trigger)
        with _use_rocksdb_state_store(stream.sparkSession):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch, for ``FileStreamSource.add_to``.

    ``dropDuplicates`` would send all copies of a row to one task, causing skew if a stuck producer
    fills a batch with duplicates. An aggregation collapses them before the shuffle. A row is new
    if its earliest and latest batch timestamps are equal.
    """
    aggregated = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    return aggregated.filter("_is_new").drop("_is_new")


@contextmanager
def replay(rows: DataFrame, n_batches: int = 3) -> Iterator[FileStreamSource]:
    """Replay a table as a file stream to backfill a job in about ``n_batches`` micro-batches.

    The files are staged in the shared folder and deleted on context exit.
    """
    spark = rows.sparkSession
    rows_per_batch = math.ceil(rows.count() / n_batches)
    rows_per_task = max(
        rows_per_batch // spark.sparkContext.defaultParallelism, _MIN_TASK_ROWS
    )
    with TemporaryFolder(spark, new_scratch_path(spark, "replay")) as folder:
        source_folder = folder / "files"
        rows_per_file = min(rows_per_batch, rows_per_task)
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            source_folder.path
        )
        files_per_batch = math.ceil(source_folder.count("*.parquet") / n_batches)
        yield FileStreamSource(source_folder.path, files_per_batch)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB so state can exceed memory, unless a state store is configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
