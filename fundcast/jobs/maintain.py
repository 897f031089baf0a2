"""Incremental maintenance of the prepared table: load new files and merge updates."""

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fundcast import schemas
from fundcast.operators import preparation
from fundcast.operators.updates import latest_updates
from fundcast.sources import commits
from fundcast.sources.exports import list_files, literal_path, read_export
from fundcast.sources.files import Location
from fundcast.sources.tables import read_folders, read_table, create_small_dataframe
from fundcast.sources.workspace import scratch_table

log = logging.getLogger(__name__)

FILES_PER_COMMIT = 10_000

# Once a bucket has this many folders, a load compacts it instead of appending another.
MAX_BUCKET_FOLDERS = 8

# Rows loaded from files have a source_file; rows from updates have the update id and timestamp.
_SOURCE_FILE = StructField("source_file", schemas.STRING)
_STORED = StructType([*schemas.PREPARED, _SOURCE_FILE, *schemas.UPDATE_METADATA])
_LOADED_FILES = schemas.build_schema(
    source_file=schemas.STRING, n_records=schemas.BIGINT
)
_CONTENTS_NAME = "contents.json"


@dataclass
class _StoreSnapshot:
    """Manifest of a store at one commit: the folders of each bucket and of the ingestion log."""

    n_buckets: int
    buckets: dict[str, list[str]] = field(default_factory=dict)
    record: list[str] = field(default_factory=list)

    def bucket_of_row(self) -> Column:
        hash_bucket = F.pmod(F.xxhash64("project_id"), self.n_buckets)
        return F.when(F.isnotnull("project_id"), hash_bucket).otherwise(self.n_buckets)


class PreparedStore:
    """A single-writer prepared table that supports incremental file loads and upserts.

    Rows are hash-bucketed by id; null ids go to a dedicated bucket that updates never modify.
    Loads append to buckets and merges rewrite only the affected ones (copy-on-write), so reads
    are plain scans. Each commit is atomic.

    ``n_buckets`` applies only when the store is first written and defaults to the session's
    number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self._spark = spark
        self._root = Location(spark, f"{path}/commits")
        self._n_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def exists(self) -> bool:
        return commits.get_latest_commit(self._root) is not None

    def read(self) -> DataFrame:
        """Return the prepared rows. A campaign's latest update replaces all its loaded rows.

        If that update has no outcome, the campaign is excluded.
        """
        stored_df = self._rows(self._contents())
        return preparation.filter_labelled(stored_df).select(*schemas.PREPARED.names)

    def loaded_files(self) -> DataFrame:
        """Return the persisted ingestion log: each ``source_file`` and its record count."""
        return self._read(self._contents().record, _LOADED_FILES)

    def file_report(self) -> DataFrame:
        """Return per-file counts of input records, stored rows and successful stored rows."""
        stored_counts_df = (
            self._rows(self._contents())
            .groupBy("source_file")
            .agg(
                F.count("*").alias("n_prepared"),
                F.count_if(F.col("final_status") == 1).alias("n_successful"),
            )
        )
        return (
            self.loaded_files().join(stored_counts_df, "source_file", "left").fillna(0)
        )

    def load_new_files(
        self,
        landing_path: str,
        file_format: str = "csv",
        files_per_commit: int = FILES_PER_COMMIT,
    ) -> int:
        """Append prepared rows from the files under ``landing_path`` that are not yet loaded.

        Files are identified by path and must not change after they land. A file's rows and its
        ingestion log entry are committed atomically, so it is loaded exactly once across restarts.
        Returns the number of files loaded.
        """
        landing_files_df = list_files(self._spark, landing_path).select(
            "source_file", "path"
        )
        n_loaded = 0
        while True:
            pending_df = landing_files_df.join(
                self.loaded_files(), "source_file", "left_anti"
            )
            files = pending_df.limit(files_per_commit).collect()
            if files:
                self._load(dict(files), file_format)
                n_loaded += len(files)
            if len(files) < files_per_commit:
                log.info("loaded %d new files from %s", n_loaded, landing_path)
                return n_loaded

    def merge_updates(self, updates: DataFrame) -> None:
        """Upsert a batch from the update feed: new campaigns, corrections and withdrawals.

        Withdrawals are stored as tombstones with their export time, so a late-arriving older
        update can neither overwrite nor restore a campaign. The merge is idempotent.
        """
        snapshot = self._contents()
        latest_df = preparation.cast_numbers(latest_updates(updates))
        with scratch_table(
            preparation.prepare_typed(latest_df, schemas.UPDATE_METADATA.names)
        ) as changes_df:
            buckets_df = changes_df.select(snapshot.bucket_of_row()).distinct()
            affected_buckets = [
                f"bucket={bucket_id}" for (bucket_id,) in buckets_df.collect()
            ]
            stored_df = self._rows(snapshot, affected_buckets)
            # Both sides are plain scans, so adaptive execution can handle a skewed join key.
            loaded_df = stored_df.filter(F.isnull("update_id"))
            loaded_df = loaded_df.join(
                changes_df.select("project_id"), "project_id", "left_anti"
            )
            updated_df = latest_updates(
                _union_by_name(stored_df.dropna(subset="update_id"), changes_df)
            )
            self._commit(
                snapshot,
                _union_by_name(loaded_df, updated_df),
                replacing=affected_buckets,
            )

    def _load(self, paths: dict[str, str], file_format: str) -> None:
        literal_paths = list(map(literal_path, paths.values()))
        raw_df = read_export(
            self._spark, literal_paths, file_format, file_column="source_file"
        )
        counts_df = raw_df.groupBy("source_file").agg(F.count("*").alias("n_records"))
        files_df = create_small_dataframe(
            self._spark, [[name] for name in paths], "source_file string"
        )
        ingestion_log_df = self.loaded_files().union(
            files_df.join(counts_df, "source_file", "left").fillna(0)
        )

        snapshot = self._contents()
        updated_ids_df = (
            self._rows(snapshot).dropna(subset="update_id").select("project_id")
        )
        prepared_df = preparation.prepare_finished(raw_df, keep=["source_file"])
        prepared_df = prepared_df.join(updated_ids_df, "project_id", "left_anti")
        to_compact = [
            name
            for name, folders in snapshot.buckets.items()
            if len(folders) >= MAX_BUCKET_FOLDERS
        ]
        self._commit(
            snapshot,
            _union_by_name(self._rows(snapshot, to_compact), prepared_df),
            to_compact,
            ingestion_log_df,
        )

    def _commit(
        self,
        snapshot: _StoreSnapshot,
        rows: DataFrame,
        replacing: Iterable[str],
        ingestion_log_df: DataFrame | None = None,
    ) -> None:
        """Append ``rows`` to their buckets, after truncating the buckets in ``replacing``."""
        with commits.new_commit(self._root, "store") as folder:
            table = folder / "rows"
            bucketed_df = rows.withColumn("bucket", snapshot.bucket_of_row())
            bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
                table.path
            )
            snapshot.buckets |= {name: [] for name in replacing}
            for name in table.names():
                if name.startswith("bucket="):
                    snapshot.buckets.setdefault(name, []).append(
                        f"{folder.name}/rows/{name}"
                    )
            if ingestion_log_df is not None:
                ingestion_log_df.hint("rebalance").write.parquet(
                    f"{folder.path}/record"
                )
                snapshot.record = [f"{folder.name}/record"]
            (folder / _CONTENTS_NAME).write_text(json.dumps(asdict(snapshot)))

    def _contents(self) -> _StoreSnapshot:
        if latest_commit := commits.get_latest_commit(self._root):
            return _StoreSnapshot(
                **json.loads((latest_commit.folder / _CONTENTS_NAME).read_text())
            )
        return _StoreSnapshot(self._n_buckets)

    def _rows(
        self, snapshot: _StoreSnapshot, buckets: Iterable[str] | None = None
    ) -> DataFrame:
        bucket_names = snapshot.buckets if buckets is None else buckets
        folders = [
            folder for name in bucket_names for folder in snapshot.buckets.get(name, [])
        ]
        return self._read(folders, _STORED)

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        return read_folders(
            self._spark, [f"{self._root.path}/{folder}" for folder in folders], schema
        )


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Read prepared campaigns from a plain Parquet table or a ``PreparedStore``."""
    store = PreparedStore(spark, path)
    return store.read() if store.exists() else read_table(spark, path, schemas.PREPARED)


def _union_by_name(rows: DataFrame, other_rows: DataFrame) -> DataFrame:
    return rows.unionByName(other_rows, allowMissingColumns=True)
