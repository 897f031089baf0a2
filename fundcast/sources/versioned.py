"""An append-only Parquet table with atomic, versioned commits."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundcast.sources import commits
from fundcast.sources.files import Location
from fundcast.sources.tables import read_folders


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, merge-on-read table that tolerates interrupted writes.

    Each commit is written to its own folder and becomes visible once its marker file exists, so
    readers always see a consistent table and nothing is overwritten. ``combine`` merges rows from
    multiple commits into one per key, for example by summing, and must be associative. Merging
    happens on read, so a delta's write cost depends only on its own rows. After ``max_deltas``
    deltas the table is compacted into a snapshot, making all earlier commits obsolete.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    max_deltas: int = 16

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        live_commits = self._live_commits()
        return (
            self._combined(self._union(live_commits))
            if len(live_commits) > 1
            else self._union(live_commits)
        )

    def read_uncombined(self) -> DataFrame:
        """Read unmerged rows without a shuffle. A key appears once per commit containing it."""
        return self._union(self._live_commits())

    def add(self, df: DataFrame, version: int) -> bool:
        """Commit ``df`` as the next version of the table.

        Repeating the latest ``version`` is a no-op that returns False, which makes micro-batch
        replays idempotent.
        """
        live_commits = self._live_commits()
        latest_version = live_commits[0].number if live_commits else -1
        if version == latest_version:
            return False
        if version != latest_version + 1:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot take version {version}"
            )

        df, kind = df.select(*self.schema.names), "delta"
        if sum(commit.kind == "delta" for commit in live_commits) >= self.max_deltas:
            df = df.unionByName(self._union(live_commits))
            kind = "snapshot"
        with commits.new_commit(Location(self.spark, self.path), kind) as folder:
            self._combined(df).write.parquet(f"{folder.path}/rows")
        return True

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df).select(*self.schema.names)

    def _live_commits(self) -> list[commits.Commit]:
        """Return the commits back to and including the latest snapshot, newest first."""
        live_commits = []
        for commit in commits.iter_commits_newest_first(
            Location(self.spark, self.path)
        ):
            live_commits.append(commit)
            if commit.kind == "snapshot":
                break
        return live_commits

    def _union(self, live_commits: list[commits.Commit]) -> DataFrame:
        return read_folders(
            self.spark,
            [f"{commit.folder.path}/rows" for commit in live_commits],
            self.schema,
        )
