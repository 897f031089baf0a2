"""Basic file operations on any Hadoop-compatible file system available to the session."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder identified by a Hadoop path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def count(self, pattern: str) -> int:
        """Count the entries in this folder whose names match a glob pattern."""
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return len(self._file_system.listStatus(self._hadoop_path, glob_filter))

    def rename(self, target: "Location") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"{self.path} could not be renamed to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Location):
    """Context manager that creates a folder on entry and deletes it on exit."""

    def __enter__(self) -> "TemporaryFolder":
        if self.exists():
            raise FileExistsError(
                f"{self.path} exists already, so it cannot be temporary"
            )
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def __exit__(self, *_exc_info) -> None:
        self._file_system.delete(self._hadoop_path, True)
