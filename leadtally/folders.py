"""Directory operations on any file system Spark supports: HDFS, object storage or local disk."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._created = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._location)

    def is_complete(self) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._file_system.getContentSummary(self._location).getLength()

    def partitions(self, column: str) -> list[str]:
        """List the values of the top-level ``column=value`` partitions; empty if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(
            name.removeprefix(f"{column}=")
            for name in names
            if name.startswith(f"{column}=")
        )

    def next_partition(self, column: str) -> "Folder":
        """Return the partition directory after the highest existing ``column=N``, starting at ``column=1``."""
        return (
            self / f"{column}={max(map(int, self.partitions(column)), default=0) + 1}"
        )

    def create(self) -> None:
        """Create the directory, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)
        self._created = True

    def discard(self) -> None:
        """Recursively delete the directory only if this instance created it."""
        if self._created:
            self._file_system.delete(self._location, True)

    def create_temporary(self) -> None:
        """Create the directory, which must not exist, and mark it for deletion when the Spark application exits."""
        self.create()
        self._file_system.deleteOnExit(self._location)
