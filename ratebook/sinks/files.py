"""Directory listings and small control files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A path, resolved with the same Hadoop configuration and credentials that Spark uses."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._text = self._path.toString()
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{self}/{child}")

    def in_full(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> Iterator[str]:
        """Yield the names of non-hidden entries, or nothing if the directory does not exist."""
        for status in self._system.listStatus(self._path) if self.exists() else ():
            name = status.getPath().getName()
            if not name.startswith((".", "_")):
                yield name

    def fingerprint(self) -> tuple[int, int, int]:
        """Return the file count, size in bytes and modification time, for change detection."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return summary.getFileCount(), summary.getLength(), modified_at

    def read_text(self) -> str:
        """Read the entire file as a string. Use only for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        tmp_file = (
            Location(self._spark, self._path.getParent().toString())
            / f".{uuid.uuid4().hex}"
        )
        stream = self._system.create(tmp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(tmp_file._path, self._path):
            raise FileExistsError(str(self))


class TemporaryFolder(Location):
    """A new, uniquely named directory, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location):
        super().__init__(parent._spark, f"{parent}/ratebook-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)
