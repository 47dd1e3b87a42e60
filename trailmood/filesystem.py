"""Minimal file operations for any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, normalized URI."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return True if a file or directory exists at the path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List sorted entry names. A missing path has none; a file lists only its own name."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of the file or directory tree in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def create_empty_file(self) -> None:
        """Create an empty file, raising FileExistsError if it already exists."""
        if not self._system.createNewFile(self._path):
            raise FileExistsError(self.uri())

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._system.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename the file or directory to ``target``."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri()} to {target.uri()}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on directories created in the same run."""
        self._system.delete(self._path, True)
