"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so paths resolve the same way as they do in Spark.
"""

from pathlib import Path

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self._jvm = context._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that don't use Spark's defaults."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def mounted_path(self) -> Path | None:
        """Return the local OS path, resolving any mount table, or None for non-local storage."""
        ancestor = self._file_system.makeQualified(self._path)
        missing_parts = []
        while not (ancestor.isRoot() or self._file_system.exists(ancestor)):
            ancestor, missing_parts = ancestor.getParent(), [
                ancestor.getName(),
                *missing_parts,
            ]
        uri = self._file_system.resolvePath(ancestor).toUri()
        return (
            Path(uri.getPath(), *missing_parts) if uri.getScheme() == "file" else None
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file or directory tree, or 0 if it doesn't exist."""
        return (
            self._file_system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def create_empty(self) -> None:
        """Create an empty file, failing if it exists. Readers never see a partial write."""
        self._file_system.create(self._path, False).close()

    def remove(self) -> None:
        """Recursively delete a directory. Use only on the current run's scratch directories."""
        self._file_system.delete(self._path, True)

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. No-op if it already exists."""
        if not self.exists() and self._file_system.mkdirs(self._path):
            self._file_system.deleteOnExit(self._path)
