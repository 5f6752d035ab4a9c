"""Small-file operations using the Hadoop FileSystem API, so any path that Spark supports works."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self.file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.file_system.makeQualified(hadoop_path)
        self.uri: str = self.path.toString()

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._to_path(self.path, name))

    def names(self, pattern: str) -> list[str]:
        """List the names of directory entries that match a glob pattern."""
        matches = self.file_system.globStatus(self._to_path(self.path, pattern))
        return [match.getPath().getName() for match in matches or ()]

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories created by the current run."""
        self.file_system.delete(self.path, True)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        matches = self.file_system.globStatus(self._to_path(self.path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_file(self, name: str) -> bytes:
        stream = self.file_system.open(self._to_path(self.path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._to_path(self.path, f".{name}.{uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(
            temp_path, self._to_path(self.path, name)
        ):
            raise FileExistsError(f"another writer created {self.uri}/{name} first")
