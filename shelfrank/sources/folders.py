"""Directory and small-file operations on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


class ManagedFileSystem:
    """Wraps the file system of `root`. Deletes are limited to directories this instance created."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._utilities = getattr(sc._jvm, "org.apache.hadoop.fs.FileUtil")
        self._as_text = getattr(sc._jvm, "org.apache.commons.lang3.ArrayUtils").toString
        self._files = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())
        self.made: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._files.exists(self._path(path))

    def values(self, path: str, key: str) -> list[str]:
        """Return the value of each `<key>=<value>` subdirectory, using a single listing."""
        if not self.exists(path):
            return []
        children = self._utilities.stat2Paths(self._files.listStatus(self._path(path)))
        return re.findall(rf"/{key}=([^/,}}]+)[,}}]", self._as_text(children))

    def numbers(self, path: str, key: str) -> list[int]:
        """Return the integer value of each `<key>=<n>` subdirectory, in descending order."""
        return sorted(map(int, self.values(path, key)), reverse=True)

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        temp_path = self._path(f"{path}.draft")
        self._utilities.write(self._files, temp_path, text.encode())
        if not self._files.rename(temp_path, self._path(path)):
            raise OSError(f"could not write {path}")

    def make(self, path: str) -> None:
        """Create a directory, failing if it already exists."""
        if self.exists(path) or not self._files.mkdirs(self._path(path)):
            raise FileExistsError(path)
        self.made.add(path)

    def remove(self, path: str, subpath: str = "") -> None:
        """Recursively delete a directory created by `make`, or only `subpath` within it."""
        if path not in self.made:
            raise PermissionError(f"{path} was not made by this run")
        self._files.delete(self._path(f"{path}/{subpath}"), True)
        if not subpath:
            self.made.remove(path)
