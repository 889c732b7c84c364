"""File-system steps the stores need, through the Hadoop FileSystem API of the session.

Publishing relies on an atomic directory rename, which HDFS and local disks provide. Object
stores without atomic rename need a table format with a commit protocol instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Thin access to the Hadoop file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> bool:
        """Move ``source`` to ``target`` in one step; false when ``target`` already exists."""
        if self.exists(target):
            return False
        return bool(self._fs.rename(self._path(source), self._path(target)))

    def delete(self, path: str) -> None:
        """Remove a folder this process created itself (staging output of the same run)."""
        self._fs.delete(self._path(path), True)

    def create_marker(self, path: str) -> None:
        self._fs.create(self._path(path), False).close()

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._path(path)))

    def set_modification_time(self, path: str, millis: int) -> None:
        self._fs.setTimes(self._path(path), millis, -1)
