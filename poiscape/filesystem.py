"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Thin wrapper for Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(path).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isFile()

    def is_empty_folder(self, path: str) -> bool:
        return len(self._hadoop.listStatus(self._path(path))) == 0

    def has_match(self, pattern: str) -> bool:
        return bool(self._hadoop.globStatus(self._path(pattern)))

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, fetched as a single string to avoid one Py4J call per path."""
        matches = self._hadoop.globStatus(self._path(pattern))
        if not matches:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        return self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")

    def create_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def create_empty_file(self, path: str) -> None:
        self._hadoop.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        destination = self._path(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"cannot move {source} to {target}")

    def delete(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)
