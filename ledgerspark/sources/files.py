"""Helpers for small non-table files (models and log entries) on any file system Spark supports."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark

    def names(self, pattern: str = "[!_.]*") -> list[str]:
        """List direct children matching a glob (non-hidden ones by default). Empty if the folder does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(
            self._root, self._hadoop("GlobFilter")(pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location in every session."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"Another writer published {self.path}/{name} first.")

    @cached_property
    def _root(self):
        return self._hadoop("Path")(self.path)

    @cached_property
    def _files(self):
        return self._root.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class TempFolder(Folder):
    """A randomly named temporary folder. Only this folder type supports deletion, since it is never shared."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._root, True)

    def remove_on_exit(self) -> None:
        self.create()
        self._files.deleteOnExit(self._root)


def list_input_paths(files_df: DataFrame) -> DataFrame:
    """Return the input file paths of `files_df` in a `value` column. Unlike a scan, this includes empty files."""
    spark = files_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark)
