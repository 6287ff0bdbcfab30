"""Directory utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import os
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def write_new(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet to a new path without a ``_SUCCESS`` marker.

    The path must not be published to readers until the write has succeeded.
    """
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, partitionBy=list(partition_by) or None)


class Folder:
    """A directory, which may not exist yet, with helpers to read and create small text files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries that start with ``prefix``."""
        if not self.file_system.exists(self.location):
            return []
        names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.location)
        )
        return sorted(
            name for name in names if name.startswith(prefix) and name[0] != "."
        )

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        committed = self._claim(temp_path, self._entry(name))
        self.file_system.delete(temp_path, False)
        if not committed:
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _claim(self, temp_path: Any, target_path: Any) -> bool:
        """Commit the temporary file to ``target_path`` unless it exists; return True on success.

        A local rename overwrites its target, so concurrent writers could both succeed. A hard link
        fails if the target exists, so it is used wherever the local file system supports it.
        """
        source, target = (
            self.file_system.makeQualified(path).toUri()
            for path in (temp_path, target_path)
        )
        if target.getScheme() == "file":
            try:
                os.link(source.getPath(), target.getPath())
                return True
            except FileExistsError:
                return False
            except OSError:
                pass
        return not self.file_system.exists(target_path) and self.file_system.rename(
            temp_path, target_path
        )

    def _entry(self, name: str) -> Any:
        return self.location.suffix(f"/{name}")
