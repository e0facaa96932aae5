"""File utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def modified(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def children(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it doesn't exist."""
        return (
            [child.getPath().getName() for child in self._system.listStatus(self._path)]
            if self.exists()
            else []
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def rename(self, destination: StoragePath) -> bool:
        return self._system.rename(self._path, destination._path)


class ManagedFolder(StoragePath):
    """A folder created and owned by this object. These are the only paths the library can delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = make_unique_path(parent, label)
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def make_unique_path(parent: str, label: str) -> str:
    """Return a unique path under `parent`."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
