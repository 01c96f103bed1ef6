"""File utilities backed by the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A folder on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the folder doesn't exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def files(self) -> list[Folder]:
        """List non-hidden files recursively, or return `[self]` if the path is a file."""
        if self._system.getFileStatus(self._root).isFile():
            return [self]
        entries = (Folder(self._spark, f"{self.path}/{name}") for name in self.names())
        return [file for entry in entries for file in entry.files()]

    def first_character(self) -> str:
        """Return the file's first non-whitespace byte as a string; empty if there is none."""
        with closing(self._system.open(self._root)) as stream:
            while (chunk := bytes(stream.readNBytes(256))).isspace():
                pass
        return chunk.lstrip()[:1].decode("latin-1")

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._system.getContentSummary(self._root).getLength()

    def contains(self, name: str) -> bool:
        return self._system.exists(self._path_type(self._root, name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path_type(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites a file."""
        temp_path = self._path_type(self._root, unique_name(".draft"))
        target_path = self._path_type(self._root, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")


class RemovableFolder(Folder):
    """A folder with a newly generated unique name, and so the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = unique_name(prefix)
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._root, True)
