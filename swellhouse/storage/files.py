"""Minimal file operations for tables, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_TEMP_PREFIX = "_draft-"


class Folder:
    """A folder of small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which is independent of the working directory."""
        return self._file_system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._file(name))

    def subfolders(self) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
            if entry.isDirectory()
        ]

    def files(self) -> list[str]:
        """List file names, excluding temporary files. Return an empty list if the folder does not exist."""
        entries = (
            self._file_system.listStatus(self._path)
            if self._file_system.exists(self._path)
            else []
        )
        names = (entry.getPath().getName() for entry in entries if entry.isFile())
        return [name for name in names if not name.startswith(_TEMP_PREFIX)]

    def read(self, name: str) -> str:
        stream = self._file_system.open(self._file(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._file(f"{_TEMP_PREFIX}{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._file(name)):
            raise FileExistsError(f"{self._file(name)} was created by another writer")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield the path of a new, uniquely named subfolder and delete it recursively on exit."""
        temp_path = self._file_system.makeQualified(self._file(uuid.uuid4().hex))
        self._file_system.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._file_system.delete(temp_path, True)

    def _file(self, name: str):
        return self._path_type(self._path, name)
