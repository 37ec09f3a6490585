"""File and directory utilities for any file system the Spark session is configured for."""

import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(self._conf)

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        if not self._fs.exists(self._path(path)):
            self._fs.create(self._path(path), True).close()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path (absolute, with its scheme), as Spark reports it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return paths in ``folder`` matching a glob, or an empty list if the folder is missing."""
        statuses = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        return [status.getPath().toString() for status in statuses or ()]

    def walk(self, folder: str) -> Iterator[FileEntry]:
        """Recursively yield all files and subfolders, including hidden and empty ones."""
        for status in self._fs.listStatus(self._path(folder)):
            entry = FileEntry(
                status.getPath().toString(), status.isDirectory(), status.getLen()
            )
            yield entry
            if entry.is_folder:
                yield from self.walk(entry.path)

    def unseen_names(self, folder: str) -> list[str]:
        """Return local paths that listings silently skip because the JVM cannot encode their names."""
        uri = self._fs.makeQualified(self._path(folder)).toUri()
        if uri.getScheme() != "file" or self._name_encoding() == "UTF-8":
            return []
        return [
            str(path)
            for path in Path(uri.getPath()).rglob("*")
            if not path.name.isascii()
        ]

    def copy(self, path: str, dest_fs: "FileSystem", dest_path: str) -> None:
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._fs,
            self._path(path),
            dest_fs._fs,
            self._path(dest_path),
            False,
            self._conf,
        )

    def _name_encoding(self) -> str:
        return self._jvm.java.lang.System.getProperty("sun.jnu.encoding")


class TemporaryFolder:
    """A uniquely named temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        fs = FileSystem(spark, parent)
        self._fs = fs._fs
        self._folder = fs._path(f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)
        self.path: str = self._folder.toString()

    def remove(self) -> None:
        self._fs.delete(self._folder, True)
        self._fs.cancelDeleteOnExit(self._folder)
