"""Helpers to list and move library-managed directories on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    """Metadata for one file in a listing."""

    path: str
    size: int
    modified_millis: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def folder(self) -> str:
        return self.path.rpartition("/")[0]


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path(path)).depth()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")


def list_files(spark: SparkSession, directory: str, pattern: str) -> list[FileInfo]:
    """List the files (not directories) under ``directory`` that match a glob pattern, sorted by path.

    Directories are listed and then filtered by name, because Hadoop's built-in globbing fails on
    any name containing a colon. Each file costs several JVM calls, so incoming feed files, which
    can be numerous, are listed with ``FileSet`` instead.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(directory)
    file_system = root.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    statuses = [file_system.getFileStatus(root)] if file_system.exists(root) else []
    for part in pattern.split("/"):
        glob_filter = hadoop.GlobFilter(part)
        statuses = [
            entry
            for parent in statuses
            for entry in file_system.listStatus(parent.getPath(), glob_filter)
        ]
    files = [
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
        if status.isFile()
    ]
    return sorted(files, key=lambda file: file.path)
