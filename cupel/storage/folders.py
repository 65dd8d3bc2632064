"""Folder operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


class FileVersion(NamedTuple):
    """A snapshot of a file's metadata. ``modified_ms`` is in milliseconds since the Unix epoch."""

    file: str
    modified_ms: int
    size: int


class Folder:
    """A path on a Hadoop file system. ``folder / "name"`` returns a child path and ``str(folder)`` the full URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._uri = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> "Folder":
        return _ChildFolder(self, name)

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def _path(self) -> object:
        return self._make_path(self._uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def create(self) -> "Folder":
        if not self._fs.mkdirs(self._path):
            raise OSError(f"Cannot create {self}")
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted child names that start with ``prefix``, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        children = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in children if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def files(self, suffix: str = "") -> Iterator["FileVersion"]:
        """Recursively yield files ending in ``suffix``, including those that Spark treats as hidden."""
        folders = [self._path] if self.exists() else []
        while folders:
            for status in self._fs.listStatus(folders.pop()):
                path = status.getPath()
                if status.isDirectory():
                    folders.append(path)
                elif (uri := path.toString()).endswith(suffix):
                    yield FileVersion(
                        uri, status.getModificationTime(), status.getLen()
                    )

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}")


class _ChildFolder(Folder):
    """A subfolder that reuses its parent's file system handle."""

    def __init__(self, parent: Folder, name: str):
        self.spark = parent.spark
        self._make_path = parent._make_path
        self._fs = parent._fs
        self._uri = f"{parent}/{name}"


class ManagedFolder(_ChildFolder):
    """A new, uniquely named folder. Only managed folders can be deleted, so a run removes only its own files."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent, f"{prefix}{uuid.uuid4().hex}")

    def move_to(self, target: Folder) -> None:
        super().move_to(target)
        self._uri = str(target)

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return the base reader for all file streams, with the file age limit effectively disabled.

    By default, Spark ignores files more than a week older than the newest file it has seen.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def literal_pattern(path: object) -> str:
    """Escape glob metacharacters so the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def write_atomically(
    write_fn: Callable[[str], object], staging_root: Folder, target: Folder
) -> ManagedFolder:
    """Call ``write_fn`` on a hidden folder under ``staging_root``, then atomically rename it to ``target``."""
    staging_folder = ManagedFolder(staging_root, "_staged-")
    try:
        write_fn(str(staging_folder))
        staging_folder.move_to(target)
    except Exception:
        staging_folder.delete()
        raise
    return staging_folder
