"""File operations on Hadoop-compatible storage: HDFS, object stores or local disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """Metadata for a file or folder, including its modification time and file size in bytes."""

    path: str
    modified_millis: int
    size: int
    is_folder: bool

    @property
    def modified(self) -> datetime:
        """The modification time as a naive UTC datetime."""
        return datetime(1970, 1, 1) + timedelta(milliseconds=self.modified_millis)


class FileSystem:
    """A wrapper around the Hadoop file system for `path`. It only deletes folders it created."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entry(self, path: str) -> Entry:
        return _as_entry(self._fs.getFileStatus(self._path(path)))

    def total_bytes(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted visible names in a folder, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = file_util.stat2Paths(self._fs.listStatus(self._path(folder)))
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(filter(_is_visible, names))

    def matching(self, pattern: str) -> list[Entry]:
        """Return the visible files and folders matching a path or glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern))
        if statuses is None:
            raise FileNotFoundError(pattern)
        return _visible_entries(statuses)

    def files_below(self, folder: str) -> list[Entry]:
        """Recursively list the visible files under a folder, in sorted order."""
        files = []
        for entry in sorted(_visible_entries(self._fs.listStatus(self._path(folder)))):
            files += self.files_below(entry.path) if entry.is_folder else [entry]
        return files

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def folder_until_exit(self, parent: str) -> str:
        """Create a folder in `parent` that is deleted when the application exits."""
        folder = self._new_folder(parent)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new folder in `parent` and delete it when the context exits."""
        folder = self._new_folder(parent)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Move `source` to `target` with a single rename. Never overwrite an existing target."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def replacing(self, folder: str) -> Iterator[str]:
        """Yield a temporary path that replaces `folder` on success and is deleted on failure.

        The previous contents are backed up in a sibling `_replaced` folder until manually deleted.
        """
        parent, _, name = folder.rpartition("/")
        with self.temporary_folder(f"{parent}/_drafts") as temp_folder:
            yield f"{temp_folder}/{name}"
            backup_path = None
            if self.exists(folder):
                backup_path = f"{self._new_folder(f'{parent}/_replaced')}/{name}"
                self.move(folder, backup_path)
            try:
                self.move(f"{temp_folder}/{name}", folder)
            except BaseException:
                if backup_path:
                    self.move(backup_path, folder)
                raise

    def read_text(self, path: str) -> str:
        io_utils = getattr(self._jvm, "org.apache.hadoop.io.IOUtils")
        stream = self._fs.open(self._path(path))
        try:
            return bytes(io_utils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file, failing if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _new_folder(self, parent: str) -> str:
        folder = f"{parent.rstrip('/')}/wardstar-{uuid.uuid4().hex}"
        self.make_folder(folder)
        return folder


def _as_entry(status) -> Entry:
    path = status.getPath().toString()
    return Entry(
        path, status.getModificationTime(), status.getLen(), status.isDirectory()
    )


def _visible_entries(statuses) -> list[Entry]:
    return [
        e for e in map(_as_entry, statuses) if _is_visible(e.path.rpartition("/")[2])
    ]


def _is_visible(name: str) -> bool:
    """Return whether a file or folder with this name is visible to Spark's readers."""
    is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
    return not is_hidden and not name.endswith("._COPYING_")
