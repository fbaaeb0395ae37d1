"""Paths on the cluster's shared file system (HDFS, an object store or a local disk)."""

from __future__ import annotations

import copy
import logging
import re

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def validate_identifier(name: str, kind: str) -> str:
    """Return `name` if it is safe to use in SQL and in a path; otherwise raise `ValueError`."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"a {kind} holds only letters, digits and underscores: {name!r}"
        )
    return name


class SharedPath:
    """A Hadoop FileSystem wrapper for the file operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, relative: str) -> SharedPath:
        child = copy.copy(self)
        child._path = self._hadoop_path(self._path, relative)
        return child

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus((self / "*")._path) or ()
        ]

    def last_match(self, pattern: str) -> SharedPath | None:
        """Return the last entry in sort order that matches the glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus((self / pattern)._path)
        return self / matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in this directory, keyed by name."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._fs.listStatus(self._path)
        }

    def modified_millis(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename within the same file system, failing if the target already exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.qualified()} to {target.qualified()}")

    def remove(self) -> None:
        """Delete the file or directory recursively. Use only on paths that the caller wrote in the same run."""
        if not self._fs.delete(self._path, True) and self.exists():
            raise OSError(f"cannot remove {self.qualified()}")

    def discard(self) -> None:
        """Like `remove`, but only log errors, for best-effort cleanup that must never fail a job."""
        try:
            self.remove()
        except (OSError, Py4JError) as error:
            log.warning("files were left behind: %s", error)
