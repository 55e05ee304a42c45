"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str) -> Callable:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


class SharedPath:
    """A path on a file system shared by the whole cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = _hadoop_class(spark, "Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def folder_depth(self) -> int:
        """Return the depth of this directory, or of this file's parent, from the file system root."""
        status = self._files.getFileStatus(self._path)
        return status.getPath().depth() - int(status.isFile())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*", hidden: bool = False) -> list[str]:
        """List the sorted entry names matching a glob, optionally including hidden ones. Empty if not a directory."""
        if not self._files.isDirectory(self._path):
            return []
        statuses = self._files.listStatus(
            self._path, _hadoop_class(self._spark, "GlobFilter")(pattern)
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def passed_over_files(self) -> dict[str, str]:
        """Recursively find the underscore-prefixed files that Spark skips, and return their URIs by relative path.

        Uppercase marker files, such as ``_SUCCESS``, and the contents of hidden directories are excluded.
        """
        path_class = _hadoop_class(self._spark, "Path")
        skipped_files = {}
        root = self._files.getFileStatus(self._path)
        statuses = [root] if root.isFile() else []
        dir_glob = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root.getPath().toString())
        while root.isDirectory() and self._files.globStatus(path_class(dir_glob)):
            statuses += self._files.globStatus(path_class(f"{dir_glob}/_*"))
            dir_glob += "/[^_.]*"
        for path in (status.getPath() for status in statuses if status.isFile()):
            if re.fullmatch(r"_(?![A-Z]+$)[^=]*", path.getName()):
                relative_parts = (
                    path.toUri().getPath().split("/")[1 + self.folder_depth() :]
                )
                skipped_files["/".join(relative_parts)] = path.toUri().toString()
        return skipped_files

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory; the target must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory, without overwriting an existing one."""
        temp_path = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self / name)


class TemporaryFolder(SharedPath):
    """A new, randomly named directory, deleted when its ``with`` block ends or, at the latest, on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
