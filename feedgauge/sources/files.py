"""Hadoop FileSystem helpers that work on any storage Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def partition_name(column: str, value: object) -> str:
    """Return the Hive-style partition directory name that Spark uses for a column value."""
    reserved_chars = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
    escaped = re.sub(reserved_chars, lambda match: f"%{ord(match[0]):02X}", str(value))
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


class Folder:
    """A directory on HDFS, an object store or a mounted disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._resolve().getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._resolve()).toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self.exists():
            self._files.mkdirs(self._resolve())

    def exists(self, child: str = "") -> bool:
        """Return whether the directory, or the given child path, exists."""
        return self._files.exists(self._resolve(child))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding hidden ones."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._resolve())
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def move(self, child: str, destination: str) -> None:
        """Rename a path within the directory. ``destination`` must not already exist."""
        if self.exists(destination):
            raise FileExistsError(f"{self.path}/{destination}")
        if not self._files.rename(self._resolve(child), self._resolve(destination)):
            raise OSError(f"Could not move {child} to {destination} in {self.path}")

    def supersede(self, child: str) -> None:
        """Move ``child``, if it exists, under ``_superseded``, which readers ignore."""
        if self.exists(child):
            self._files.mkdirs(
                self._resolve(backup_dir := f"_superseded/{uuid.uuid4().hex}")
            )
            self.move(child, f"{backup_dir}/{child.replace('/', ',')}")

    def publish(self, child: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a staging path, which replaces ``child`` once the write completes."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_name}")
        self.supersede(child)
        self.move(staging_name, child)

    def remove_on_exit(self) -> None:
        """Delete the directory on exit. Use only for the application's own scratch data."""
        self._files.deleteOnExit(self._resolve())

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, so readers never see partial content."""
        staging_name = f".{name}-{uuid.uuid4().hex}"
        stream = self._files.create(self._resolve(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_name, name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self, child: str = ""):
        return self._hadoop_path(f"{self.path}/{child}" if child else self.path)
