"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import SparkSession

from martwright.functions.times import EPOCH
from martwright.session import scratch_folder


def escape_glob(path: str) -> str:
    """Escape glob characters, which Spark's readers would otherwise expand."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> Folder:
        """Return a new folder in the session's shared scratch space."""
        return cls(spark, scratch_folder(spark, name))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._system.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        self._system.mkdirs(self._location)

    def uri(self) -> str:
        """Return the absolute path, with scheme and authority."""
        return self._system.makeQualified(self._location).toString()

    def uri_path(self) -> str:
        """Return the absolute path, without scheme and authority."""
        return self._system.makeQualified(self._location).toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._location)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def has_any(self, pattern: str) -> bool:
        """Return whether any path under the folder matches the glob pattern."""
        glob = Folder(self.spark, escape_glob(self.path)) / pattern
        return bool(self._system.globStatus(glob._location))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._location).getLength()

    def move_to(self, target: Folder) -> None:
        """Atomically rename this folder to ``target``. Never overwrites an existing path."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise FileExistsError(f"could not move {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in the folder."""
        stream = self._system.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file in the folder."""
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def date_files(self, modified_at: datetime) -> None:
        """Set the modification time of all files under the folder to ``modified_at``, in UTC."""
        millis = (modified_at - EPOCH) // timedelta(milliseconds=1)
        files = self._system.listFiles(self._location, True)
        while files.hasNext():
            self._system.setTimes(files.next().getPath(), millis, -1)
