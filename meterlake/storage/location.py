"""Path operations on Spark's Hadoop file system, for directory listings and small marker files."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A local or remote path to a file or folder. This class never reads or writes table data."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including scheme and host."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """List the sorted entry names that start with `prefix`, excluding dotfiles. Empty if the folder is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(
            name
            for name in entry_names
            if name.startswith(prefix) and not name.startswith(".")
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def claim(self) -> None:
        """Write an ownership marker next to this folder. Raises if an unmarked folder already contains data files."""
        marker = self.parent / f".{self.name}.meterlake"
        if not marker.exists():
            if any(not name.startswith("_") for name in self.names()):
                raise FileExistsError(
                    f"{self} holds files that meterlake did not write, so it will not be replaced"
                )
            marker.write_text("")

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()
