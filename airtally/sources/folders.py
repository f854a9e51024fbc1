"""Folder operations and atomic publishing on any file system that Spark can access.

Output is written to a ``StagingFolder`` and then published with a single rename. Staging folders are
uniquely named and are the only folders this library ever moves or deletes.
"""

from __future__ import annotations

import uuid
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession


class Folder:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._location)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this folder."""
        return sorted(self.sizes(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each match of ``pattern``, keyed by path relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._location) or []
        return {
            "/".join(match.getPath().toString().split("/")[-depth:]): match.getLen()
            for match in matches
        }

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in this folder."""
        stream = self._fs.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file in this folder. Fails if the file exists."""
        stream = self._fs.create((self / name)._location, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class StagingFolder(Folder):
    """A randomly named folder created by this run, or one of its subfolders.

    When used as a context manager, it deletes any unpublished content on exit.
    """

    @classmethod
    def inside(cls, parent: Folder, prefix: str = "_draft-") -> StagingFolder:
        """Return a new staging folder in ``parent``. Spark's readers skip names starting with an underscore."""
        return cls(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")

    def __truediv__(self, name: str) -> StagingFolder:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leads out of the draft")
        return StagingFolder(self.spark, f"{self.path}/{name}")

    def __enter__(self) -> StagingFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def publish_as(self, target: Folder) -> bool:
        """Atomically rename this folder to ``target``. Return False and change nothing if it already exists."""
        if target.exists():
            return False
        self._fs.mkdirs(target._location.getParent())
        if not self._fs.rename(self._location, target._location):
            if target.exists():
                return False
            raise OSError(f"could not rename {self} to {target}")
        # If a concurrent writer created the target first, Hadoop moved this folder inside it. Undo that move.
        nested = target / self.name
        if nested.exists():
            self._fs.rename(nested._location, self._location)
            return False
        return True

    def discard(self) -> None:
        """Recursively delete the staging folder."""
        self._fs.delete(self._location, True)
