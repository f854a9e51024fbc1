"""Partitioned Parquet tables with atomic commits.

Spark cannot delete from Parquet or overwrite several partitions atomically. Each write therefore
goes to its own folder, and a small versioned commit file lists the partition folders that make up
the table::

    data/write=<id>/<column>=<value>/.../part-*.parquet
    commits/<version>/commit.json

Deleting a partition only omits it from the next commit, so the cost is independent of its size, and
a job that fails before committing leaves the table unchanged. If two writers commit the same version,
exactly one succeeds, provided that the file system renames folders atomically.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airtally.sources.folders import StagingFolder, Folder
from airtally.sources.schemas import Schema, conform_to_schema, to_ddl, create_empty_df
from airtally.sources.workspace import run_concurrently

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_TYPES = {"date": date.fromisoformat, "bigint": int, "int": int}


class CommitConflictError(RuntimeError):
    """Raised when another job has committed to the table since this job read its snapshot."""


@dataclass(frozen=True)
class Part:
    """One partition folder from a single write; ``part[column]`` returns its partition value."""

    folder: str
    values: Mapping[str, Any] = field(compare=False)

    def __getitem__(self, column: str) -> Any:
        return self.values[column]


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Jobs use ``progress`` to record the work included in that version."""

    version: int = 0
    parts: tuple[Part, ...] = ()
    progress: Mapping[str, Any] = field(default_factory=dict)

    def where(self, predicate: Callable[[Part], bool]) -> list[Part]:
        """Return the parts that satisfy ``predicate``."""
        return [part for part in self.parts if predicate(part)]


class Table:
    """A versioned Parquet table. It reads as empty until its first commit.

    A long-running writer deletes the parts it wrote and later replaced, after waiting ``reader_grace``
    for readers of older versions to finish. It never deletes parts written by another run.
    """

    reader_grace = timedelta(hours=6)

    def __init__(
        self, folder: Folder, schema: Schema, partition_by: Sequence[str] = ()
    ):
        self.folder = folder
        self.layout = schema
        self.partition_by = tuple(partition_by)
        self._own_parts: dict[Part, StagingFolder] = {}
        self._replaced: deque[tuple[float, set[Part]]] = deque()

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        version = self._newest_version()
        return self._read_commit(version) if version else Snapshot()

    def read(self, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read ``parts``, or the entire latest snapshot by default."""
        return self._scan(self.snapshot().parts if parts is None else parts).select(
            *self.layout
        )

    def parts_with(
        self, parts: Sequence[Part], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[Part]:
        """Return the ``parts`` that contain at least one row passing ``filter_fn``."""
        partition_rows = (
            filter_fn(self._scan(parts))
            .select("write", *self.partition_by)
            .distinct()
            .collect()
        )
        matched_keys = {
            (f"write={write_id}", *values) for write_id, *values in partition_rows
        }
        return [
            part
            for part in parts
            if (part.folder.partition("/")[0], *part.values.values()) in matched_keys
        ]

    def stage(self, df: DataFrame, regroup: bool = True) -> list[Part]:
        """Write ``df`` without committing it and return the staged parts.

        ``regroup`` rebalances by the partition columns first, so that tasks do not each write a small
        file into every partition; Spark splits a partition that is too large for one task.
        """
        staging = StagingFolder.inside(self.folder / "data", "write=")
        df = conform_to_schema(df, self.layout)
        if regroup and self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        try:
            df.write.partitionBy(*self.partition_by).parquet(staging.path)
        except Exception:
            staging.discard()
            raise
        return self._claim_parts(staging)

    def stage_copy(self, source_df: DataFrame, max_scans: int = 32) -> list[Part]:
        """Like ``stage``, for input that is deterministic and cheap to rescan.

        A task that writes several partitions must sort all its rows and may spill to disk. To avoid
        this, each partition gets its own filtered scan, unless that needs more than ``max_scans`` scans.
        """
        df = conform_to_schema(source_df, self.layout)
        string_schema = dict.fromkeys(self.partition_by, "string")
        partitions = conform_to_schema(
            df.select(*self.partition_by).distinct(), string_schema
        ).take(max_scans + 1)
        if not self.partition_by or not 0 < len(partitions) <= max_scans:
            return self.stage(df, regroup=False)
        staging = StagingFolder.inside(self.folder / "data", "write=")

        def copy_partition(partition: Row) -> None:
            partition_df, folder = df, staging
            for column, raw_value in zip(self.partition_by, partition):
                partition_df = partition_df.where(
                    F.col(column).eqNullSafe(F.lit(raw_value).cast(self.layout[column]))
                )
                folder /= f"{column}={raw_value or _NULL_PARTITION}"
            partition_df.drop(*self.partition_by).write.parquet(folder.path)

        try:
            run_concurrently(
                self.folder.spark,
                *(partial(copy_partition, partition) for partition in partitions),
            )
        except Exception:
            staging.discard()
            raise
        return self._claim_parts(staging)

    def commit(
        self,
        base: Snapshot,
        add: Iterable[Part] = (),
        drop: Iterable[Part] = (),
        progress: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Commit the version after ``base``. Raise ``CommitConflictError`` if it already exists."""
        dropped = set(drop)
        parts = (*(part for part in base.parts if part not in dropped), *add)
        new_snapshot = Snapshot(
            base.version + 1, parts, base.progress if progress is None else progress
        )
        manifest = {
            "parts": [part.folder for part in parts],
            "progress": new_snapshot.progress,
        }
        with StagingFolder.inside(self.folder / "commits") as staging:
            staging.write_text("commit.json", json.dumps(manifest, indent=1))
            if not staging.publish_as(self._commit_folder(new_snapshot.version)):
                raise CommitConflictError(
                    f"{self.folder} already has a version {new_snapshot.version}"
                )
        self._replaced.append(
            (time.monotonic() + self.reader_grace.total_seconds(), dropped)
        )
        while self._replaced and self._replaced[0][0] <= time.monotonic():
            self.discard(self._replaced.popleft()[1])
        return new_snapshot

    def discard(self, parts: Iterable[Part]) -> None:
        """Delete the ``parts`` that this instance wrote and the latest snapshot does not reference."""
        for part in set(parts) - set(self.snapshot().parts):
            if part in self._own_parts:
                self._own_parts.pop(part).discard()

    def superseded_parts(self) -> list[Part]:
        """Return the parts still in storage that only older versions reference."""
        superseded = self._committed_parts() - set(self.snapshot().parts)
        return [part for part in self._parts_on_storage() if part in superseded]

    def uncommitted_parts(self) -> list[Part]:
        """Return the parts in storage that no version references, staged by running or aborted jobs."""
        committed = self._committed_parts()
        return [part for part in self._parts_on_storage() if part not in committed]

    def path_of(self, part: Part) -> str:
        """Return the full path of a part's folder."""
        return (self.folder / "data" / part.folder).path

    def _claim_parts(self, staging: StagingFolder) -> list[Part]:
        parts = self._parts_on_storage(staging.name)
        self._own_parts.update(
            {part: staging / part.folder.partition("/")[2] for part in parts}
        )
        return parts

    def _scan(self, parts: Iterable[Part]) -> DataFrame:
        spark = self.folder.spark
        schema = {**self.layout, "write": "string"}
        paths = [self.path_of(part) for part in parts]
        if not paths:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(to_ddl(schema))
            .option("basePath", (self.folder / "data").path)
            .parquet(*paths)
        )

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids listing a stream's many commits."""

        def is_missing(version: int) -> bool:
            return not self._commit_folder(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit_folder(self, version: int) -> Folder:
        return self.folder / "commits" / f"{version:010d}"

    def _read_commit(self, version: int) -> Snapshot:
        manifest = json.loads(self._commit_folder(version).read_text("commit.json"))
        return Snapshot(
            version, tuple(map(self._part, manifest["parts"])), manifest["progress"]
        )

    def _committed_parts(self) -> set[Part]:
        versions = range(1, self._newest_version() + 1)
        return {
            part for version in versions for part in self._read_commit(version).parts
        }

    def _parts_on_storage(self, write_glob: str = "write=*") -> list[Part]:
        pattern = "/".join(
            [write_glob, *(f"{column}=*" for column in self.partition_by)]
        )
        return [self._part(folder) for folder in (self.folder / "data").glob(pattern)]

    def _part(self, folder: str) -> Part:
        values = {}
        for segment in folder.split("/")[1:]:
            column, raw_value = segment.split("=")
            parse = _PARTITION_TYPES[self.layout[column]]
            values[column] = None if raw_value == _NULL_PARTITION else parse(raw_value)
        return Part(folder, values)
