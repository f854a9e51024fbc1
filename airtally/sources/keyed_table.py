"""A table that supports upserts by key, for keys that have no date to partition by."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.sources.folders import Folder
from airtally.sources.merging import compact, get_affected_parts
from airtally.sources.schemas import Schema
from airtally.sources.table import Part, Table
from airtally.sources.workspace import cached


class KeyedTable:
    """A merge-on-read table: an update appends rows for the changed keys only, under a higher version.

    Reads return the latest version of each key. Keys are hashed into ``num_buckets`` buckets, a count that
    must never change for a given folder. A bucket is compacted only after many updates have appended to it.
    """

    def __init__(
        self, folder: Folder, schema: Schema, key: Sequence[str], num_buckets: int = 16
    ):
        self.storage = Table(
            folder, {**schema, "version": "bigint", "bucket": "int"}, ["bucket"]
        )
        self._columns, self._key = list(schema), list(key)
        self._bucket = F.pmod(
            F.xxhash64(*(F.col(name).cast(schema[name]) for name in key)),
            F.lit(num_buckets),
        )

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        return self._current(self.storage.snapshot().parts).select(*self._columns)

    def update(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the rows for the keys in ``updates_df`` with ``merge_fn(their current rows, updates_df)``."""
        base = self.storage.snapshot()
        with cached(updates_df):
            affected_parts = get_affected_parts(
                self.storage, base, updates_df.withColumn("bucket", self._bucket)
            )
            existing_df = self.storage.read(affected_parts).join(
                updates_df.select(*self._key), self._key, "left_semi"
            )
            df = merge_fn(self._newest(existing_df).select(*self._columns), updates_df)
            new_parts = self.storage.stage(
                df.withColumns(
                    {"version": F.lit(base.version + 1), "bucket": self._bucket}
                )
            )
        self.storage.commit(base, add=new_parts, progress=progress)
        compact(self.storage, self._newest)

    def _current(self, parts: Sequence[Part]) -> DataFrame:
        """Read the latest rows per key. Single-part buckets have one version per key, so they skip the shuffle."""
        counts = Counter(part["bucket"] for part in parts)
        single_part_df = self.storage.read(
            part for part in parts if counts[part["bucket"]] == 1
        )
        return single_part_df.union(
            self._newest(
                self.storage.read(part for part in parts if counts[part["bucket"]] > 1)
            )
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self._key).orderBy(F.desc("version"))
        )
        return df.withColumn("age", version_rank).where("age = 1").drop("age")
