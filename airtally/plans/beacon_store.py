"""Maintain the latest state of each streaming TV beacon by upserting resends and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.times import utc_week
from airtally.sources.folders import Folder
from airtally.sources.merging import (
    filter_to_key_range,
    append_missing_occurrences,
    get_affected_parts,
    split_by_keys,
)
from airtally.sources.schemas import OTT_EVENTS
from airtally.sources.table import Table
from airtally.sources.workspace import cached, create_workspace

_BEACON_KEY = "ad_evnt_key"
_CURRENT_SCHEMA = {**OTT_EVENTS, "first_rcvd_ts": "timestamp"}
_WEEKLY_SCHEMA = {**OTT_EVENTS, "rcvd_week": "date"}
_PRECEDENCE_COLUMNS = [
    "rcvd_ts",
    *(name for name in OTT_EVENTS if name not in (_BEACON_KEY, "rcvd_ts")),
]


class BeaconStore:
    """A table with one row per beacon key, plus a quarantine table for beacons with a null key.

    The table is partitioned by the week each key was first received. Corrections arrive soon after
    the original beacon, so a merge typically rewrites only the latest one or two partitions.
    """

    def __init__(self, folder: Folder):
        self.table = Table(
            folder / "current",
            {**_CURRENT_SCHEMA, "first_week": "date"},
            ["first_week"],
        )
        self.quarantine = Table(folder / "quarantine", _WEEKLY_SCHEMA, ["rcvd_week"])

    def merge(self, beacons: DataFrame) -> None:
        """Upsert ``beacons`` in one batch per week received.

        The latest record per key is kept, with ties broken by the remaining columns in descending
        order. This makes merges idempotent and independent of batch order.
        """
        beacons_with_week = beacons.withColumn("rcvd_week", utc_week("rcvd_ts"))
        append_missing_occurrences(
            self.quarantine, beacons_with_week.where(F.col(_BEACON_KEY).isNull())
        )
        with create_workspace(beacons.sparkSession) as workspace:
            # Partition the input in a single pass to avoid a full scan per batch.
            batches = Table(workspace, _WEEKLY_SCHEMA, ["rcvd_week"])
            for part in batches.stage(
                beacons_with_week.where(F.col(_BEACON_KEY).isNotNull()), regroup=False
            ):
                self._merge_batch(batches.read([part]))

    def read(self) -> DataFrame:
        """Return the latest record for each beacon, with the time its key was first received."""
        return self.table.read().select(*_CURRENT_SCHEMA)

    def _merge_batch(self, batch: DataFrame) -> None:
        snapshot = self.table.snapshot()
        candidate_keys = filter_to_key_range(
            self.table.read(snapshot.parts), batch, _BEACON_KEY
        ).select(_BEACON_KEY, "first_week")
        with cached(
            candidate_keys.join(
                batch.select(_BEACON_KEY).distinct(), _BEACON_KEY, "left_semi"
            )
        ) as matched_keys:
            affected_parts = get_affected_parts(self.table, snapshot, matched_keys)
            matched_rows, unchanged_rows = split_by_keys(
                self.table.read(affected_parts), matched_keys.select(_BEACON_KEY)
            )
            staged_parts = self.table.stage(
                unchanged_rows.unionByName(_upsert_beacons(matched_rows, batch)),
                regroup=False,
            )
        self.table.commit(snapshot, add=staged_parts, drop=affected_parts)


def _upsert_beacons(existing_rows: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        batch.withColumn("first_rcvd_ts", F.col("rcvd_ts"))
        .unionByName(existing_rows, allowMissingColumns=True)
        .groupBy(_BEACON_KEY)
        .agg(
            F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
            F.min("first_rcvd_ts").alias("first_rcvd_ts"),
        )
        .select(
            _BEACON_KEY,
            "winner.*",
            "first_rcvd_ts",
            utc_week("first_rcvd_ts").alias("first_week"),
        )
    )
