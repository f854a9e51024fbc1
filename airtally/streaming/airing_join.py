"""Streaming join of tuning events and as-run airings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.times import DAY, HOUR, to_micros, shift_timestamp, utc_date
from airtally.operators.dimensions import AIRING_KEY
from airtally.sources.folders import Folder
from airtally.sources.merging import compact, filter_to_key_range
from airtally.sources.table import Part, Snapshot, Table
from airtally.streaming.job import MergingJob

_TUNING_COLUMNS = (*AIRING_KEY, "sbsc_guid_key", "tuning_rcvd_ts")
_AIRING_COLUMNS = (*AIRING_KEY, "syscode", "airing_rcvd_ts")
_PAIR_COLUMNS = (
    "ad_evnt_key",
    "sbsc_guid_key",
    "tuning_rcvd_ts",
    "syscode",
    "airing_rcvd_ts",
)
_STORED_SCHEMA = {
    "ad_evnt_key": "bigint",
    "stn_key": "bigint",
    "ad_evnt_start_dt": "date",
    "sbsc_guid_key": "bigint",
    "tuning_rcvd_ts": "timestamp",
    "syscode": "bigint",
    "airing_rcvd_ts": "timestamp",
    "role": "int",
    "rcvd_dt": "date",
}
# Values of the role column: the two input feeds, then matched and unmatched output.
_TUNING, _AIRING, _PAIRED, _UNPAIRED = range(4)


class TuningAiringJoin(MergingJob):
    """Left-joins each tuning event to the as-run rows for its airing received within ``wait`` of it.

    There is no watermark, so late rows are never dropped and a feed never has to be closed. Unmatched
    events are written immediately and retracted if a match arrives. Both feeds are partitioned by
    arrival date, and a batch reads only the partitions within ``wait`` of its own dates. The joins are
    regular batch joins, so Spark can split a skewed airing key across tasks. Each batch is published
    in a single commit.
    """

    feeds = ("tuning_events", "ad_airings")

    def __init__(self, folder: Folder, wait: timedelta = 72 * HOUR):
        super().__init__(folder)
        self.wait = wait
        self.table = Table(folder / "rows", _STORED_SCHEMA, ["role", "rcvd_dt"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.table.snapshot()
        if snapshot.progress.get("batch_id") == batch_id:
            return
        new_parts = self._staged(batch_df)
        new_tuning_df = self._rows(new_parts, _TUNING).select(*_TUNING_COLUMNS)
        new_airings_df = self._rows(new_parts, _AIRING).select(*_AIRING_COLUMNS)
        parts_near_tuning, parts_near_airings = (
            self._near(snapshot, new_parts, role) for role in (_TUNING, _AIRING)
        )
        existing_tuning_df = filter_to_key_range(
            self._rows(parts_near_airings, _TUNING), new_airings_df, "ad_evnt_key"
        ).select(*_TUNING_COLUMNS)
        candidate_airings_df = (
            self._rows(parts_near_tuning, _AIRING)
            .select(*_AIRING_COLUMNS)
            .union(new_airings_df)
        )

        newly_matched_df = self._joined(
            self._rows(parts_near_airings, _UNPAIRED).select(
                *_TUNING_COLUMNS, "rcvd_dt"
            ),
            new_airings_df,
            "left_semi",
        )
        affected_dates = {
            row.rcvd_dt
            for row in newly_matched_df.select("rcvd_dt").distinct().collect()
        }
        stale_parts = snapshot.where(
            lambda part: part["role"] == _UNPAIRED and part["rcvd_dt"] in affected_dates
        )
        output_df = (
            self._joined(new_tuning_df, candidate_airings_df, "left")
            .union(self._joined(existing_tuning_df, new_airings_df, "inner"))
            .unionByName(
                self._joined(
                    self.table.read(stale_parts).select(*_TUNING_COLUMNS),
                    new_airings_df,
                    "left_anti",
                ),
                True,
            )
            .withColumn(
                "role",
                F.when(F.col("airing_rcvd_ts").isNull(), _UNPAIRED).otherwise(_PAIRED),
            )
        )
        self.table.commit(
            snapshot,
            add=[*new_parts, *self._staged(output_df)],
            drop=stale_parts,
            progress={"batch_id": batch_id},
        )
        compact(self.table)

    def read(self) -> DataFrame:
        return self._rows(self.table.snapshot().parts, _PAIRED, _UNPAIRED).select(
            *_PAIR_COLUMNS
        )

    def read_settled(self) -> DataFrame:
        """Return matched rows, plus unmatched events whose join window ended before the latest as-run arrival."""
        latest_airing_rcvd_ts = (
            self._rows(self.table.snapshot().parts, _AIRING)
            .agg(F.max("airing_rcvd_ts"))
            .scalar()
        )
        return self.read().where(
            F.col("airing_rcvd_ts").isNotNull()
            | (shift_timestamp("tuning_rcvd_ts", self.wait) < latest_airing_rcvd_ts)
        )

    def _writer(
        self, tuning_stream: DataFrame, airings_stream: DataFrame
    ) -> DataStreamWriter:
        tuning_df = tuning_stream.withColumnRenamed(
            "rcvd_ts", "tuning_rcvd_ts"
        ).withColumn("role", F.lit(_TUNING))
        airings_df = airings_stream.withColumnRenamed(
            "rcvd_ts", "airing_rcvd_ts"
        ).withColumn("role", F.lit(_AIRING))
        return super()._writer(
            tuning_df.select(*_TUNING_COLUMNS, "role").unionByName(
                airings_df.select(*_AIRING_COLUMNS, "role"), True
            )
        )

    def _joined(
        self, tuning_df: DataFrame, airings_df: DataFrame, how: str
    ) -> DataFrame:
        key_aliases = {name: f"aired_{name}" for name in AIRING_KEY}
        arrival_gap_micros = F.abs(
            F.unix_micros("airing_rcvd_ts") - F.unix_micros("tuning_rcvd_ts")
        )
        conditions = [
            arrival_gap_micros <= to_micros(self.wait),
            *(F.col(name) == F.col(alias) for name, alias in key_aliases.items()),
        ]
        return tuning_df.join(
            airings_df.withColumnsRenamed(key_aliases), conditions, how
        ).drop(*key_aliases.values())

    def _staged(self, df: DataFrame) -> list[Part]:
        dated_df = df.withColumn(
            "rcvd_dt", utc_date(F.coalesce("tuning_rcvd_ts", "airing_rcvd_ts"))
        )
        return self.table.stage(dated_df)

    def _rows(self, parts: list[Part], *roles: int) -> DataFrame:
        return self.table.read(part for part in parts if part["role"] in roles)

    def _near(self, snapshot: Snapshot, new_parts: list[Part], role: int) -> list[Part]:
        """Return the stored parts whose date partition could contain a match for the new rows of ``role``."""
        window_days = -(-self.wait // DAY)
        batch_dates = {
            part["rcvd_dt"] for part in new_parts if part["role"] == role
        } - {None}
        candidate_ordinals = {
            day.toordinal() + offset
            for day in batch_dates
            for offset in range(-window_days, window_days + 1)
        }
        return snapshot.where(
            lambda part: part["rcvd_dt"] is not None
            and part["rcvd_dt"].toordinal() in candidate_ordinals
        )
