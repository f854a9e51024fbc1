"""Hourly impression counts per advertiser, corrected when late beacons arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.times import (
    DAY,
    HOUR,
    shift_timestamp,
    time_bucket_start,
    utc_week,
)
from airtally.operators.ott import filter_valid_impressions
from airtally.sources.folders import Folder
from airtally.sources.merging import append_new_rows, get_affected_parts, upsert
from airtally.sources.table import Table
from airtally.sources.workspace import cached
from airtally.streaming.job import MergingJob

LATENESS_THRESHOLD = DAY

_HOUR_KEY_SCHEMA = {"advtsr_key": "bigint", "hour_start": "timestamp"}
_IMPRESSION_SCHEMA = {"ad_evnt_key": "bigint", "evnt_utc_ts": "timestamp"}
_COUNTS_SCHEMA = {"impressions": "bigint", "late_impressions": "bigint"}


class HourlyDelivery(MergingJob):
    """Stores the impressions seen so far and recomputes counts for the hours each batch affects.

    An impression is late unless at least one of its beacons arrived within a day.
    """

    feeds = ("ott_events",)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        seen_schema = {
            **_HOUR_KEY_SCHEMA,
            **_IMPRESSION_SCHEMA,
            "late": "boolean",
            "week": "date",
        }
        self.seen = Table(folder / "seen", seen_schema, ["week"])
        self.hours = Table(
            folder / "hours",
            {**_HOUR_KEY_SCHEMA, **_COUNTS_SCHEMA, "week": "date"},
            ["week"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        derived_columns = {
            "hour_start": time_bucket_start("evnt_utc_ts", HOUR),
            "late": F.col("rcvd_ts")
            > shift_timestamp("evnt_utc_ts", LATENESS_THRESHOLD),
            "week": utc_week("evnt_utc_ts"),
        }
        impressions_df = filter_valid_impressions(batch_df).dropna(
            subset=["advtsr_key", *_IMPRESSION_SCHEMA]
        )
        with cached(
            impressions_df.withColumns(derived_columns)
            .select(*self.seen.layout)
            .distinct()
        ) as incoming_df:
            append_new_rows(self.seen, incoming_df)
            counts_df = (
                self.seen.read(
                    get_affected_parts(self.seen, self.seen.snapshot(), incoming_df)
                )
                .join(
                    incoming_df.select(*_HOUR_KEY_SCHEMA).distinct(),
                    list(_HOUR_KEY_SCHEMA),
                    "left_semi",
                )
                .groupBy(*_HOUR_KEY_SCHEMA, "week", *_IMPRESSION_SCHEMA)
                .agg(F.bool_and("late").alias("late"))
                .groupBy(*_HOUR_KEY_SCHEMA, "week")
                .agg(
                    F.count("*").alias("impressions"),
                    F.count_if("late").alias("late_impressions"),
                )
            )
            upsert(self.hours, counts_df, list(_HOUR_KEY_SCHEMA))

    def read(self) -> DataFrame:
        return self.hours.read().drop("week")
