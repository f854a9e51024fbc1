"""Ingest raw tuning events by event date, quarantining invalid and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import except_all
from airtally.functions.labels import first_matching_label
from airtally.functions.members import is_known_key
from airtally.sources.folders import Folder
from airtally.sources.schemas import TUNING_EVENTS
from airtally.sources.table import Part, Table

EVENT_DATE = "ad_evnt_start_dt"

_KEY_COLUMNS = (
    "ad_evnt_key",
    "cust_key",
    "ord_nbr",
    "regn_nm",
    "stn_key",
    "spot_key",
    "dma_cd_key",
)
_TIME_COLUMNS = (
    EVENT_DATE,
    *(name for name, dtype in TUNING_EVENTS.items() if dtype == "timestamp"),
)
_CONTENT_COLUMNS = [name for name in TUNING_EVENTS if name != "rcvd_ts"]


class TuningLanding:
    """Accepted and quarantined tuning events, stored in one table so both are committed atomically."""

    def __init__(self, folder: Folder):
        schema = {
            **TUNING_EVENTS,
            "status": "string",
            "arrivals": "bigint",
            "quarantined": "int",
        }
        self.table = Table(folder, schema, ["quarantined", EVENT_DATE])

    def land(self, raw_events: DataFrame) -> None:
        """Merge raw events, including late-arriving ones, into their event date partitions.

        Rows that are already stored (matching on all columns, including ``rcvd_ts``) are not added
        again, so ingestion is idempotent. Only partitions for the input dates are read and rewritten.
        """
        snapshot = self.table.snapshot()
        events = raw_events.select(*TUNING_EVENTS)
        event_dates = (
            {row[0] for row in events.select(EVENT_DATE).distinct().collect()}
            if snapshot.parts
            else ()
        )
        if affected_parts := snapshot.where(
            lambda part: part[EVENT_DATE] in event_dates
        ):
            existing_events = self.table.read(affected_parts).select(*TUNING_EVENTS)
            events = existing_events.union(except_all(events, existing_events))
        self.table.commit(snapshot, add=self._sorted_out(events), drop=affected_parts)

    def accepted(self) -> DataFrame:
        """Return valid, deduplicated events, with the number of times received in ``arrivals``."""
        return (
            self.table.read()
            .where("quarantined = 0")
            .select(*TUNING_EVENTS, "arrivals")
        )

    def quarantine(self) -> DataFrame:
        """Return rejected rows with all source columns and the rejection reason in ``status``."""
        return (
            self.table.read().where("quarantined = 1").select(*TUNING_EVENTS, "status")
        )

    def summary(self) -> DataFrame:
        """Return the row count and latest received timestamp per event date and status."""
        grouped = self.table.read().groupBy(EVENT_DATE, "status")
        return grouped.agg(
            F.count("*").alias("row_cnt"), F.max("rcvd_ts").alias("last_rcvd_ts")
        )

    def _sorted_out(self, events: DataFrame) -> list[Part]:
        """Stage the earliest copy of each valid event as accepted and all other rows as quarantined.

        Deduplication aggregates instead of ranking, so heavily duplicated events stay cheap to process.
        """
        events_with_status = events.withColumn("status", _rejection_reason())
        valid_events = events_with_status.where(F.col("status").isNull()).select(
            *TUNING_EVENTS
        )
        deduplicated = valid_events.groupBy(*_CONTENT_COLUMNS).agg(
            F.min("rcvd_ts").alias("rcvd_ts"), F.count("*").alias("arrivals")
        )
        accepted_parts = self.table.stage(
            deduplicated.withColumns(
                {"status": F.lit("accepted"), "quarantined": F.lit(0)}
            )
        )

        accepted_with_duplicates = (
            self.table.read(accepted_parts)
            .where(F.col("arrivals") > 1)
            .select(*TUNING_EVENTS)
        )
        duplicates = except_all(
            valid_events.join(accepted_with_duplicates, _CONTENT_COLUMNS, "left_semi"),
            accepted_with_duplicates,
        ).withColumn("status", F.lit("repeat"))
        rejected_events = events_with_status.where(
            F.col("status").isNotNull()
        ).unionByName(duplicates)
        return [
            *accepted_parts,
            *self.table.stage(
                rejected_events.withColumns(
                    {"arrivals": F.lit(None), "quarantined": F.lit(1)}
                )
            ),
        ]


def _rejection_reason() -> Column:
    def any_null(columns: tuple[str, ...]) -> Column:
        return F.greatest(*(F.col(name).isNull() for name in columns))

    return first_matching_label(
        {
            "no_key": any_null(_KEY_COLUMNS),
            "unknown_subscriber": ~is_known_key("sbsc_guid_key"),
            "no_time": any_null(_TIME_COLUMNS),
            "bad_length": F.col("spot_lgth").isNull() | (F.col("spot_lgth") < 1),
            "reversed": F.col("ad_tuning_evnt_end_ts")
            < F.col("ad_tuning_evnt_start_ts"),
        }
    )
