"""Streaming jobs for impressions and exposures, using the same rules as the weekly load."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from airtally.functions.times import utc_week
from airtally.operators.clients import weekly_clients
from airtally.operators.history import VIEW_TIME
from airtally.operators.linear import linear_exposures, build_linear_lookups
from airtally.operators.ott import (
    distinct_impressions,
    ott_exposures,
    build_ott_lookups,
)
from airtally.sources.folders import Folder
from airtally.sources.merging import append_new_rows
from airtally.sources.schemas import SOURCE_TABLES, create_empty_df
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse
from airtally.streaming.job import MergingJob


class DeduplicationJob(MergingJob):
    """Applies ``transform`` to a feed and stores the deduplicated rows, however late a duplicate arrives.

    The table is partitioned by the week of ``time_col``, so a batch is compared only against the
    partitions it has rows in.
    """

    def __init__(
        self,
        folder: Folder,
        feed: str,
        transform: Callable[[DataFrame], DataFrame],
        time_col: str,
    ):
        super().__init__(folder)
        self.feeds = (feed,)
        self._transform = transform
        self._time = time_col
        schema = dict(
            transform(create_empty_df(folder.spark, SOURCE_TABLES[feed])).dtypes
        )
        self.table = Table(folder / "rows", {**schema, "week": "date"}, ["week"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(
            self.table,
            self._transform(batch_df).withColumn("week", utc_week(self._time)),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("week")


def ott_impressions_job(folder: Folder) -> DeduplicationJob:
    """Create a job that stores valid OTT impressions from the beacon feed."""
    return DeduplicationJob(folder, "ott_events", distinct_impressions, "evnt_utc_ts")


def linear_exposures_job(folder: Folder, warehouse: Warehouse) -> DeduplicationJob:
    """Create a job that stores linear exposures for tagged clients, using the warehouse as of job start."""
    lookups = build_linear_lookups(warehouse, warehouse.derived(weekly_clients))
    return DeduplicationJob(
        folder, "tuning_events", partial(linear_exposures, lookups=lookups), VIEW_TIME
    )


def ott_exposures_job(folder: Folder, warehouse: Warehouse) -> DeduplicationJob:
    """Create a job that stores OTT exposures for tagged clients, using the warehouse as of job start."""
    lookups = build_ott_lookups(warehouse, weekly_clients(warehouse))
    return DeduplicationJob(
        folder, "ott_events", partial(ott_exposures, lookups=lookups), VIEW_TIME
    )
