"""Running count of distinct airings viewed per customer and household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.members import has_household
from airtally.operators.subscribers import linear_households
from airtally.sources.folders import Folder
from airtally.sources.keyed_table import KeyedTable
from airtally.sources.merging import compact, filter_to_key_range, get_affected_parts
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import cached
from airtally.streaming.job import MergingJob

_HOUSEHOLD_KEY_SCHEMA = {"cust_key": "bigint", "bgid": "string"}
_VIEW_SCHEMA = {**_HOUSEHOLD_KEY_SCHEMA, "ad_evnt_key": "bigint"}
_TOTALS_SCHEMA = {
    **_HOUSEHOLD_KEY_SCHEMA,
    "airings": "bigint",
    "first_ts": "timestamp",
    "last_ts": "timestamp",
}
# Views are partitioned by airing key range (the "shelf" column). Keys increase over time, so a batch
# touches few partitions, and a late view adds only one more.
_AIRINGS_PER_RUN, _SHELVES = 1 << 16, 256


class HouseholdFrequency(MergingJob):
    """Records the batch in which a household first viewed an airing and adds first views to its total.

    Both tables store their last committed batch ID, so replaying a batch is idempotent.
    """

    feeds = ("tuning_events",)

    def __init__(self, folder: Folder, warehouse: Warehouse):
        super().__init__(folder)
        self.seen = Table(
            folder / "seen",
            {**_VIEW_SCHEMA, "batch_id": "bigint", "shelf": "int"},
            ["shelf"],
        )
        self.totals = KeyedTable(
            folder / "totals", _TOTALS_SCHEMA, _HOUSEHOLD_KEY_SCHEMA
        )
        self._households = warehouse.derived(linear_households).where(has_household())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.storage.snapshot().progress.get("batch_id") == batch_id:
            return
        views_df = (
            batch_df.dropna(subset=["cust_key", "ad_evnt_key", "ad_evnt_start_ts"])
            .join(self._households, "sbsc_guid_key")
            .groupBy(*_VIEW_SCHEMA)
            .agg(
                F.min("ad_evnt_start_ts").alias("first_ts"),
                F.max("ad_evnt_start_ts").alias("last_ts"),
            )
            .withColumn(
                "shelf", F.expr(f"pmod(ad_evnt_key DIV {_AIRINGS_PER_RUN}, {_SHELVES})")
            )
        )
        with cached(views_df):
            first_views_df = self._first_views(views_df, batch_id).select(
                *_HOUSEHOLD_KEY_SCHEMA, F.lit(1).alias("airings")
            )
            updates_df = _merge_totals(
                views_df.withColumn("airings", F.lit(0)), first_views_df
            )
            self.totals.update(
                updates_df, _merge_totals, progress={"batch_id": batch_id}
            )
        compact(self.seen)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _first_views(self, views_df: DataFrame, batch_id: int) -> DataFrame:
        snapshot = self.seen.snapshot()
        affected_parts = get_affected_parts(self.seen, snapshot, views_df)
        if snapshot.progress.get("batch_id") == batch_id:
            return self.seen.read(affected_parts).where(F.col("batch_id") == batch_id)
        existing_df = filter_to_key_range(
            self.seen.read(affected_parts), views_df, "ad_evnt_key"
        )
        new_parts = self.seen.stage(
            views_df.join(existing_df, list(_VIEW_SCHEMA), "left_anti").withColumn(
                "batch_id", F.lit(batch_id)
            )
        )
        self.seen.commit(snapshot, add=new_parts, progress={"batch_id": batch_id})
        return self.seen.read(new_parts)


def _merge_totals(rows: DataFrame, other_rows: DataFrame) -> DataFrame:
    return (
        rows.unionByName(other_rows, allowMissingColumns=True)
        .groupBy(*_HOUSEHOLD_KEY_SCHEMA)
        .agg(
            F.sum("airings").alias("airings"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
