"""Subscriber address history as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.members import OPEN_END_DATE, is_known_key
from airtally.sources.folders import Folder
from airtally.sources.keyed_table import KeyedTable

_SUBSCRIBER_KEY = "sbsc_guid_key"
_VERSION_SCHEMA = {
    _SUBSCRIBER_KEY: "bigint",
    "eff_start_dt": "date",
    "eff_end_dt": "date",
    "zip_key": "bigint",
}


class AddressHistory:
    """Contiguous, non-overlapping address versions; each subscriber's latest version is open-ended.

    Each version also stores the dates of change records that repeated its ZIP. A backdated change
    between those dates ends at the next such record, so the result is independent of merge order.
    """

    def __init__(self, folder: Folder):
        self.table = KeyedTable(
            folder, {**_VERSION_SCHEMA, "change_dts": "array<date>"}, [_SUBSCRIBER_KEY]
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge change records, each setting a subscriber's ``zip_key`` as of ``eff_start_dt``.

        Records with nulls or an unknown subscriber are skipped. If a subscriber has several changes
        on one date, the highest ``zip_key`` is used.
        """
        non_null_changes = changes.select(
            _SUBSCRIBER_KEY, "eff_start_dt", "zip_key"
        ).dropna()
        self.table.update(
            non_null_changes.where(is_known_key(_SUBSCRIBER_KEY)), _merge_changes
        )

    def read(self) -> DataFrame:
        """Return one row per address version."""
        return self.table.read().select(*_VERSION_SCHEMA)


def _merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    existing_changes = stored.select(
        _SUBSCRIBER_KEY, F.explode("change_dts").alias("eff_start_dt"), "zip_key"
    )
    return _build_versions(existing_changes.unionByName(changes))


def _build_versions(changes: DataFrame) -> DataFrame:
    """Build SCD2 versions from change records.

    Changes are first deduplicated to one per subscriber per day to bound the window partition size.
    """
    change_window = Window.partitionBy(_SUBSCRIBER_KEY).orderBy("change_dt")
    version_window = Window.partitionBy(_SUBSCRIBER_KEY).orderBy("eff_start_dt")
    zip_changed = ~F.col("zip_key").eqNullSafe(F.lag("zip_key").over(change_window))
    version_end_date = F.date_sub(F.lead("eff_start_dt").over(version_window), 1)
    return (
        changes.groupBy(_SUBSCRIBER_KEY, F.col("eff_start_dt").alias("change_dt"))
        .agg(F.max("zip_key").alias("zip_key"))
        .withColumn("move_dt", F.when(zip_changed, F.col("change_dt")))
        .withColumn("eff_start_dt", F.max("move_dt").over(change_window))
        .groupBy(_SUBSCRIBER_KEY, "eff_start_dt", "zip_key")
        .agg(F.sort_array(F.collect_list("change_dt")).alias("change_dts"))
        .withColumn("eff_end_dt", F.coalesce(version_end_date, F.lit(OPEN_END_DATE)))
    )
