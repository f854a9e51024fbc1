"""A ledger of exposures, deduplicated across overlapping loads."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.shares import SHARE_TYPE
from airtally.functions.times import utc_week
from airtally.operators.history import EXPOSURE_KEY, VIEW_TIME, select_load
from airtally.sources.folders import Folder
from airtally.sources.schemas import EXTRACT
from airtally.sources.table import Table

_CONTRIBUTION_COLUMN = "impression_contribution"
_LEDGER_SCHEMA = {
    **{name: EXTRACT[name] for name in EXPOSURE_KEY},
    "first_seq": "bigint",
    "last_seq": "bigint",
    "load_cnt": "bigint",
    _CONTRIBUTION_COLUMN: SHARE_TYPE,
}


class ExposureLedger:
    """Exposure ledger, partitioned by viewing week so a merge rewrites only the weeks in the load."""

    def __init__(self, folder: Folder):
        self.table = Table(
            folder, {**_LEDGER_SCHEMA, "view_week": "date"}, ["view_week"]
        )

    def merge_loads(self, extract: DataFrame) -> list[int]:
        """Merge loads newer than the last checkpoint, in order, and return their sequences.

        Each load is committed atomically with its checkpoint, so a restart never double-counts a load.
        """
        last_sequence = self.table.snapshot().progress.get("last_sequence")
        is_pending = (
            F.col("ld_seq_nbr").isNotNull()
            if last_sequence is None
            else F.col("ld_seq_nbr") > last_sequence
        )
        pending_rows = extract.where(is_pending).withColumn(
            "view_week", utc_week(VIEW_TIME)
        )
        weeks_by_load = defaultdict(set)
        for sequence, week in (
            pending_rows.select("ld_seq_nbr", "view_week").distinct().collect()
        ):
            weeks_by_load[sequence].add(week)
        for sequence, weeks in sorted(weeks_by_load.items()):
            self._merge_load(select_load(pending_rows, sequence), sequence, weeks)
        return sorted(weeks_by_load)

    def read(self) -> DataFrame:
        """Return one row per exposure with its first and last load, load count and latest contribution."""
        return self.table.read().select(*_LEDGER_SCHEMA)

    def _merge_load(
        self, load_rows: DataFrame, sequence: int, weeks: set[date | None]
    ) -> None:
        snapshot = self.table.snapshot()
        affected_parts = snapshot.where(lambda part: part["view_week"] in weeks)
        incoming_rows = load_rows.select(
            *EXPOSURE_KEY,
            "view_week",
            "ld_seq_nbr",
            F.col(_CONTRIBUTION_COLUMN).alias("new_share"),
        )
        # Each group has at most one existing ledger row. This is null for groups with no incoming rows.
        incoming_sequence = F.max("ld_seq_nbr")
        merged_rows = (
            self.table.read(affected_parts)
            .unionByName(incoming_rows, allowMissingColumns=True)
            .groupBy(*EXPOSURE_KEY, "view_week")
            .agg(
                F.coalesce(F.max("first_seq"), incoming_sequence).alias("first_seq"),
                F.coalesce(incoming_sequence, F.max("last_seq")).alias("last_seq"),
                (
                    F.zeroifnull(F.max("load_cnt"))
                    + incoming_sequence.isNotNull().cast("int")
                ).alias("load_cnt"),
                F.nvl2(
                    incoming_sequence, F.max("new_share"), F.max(_CONTRIBUTION_COLUMN)
                ).alias(_CONTRIBUTION_COLUMN),
            )
        )
        staged_parts = self.table.stage(merged_rows, regroup=False)
        self.table.commit(
            snapshot,
            add=staged_parts,
            drop=affected_parts,
            progress={"last_sequence": sequence},
        )
