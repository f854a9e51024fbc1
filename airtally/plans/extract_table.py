"""The extract table and its retention, rollback and purge jobs.

The table is partitioned by process date and load sequence, so expiring a date or replacing a load
drops whole partitions, and an unload reads only the partitions of the load it delivers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary, enable_skew_join
from airtally.algorithms.star_join import fits_broadcast
from airtally.functions.members import has_household, is_current_xref
from airtally.operators.history import get_expiring_dates
from airtally.sources.folders import Folder
from airtally.sources.schemas import EXTRACT
from airtally.sources.table import Part, Snapshot, Table
from airtally.sources.workspace import measured


class UnknownLoadError(LookupError):
    """Raised when the requested load sequence is not in the extract table."""


class UnpurgedFolders(NamedTuple):
    """Folders outside the current snapshot that still contain rows for retired households."""

    # Replaced by later table versions. Delete these to complete the purge.
    superseded: list[str]
    # Staged by an interrupted or in-progress load. Rerun the purge if that load is later published.
    unpublished: list[str]


class ExtractTable(Table):
    """Table of exposures from recent loads. Its progress metadata tracks completed loads."""

    def __init__(self, folder: Folder):
        super().__init__(folder, EXTRACT, partition_by=("process_dt", "ld_seq_nbr"))

    def newest_sequence(self) -> int | None:
        """Return the highest load sequence, using only partition metadata."""
        return max(
            {part["ld_seq_nbr"] for part in self.snapshot().parts} - {None},
            default=None,
        )

    def read_load(self, sequence: int | None = None) -> DataFrame:
        """Read the load with the given sequence, defaulting to the highest sequence, if any.

        Raises ``UnknownLoadError`` if an explicitly requested sequence does not exist.
        """
        target_sequence = self.newest_sequence() if sequence is None else sequence
        parts = self.snapshot().where(
            lambda part: target_sequence is not None
            and part["ld_seq_nbr"] == target_sequence
        )
        if sequence is not None and not parts:
            raise UnknownLoadError(f"{self.folder} holds no load {sequence}")
        return self.read(parts)


def load_record_name(sequence: int) -> str:
    """Return the progress metadata key for a completed load."""
    return f"load {sequence}"


def dates_to_expire(snapshot: Snapshot, history_limit: int) -> list[date]:
    """Return the process dates in ``snapshot`` that fall outside the retention limit."""
    return get_expiring_dates(
        (part["process_dt"] for part in snapshot.parts), history_limit
    )


def import_history(table: ExtractTable, history: DataFrame) -> None:
    """Initialize a new extract table from historical loads."""
    if table.snapshot().version:
        raise ValueError(f"{table.folder} already holds an extract table")
    staged_parts = (
        table.stage(history, regroup=False)
        if fits_broadcast(history)
        else table.stage_copy(history)
    )
    table.commit(Snapshot(), add=staged_parts)


def expire_history(table: ExtractTable, history_limit: int) -> list[date]:
    """Drop partitions outside the retention limit and return their process dates."""
    snapshot = table.snapshot()
    expired_dates = dates_to_expire(snapshot, history_limit)
    if expired_dates:
        table.commit(
            snapshot,
            drop=snapshot.where(lambda part: part["process_dt"] in expired_dates),
        )
    return expired_dates


def roll_back(table: ExtractTable, sequence: int) -> None:
    """Drop a load's partitions and completion record so that it can be rerun."""
    snapshot = table.snapshot()
    parts_to_drop = snapshot.where(lambda part: part["ld_seq_nbr"] == sequence)
    progress = dict(snapshot.progress)
    if progress.pop(load_record_name(sequence), None) or parts_to_drop:
        table.commit(snapshot, drop=parts_to_drop, progress=progress)


def purge_retired_households(table: ExtractTable, xref: DataFrame) -> UnpurgedFolders:
    """Delete rows whose household ID is no longer current in ``xref``.

    Only affected partitions are rewritten. Superseded folders are deleted from storage if this run
    wrote them. The library never deletes files from earlier runs; instead, the unreferenced folders
    that still contain retired households are returned for their owner to delete.
    """
    current_ids = xref.where(is_current_xref()).select("bgid").distinct()

    def filter_retired(df: DataFrame) -> DataFrame:
        return join_summary(
            df.where(has_household()), current_ids, ["bgid"], "left_anti"
        )

    def find_affected_parts(parts: Sequence[Part]) -> list[Part]:
        unused_columns = set(table.layout) - {"bgid", *table.partition_by}
        return table.parts_with(
            parts, lambda df: filter_retired(df.drop(*unused_columns).distinct())
        )

    snapshot = table.snapshot()
    if affected_parts := find_affected_parts(snapshot.parts):
        existing_rows = table.read(affected_parts)
        with measured(
            filter_retired(existing_rows.select("bgid").distinct())
        ) as retired_ids:
            # Without a join hint, Spark shuffles every row before detecting that the ID set is small,
            # and each task then reads back the entire shuffle output of one scan task.
            hinted_ids = (
                F.broadcast(retired_ids)
                if fits_broadcast(retired_ids)
                else enable_skew_join(retired_ids, ["bgid"]).hint("merge")
            )
            retained_rows = existing_rows.join(hinted_ids, "bgid", "left_anti")
            table.commit(
                snapshot,
                add=table.stage(retained_rows, regroup=False),
                drop=affected_parts,
            )
    table.discard(table.superseded_parts())
    unreferenced_parts = (table.superseded_parts(), table.uncommitted_parts())
    return UnpurgedFolders(
        *(
            [table.path_of(part) for part in find_affected_parts(parts)]
            for parts in unreferenced_parts
        )
    )
