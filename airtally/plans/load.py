"""Weekly and on-demand loads of the extract table.

A load has two phases. *Staging* computes the new rows and writes them without exposing them to readers.
*Publishing* is a small atomic commit that drops partitions with the same sequence or an expired date
and adds the staged rows. An interrupted load leaves the table unchanged, and loads can run concurrently.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airtally.config import STANDARD_OPTIONS, DateRange, LoadOptions, RunStamp
from airtally.functions.digests import multiset_digest
from airtally.operators.clients import count_client_rows
from airtally.operators.extract import Load
from airtally.plans.extract_table import ExtractTable, dates_to_expire, load_record_name
from airtally.sources.client_file import read_client_file
from airtally.sources.table import CommitConflictError, Part, Snapshot
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load, stored in the table's progress metadata as its completion record."""

    stamp: RunStamp
    dates: DateRange | None
    client_rows: int
    linear_rows: int
    streaming_rows: int
    expired_dates: tuple[date, ...] = ()

    def as_record(self) -> dict:
        """Return the row counts and expired dates as a JSON-serializable dict."""
        return {
            "client_rows": self.client_rows,
            "linear_rows": self.linear_rows,
            "streaming_rows": self.streaming_rows,
            "expired_dates": [day.isoformat() for day in self.expired_dates],
        }


@dataclass(frozen=True)
class StagedLoad:
    """A load that has been written to storage but not yet committed."""

    table: ExtractTable
    base: Snapshot
    parts: list[Part]
    history_limit: int
    identity: dict
    report: LoadReport


def run_weekly_load(
    warehouse: Warehouse,
    table: ExtractTable,
    stamp: RunStamp,
    options: LoadOptions = STANDARD_OPTIONS,
) -> LoadReport | None:
    """Load the last two complete weeks for clients tagged in the CRM."""
    with warehouse.for_one_job() as job_warehouse:
        return run_load(Load.weekly(job_warehouse, stamp, options), table)


def run_on_demand_load(
    warehouse: Warehouse,
    table: ExtractTable,
    client_file: str,
    date_range: DateRange,
    stamp: RunStamp,
    options: LoadOptions = STANDARD_OPTIONS,
) -> LoadReport | None:
    """Load the given date range for the customer numbers in ``client_file``."""
    entries = read_client_file(warehouse.spark, client_file)
    with warehouse.for_one_job() as job_warehouse:
        return run_load(
            Load.on_demand(job_warehouse, entries, date_range, stamp, options), table
        )


def run_load(load: Load, table: ExtractTable) -> LoadReport | None:
    """Stage and publish ``load``, or return ``None`` if the same run is already published.

    The stamp, dates, options and requested customer numbers form an idempotency key, so retrying a run
    that failed after its commit is a no-op. A run with a different key overwrites its load sequence.
    """
    idempotency_key = _identity(load)
    if _already_published(table.snapshot(), load.stamp, idempotency_key):
        return None
    return publish_load(_stage(load, table, idempotency_key))


def backfill_weekly_loads(
    warehouse: Warehouse,
    table: ExtractTable,
    stamps: Iterable[RunStamp],
    options: LoadOptions = STANDARD_OPTIONS,
    max_loads: int | None = None,
) -> list[LoadReport]:
    """Run up to ``max_loads`` pending weekly loads, oldest first."""
    completed_loads = table.snapshot().progress

    def is_completed(stamp: RunStamp) -> bool:
        record = completed_loads.get(load_record_name(stamp.sequence), {})
        return record.get("run_date") == stamp.run_date.isoformat()

    sorted_stamps = sorted(stamps, key=lambda stamp: (stamp.run_date, stamp.sequence))
    pending_stamps = [stamp for stamp in sorted_stamps if not is_completed(stamp)][
        :max_loads
    ]
    with warehouse.for_one_job() as job_warehouse:
        reports = [
            run_weekly_load(job_warehouse, table, stamp, options)
            for stamp in pending_stamps
        ]
    return [report for report in reports if report]


def stage_load(load: Load, table: ExtractTable) -> StagedLoad:
    """Log the load's scope and expiring dates, then write its rows without committing them."""
    return _stage(load, table, _identity(load))


def publish_load(staged: StagedLoad) -> LoadReport | None:
    """Commit a staged load, or return ``None`` if another attempt already published the same run.

    Uses optimistic concurrency: on a commit conflict, the partitions to drop are recomputed from the
    latest snapshot and the commit is retried. The result is equivalent to running the jobs serially.
    """
    snapshot = staged.base
    while not _already_published(snapshot, staged.report.stamp, staged.identity):
        try:
            return _commit_on_snapshot(snapshot, staged)
        except CommitConflictError:
            snapshot = staged.table.snapshot()
    staged.table.discard(staged.parts)
    return None


def _stage(load: Load, table: ExtractTable, idempotency_key: dict) -> StagedLoad:
    snapshot = table.snapshot()
    history_limit = load.options.history_limit
    client_row_count = count_client_rows(load.clients).first().client_rows
    log.log(
        logging.INFO if client_row_count else logging.WARNING,
        "starting load %d: %d client rows, event dates %s, expiring dates %s",
        load.stamp.sequence,
        client_row_count,
        idempotency_key["dates"],
        [day.isoformat() for day in dates_to_expire(snapshot, history_limit)],
    )

    def stage_product(build_rows: Callable[[], DataFrame]) -> tuple[list[Part], int]:
        observation = Observation()
        observed_rows = build_rows().observe(observation, F.count("*").alias("rows"))
        # observe() hides constants from the optimizer, so re-add the partition columns as literals.
        # Otherwise Spark would sort all rows by partition even though there is only one.
        partition_values = {
            "process_dt": F.lit(load.stamp.run_date),
            "ld_seq_nbr": F.lit(load.stamp.sequence),
        }
        return (
            table.stage(observed_rows.withColumns(partition_values), regroup=False),
            observation.get["rows"],
        )

    with load.warehouse.for_one_job() as job_warehouse:
        job_load = replace(load, warehouse=job_warehouse)
        (linear_parts, linear_row_count), (streaming_parts, streaming_row_count) = (
            run_concurrently(
                job_warehouse.spark,
                lambda: stage_product(job_load.linear_rows),
                lambda: stage_product(job_load.streaming_rows),
            )
        )
    report = LoadReport(
        load.stamp, load.dates, client_row_count, linear_row_count, streaming_row_count
    )
    return StagedLoad(
        table,
        snapshot,
        [*linear_parts, *streaming_parts],
        history_limit,
        idempotency_key,
        report,
    )


def _commit_on_snapshot(snapshot: Snapshot, staged: StagedLoad) -> LoadReport:
    sequence = staged.report.stamp.sequence
    # Dates are ranked before any deletes, so the load being replaced still counts toward retention.
    expired_dates = dates_to_expire(snapshot, staged.history_limit)
    report = replace(staged.report, expired_dates=tuple(expired_dates))
    staged.table.commit(
        snapshot,
        add=staged.parts,
        drop=snapshot.where(
            lambda part: part["ld_seq_nbr"] == sequence
            or part["process_dt"] in expired_dates
        ),
        progress={
            **snapshot.progress,
            load_record_name(sequence): staged.identity | report.as_record(),
        },
    )
    log.info("published load %d: %s", sequence, report.as_record())
    return report


def _already_published(
    snapshot: Snapshot, stamp: RunStamp, idempotency_key: dict
) -> bool:
    record = snapshot.progress.get(load_record_name(stamp.sequence), {})
    is_same_run = all(
        record.get(name) == value for name, value in idempotency_key.items()
    )
    if is_same_run:
        log.warning(
            "load %d of %s is already published", stamp.sequence, stamp.load_time
        )
    return is_same_run


def _identity(load: Load) -> dict:
    """Build an idempotency key from the run parameters, ignoring client list order and duplicates."""
    return {
        "run_date": load.stamp.run_date.isoformat(),
        "load_time": load.stamp.load_time.isoformat(),
        "dates": load.dates
        and [load.dates.start.isoformat(), load.dates.end.isoformat()],
        "options": asdict(load.options),
        "requested": (
            None
            if load.requested is None
            else load.requested.agg(multiset_digest("cust_nbr")).first()[0]
        ),
    }
