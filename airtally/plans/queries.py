"""Named queries that run a job in a sandbox against the source tables in ``data_dir``.

Each query runs the real job on isolated tables in the session's shared folder, then reads back and
returns the output. The source tables and any live extract table are not modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import defaults
from airtally.config import DateRange, RunStamp
from airtally.operators.extract import Load
from airtally.plans import extract_table, load, unload
from airtally.plans.address_history import AddressHistory
from airtally.plans.beacon_store import BeaconStore
from airtally.plans.extract_table import ExtractTable
from airtally.plans.landing import TuningLanding
from airtally.plans.ledger import ExposureLedger
from airtally.sources.client_file import export_requests, read_client_file
from airtally.sources.csv_format import format_csv_record
from airtally.sources.delivery_files import read_delivery
from airtally.sources.schemas import DELIVERY
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import create_workspace, run_concurrently


def weekly_exposure_load(
    spark: SparkSession, data_dir: str, stamp: RunStamp = defaults.WEEKLY_RUN
) -> DataFrame:
    """Run the weekly load and return the extract table."""
    warehouse, table = _create_sandbox(spark, data_dir)
    load.run_weekly_load(warehouse, table, stamp)
    return table.read()


def ondemand_exposure_load(
    spark: SparkSession,
    data_dir: str,
    client_file: str | None = None,
    dates: DateRange = defaults.ON_DEMAND_DATES,
    stamp: RunStamp = defaults.ON_DEMAND_RELOAD,
) -> DataFrame:
    """Run an on-demand load and return the extract table. Defaults to the clients requested in the CRM."""
    warehouse, table = _create_sandbox(spark, data_dir)
    with warehouse.for_one_job() as sources:
        load.run_on_demand_load(
            sources, table, client_file or export_requests(sources), dates, stamp
        )
    return table.read()


def weekly_load_and_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job end to end and return the rows delivered to the partner."""
    warehouse, table = _create_sandbox(spark, data_dir)
    with warehouse.for_one_job() as sources:
        weekly_load = Load.weekly(sources, defaults.WEEKLY_RUN)
        return read_delivery(
            unload.load_and_deliver(weekly_load, table, create_workspace(spark))
        )


def ondemand_load_and_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the on-demand job end to end and return the rows delivered to the partner."""
    warehouse, table = _create_sandbox(spark, data_dir)
    with warehouse.for_one_job() as sources:
        on_demand_load = _build_on_demand_load(
            sources, defaults.ON_DEMAND_DELIVERY_DATES
        )
        return read_delivery(
            unload.load_and_deliver(on_demand_load, table, create_workspace(spark))
        )


def weekly_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a weekly load before its commit, restart it and return the extract table."""
    warehouse, table = _create_sandbox(spark, data_dir)
    with warehouse.for_one_job() as sources:
        uncommitted_load = load.stage_load(
            Load.weekly(sources, defaults.WEEKLY_RUN), table
        )
    reopened = ExtractTable(table.folder)
    if reopened.snapshot() != uncommitted_load.base:
        raise RuntimeError("a load that did not finish has changed the extract table")
    load.run_weekly_load(
        Warehouse.from_folder(spark, data_dir), reopened, defaults.WEEKLY_RUN
    )
    return reopened.read()


def weekly_load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly load twice on the same day and return the extract table."""
    warehouse, table = _create_sandbox(spark, data_dir)
    for stamp in (defaults.WEEKLY_RUN, defaults.WEEKLY_RERUN):
        load.run_weekly_load(warehouse, table, stamp)
    return table.read()


def weekly_load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three weeks, stopping and resuming after the second, and return the extract table."""
    warehouse, table = _create_sandbox(spark, data_dir)
    load.backfill_weekly_loads(
        warehouse, table, defaults.MISSED_WEEKLY_RUNS, max_loads=2
    )
    reopened = ExtractTable(table.folder)
    load.backfill_weekly_loads(warehouse, reopened, defaults.MISSED_WEEKLY_RUNS)
    return reopened.read()


def concurrent_load_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract table after concurrent weekly and on-demand loads, committing the weekly first."""
    warehouse, table = _create_sandbox(spark, data_dir)

    def stage(job: Load) -> load.StagedLoad:
        return load.stage_load(job, ExtractTable(table.folder))

    with warehouse.for_one_job() as sources:
        for staged in run_concurrently(
            spark,
            lambda: stage(Load.weekly(sources, defaults.WEEKLY_RUN)),
            lambda: stage(_build_on_demand_load(sources, defaults.ON_DEMAND_DATES)),
        ):
            load.publish_load(staged)
    return table.read()


def expire_history(
    spark: SparkSession, data_dir: str, history_limit: int = defaults.HISTORY_LIMIT
) -> DataFrame:
    """Expire old process dates and return the extract table."""
    _, table = _create_sandbox(spark, data_dir)
    extract_table.expire_history(table, history_limit)
    return table.read()


def load_rollback(
    spark: SparkSession, data_dir: str, sequence: int = defaults.ROLLBACK_SEQUENCE
) -> DataFrame:
    """Roll back one load and return the extract table."""
    _, table = _create_sandbox(spark, data_dir)
    extract_table.roll_back(table, sequence)
    return table.read()


def retired_household_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge household ids that are no longer current and return the extract table."""
    warehouse, table = _create_sandbox(spark, data_dir)
    extract_table.purge_retired_households(table, warehouse.xref)
    return table.read()


def latest_load_unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the latest load and return the delivered rows."""
    history = Warehouse.from_folder(spark, data_dir).history
    return read_delivery(unload.unload(history, create_workspace(spark)))


def enclosed_text_unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the latest load with every text field quoted and return the CSV records."""
    history = Warehouse.from_folder(spark, data_dir).history
    delivery = unload.unload(history, create_workspace(spark), enclose_text=True)
    return read_delivery(delivery).select(
        format_csv_record(DELIVERY, enclose_text=True).alias("record")
    )


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deliver the latest load; return delivered rows plus quarantined rows with their errors."""
    workspace = create_workspace(spark)
    quarantine = unload.rejected_rows_table(workspace / "quarantine")
    history = Warehouse.from_folder(spark, data_dir).history
    delivery = unload.unload_validated(history, workspace / "outbox", quarantine)
    return read_delivery(delivery).unionByName(
        quarantine.read(), allowMissingColumns=True
    )


def load_redelivery_by_day(
    spark: SparkSession, data_dir: str, sequence: int = defaults.REDELIVERY_SEQUENCE
) -> DataFrame:
    """Redeliver an earlier load, partitioned by product and day, and return its manifest."""
    history = Warehouse.from_folder(spark, data_dir).history
    return unload.read_manifest(
        unload.redeliver_by_day(history, sequence, create_workspace(spark))
    )


def tuning_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tuning events and return per-date counts of accepted rows and of each rejection reason."""
    landing = TuningLanding(create_workspace(spark))
    landing.land(Warehouse.from_folder(spark, data_dir).tuning_events)
    return landing.summary()


def ott_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the beacon log in weekly batches and return the current row for each beacon."""
    store = BeaconStore(create_workspace(spark))
    store.merge(Warehouse.from_folder(spark, data_dir).beacons)
    return store.read()


def subscriber_address_merge(
    spark: SparkSession, data_dir: str, merge_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Load address changes before ``merge_from``, merge the rest incrementally and return all versions."""
    changes = Warehouse.from_folder(spark, data_dir).addresses
    is_initial = F.col("eff_start_dt") < F.lit(merge_from)
    addresses = AddressHistory(create_workspace(spark))
    addresses.merge(changes.where(is_initial))
    addresses.merge(changes.where(~is_initial))
    return addresses.read()


def exposure_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all loads into the exposure ledger and return it."""
    ledger = ExposureLedger(create_workspace(spark))
    ledger.merge_loads(Warehouse.from_folder(spark, data_dir).history)
    return ledger.read()


def _create_sandbox(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, ExtractTable]:
    """Return the source warehouse and an isolated extract table seeded with its history."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    table = ExtractTable(create_workspace(spark))
    extract_table.import_history(table, warehouse.history)
    return warehouse, table


def _build_on_demand_load(warehouse: Warehouse, dates: DateRange) -> Load:
    entries = read_client_file(warehouse.spark, export_requests(warehouse))
    return Load.on_demand(warehouse, entries, dates, defaults.ON_DEMAND_RUN)
