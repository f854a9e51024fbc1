"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from airtally.attribution.credits import CreditTable, compute_conversion_credits
from airtally.catalog import discover_queries
from airtally.config import (
    REPAIRED_MATCH,
    STANDARD_MATCH,
    STANDARD_OPTIONS,
    DateRange,
    LoadOptions,
    RunStamp,
)
from airtally.models import lookalikes
from airtally.operators.extract import Load
from airtally.plans import extract_table, load, reconcile, unload
from airtally.plans.address_history import AddressHistory
from airtally.plans.beacon_store import BeaconStore
from airtally.plans.extract_table import ExtractTable, UnknownLoadError
from airtally.plans.landing import TuningLanding
from airtally.plans.ledger import ExposureLedger
from airtally.quality.loads import audit_on_demand_load, audit_weekly_load
from airtally.session import build_session
from airtally.sources.client_file import read_client_file
from airtally.sources.delivery_files import DeliveryConflictError
from airtally.sources.folders import Folder
from airtally.sources.schemas import EXTRACT, create_empty_df
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import own_workspaces
from airtally.streaming import exposures
from airtally.streaming.airing_join import TuningAiringJoin
from airtally.streaming.delivery import ContinuousDelivery
from airtally.streaming.feeds import Feed
from airtally.streaming.frequency import HouseholdFrequency
from airtally.streaming.hourly import HourlyDelivery
from airtally.streaming.sessions import ViewingSessions

Command = Callable[[SparkSession, Namespace], int | None]

_FEED_ONLY_JOBS = {
    "ott-impressions": exposures.ott_impressions_job,
    "airing-join": TuningAiringJoin,
    "hourly-delivery": HourlyDelivery,
    "viewing-sessions": ViewingSessions,
    "delivery": ContinuousDelivery,
}
_WAREHOUSE_JOBS = {
    "linear-exposures": exposures.linear_exposures_job,
    "ott-exposures": exposures.ott_exposures_job,
    "household-frequency": HouseholdFrequency,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_sequence_pair(text: str) -> tuple[int, str]:
    sequence, value = text.split("=", 1)
    return int(sequence), value


_ARGUMENTS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see docs/queries.md",
    },
    "job": {"choices": sorted({**_FEED_ONLY_JOBS, **_WAREHOUSE_JOBS})},
    "--sources": {"help": "folder of the source tables, or catalog:DATABASE"},
    "--extract": {"help": "folder of the extract table"},
    "--outbox": {"help": "folder that receives the numbered deliveries"},
    "--quarantine": {"help": "folder for the rows that are held back"},
    "--output": {"help": "folder for the result"},
    "--feeds": {
        "help": "folder with one sub-folder of arriving files per source table"
    },
    "--clients": {"help": "file with one customer number per line"},
    "--start": {"type": date.fromisoformat, "help": "first event date"},
    "--end": {"type": date.fromisoformat, "help": "last event date"},
    "--sequence": {"type": int, "help": "load sequence"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "default: the date of the load time",
    },
    "--load-time": {
        "type": _parse_timestamp,
        "help": "default: now; a restart must repeat it",
    },
    "--runs": {"type": _parse_sequence_pair, "nargs": "+", "metavar": "SEQUENCE=DATE"},
    "--time-of-day": {
        "type": time.fromisoformat,
        "default": time(6),
        "help": "UTC load time",
    },
    "--deliveries": {
        "type": _parse_sequence_pair,
        "nargs": "+",
        "metavar": "SEQUENCE=FOLDER",
    },
    "--history-limit": {"type": int, "default": STANDARD_OPTIONS.history_limit},
    "--repaired-match": {
        "action": "store_true",
        "help": "match campaigns by the mended rule",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on zero spot lengths and over-long text",
    },
    "--every": {
        "help": "keep running at this interval, like '5 minutes'; default: catch up"
    },
    "--max-batch-bytes": {"type": int, "help": "most input to take into one batch"},
    "--enclose-text": {
        "action": "store_true",
        "help": "put every text field in double quotes",
    },
    "--top": {
        "type": int,
        "help": "list so many households for every client; default: all, for the requests",
    },
    "--own-markets": {
        "action": "store_true",
        "help": "keep to the markets that a client reaches",
    },
}
_LOAD_OPTIONS = "--history-limit --repaired-match --strict"
_RUN_OPTIONS = f"--outbox --enclose-text --run-date --load-time {_LOAD_OPTIONS}"
_COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, required.split(), optional.split())
        return handler

    return register


@_register_command("init", "--extract", "--sources")
def _init(spark: SparkSession, args: Namespace) -> None:
    """Start an extract table: empty, or with --sources from their exposure_history."""
    history_df = (
        _open_warehouse(spark, args).history
        if args.sources
        else create_empty_df(spark, EXTRACT)
    )
    extract_table.import_history(ExtractTable(Folder(spark, args.extract)), history_df)


@_register_command("audit", "--sources --extract --run-date", "--history-limit")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Show what a weekly load would cover and expire."""
    warehouse = _open_warehouse(spark, args)
    extract_df = _open_extract_table(spark, args).read()
    _print_items(
        audit_weekly_load(warehouse, extract_df, args.run_date, args.history_limit)
    )


@_register_command(
    "preflight",
    "--sources --extract --sequence --clients --start --end",
    "--history-limit",
)
def _preflight(spark: SparkSession, args: Namespace) -> None:
    """Show what an on-demand load would cover, replace and expire."""
    warehouse = _open_warehouse(spark, args)
    extract_df = _open_extract_table(spark, args).read()
    client_entries = read_client_file(spark, args.clients)
    _print_items(
        audit_on_demand_load(
            warehouse,
            extract_df,
            client_entries,
            _build_date_range(args),
            args.sequence,
            args.history_limit,
        )
    )


@_register_command("weekly", "--sources --extract --sequence", _RUN_OPTIONS)
def _weekly(spark: SparkSession, args: Namespace) -> None:
    """Load the last two weeks for the tagged clients; with --outbox, deliver as well."""
    _run_load_job(
        Load.weekly(
            _open_warehouse(spark, args),
            _build_run_stamp(args),
            _build_load_options(args),
        ),
        args,
    )


@_register_command(
    "on-demand", "--sources --extract --sequence --clients --start --end", _RUN_OPTIONS
)
def _on_demand(spark: SparkSession, args: Namespace) -> None:
    """Load a date range for a list of clients; with --outbox, deliver as well."""
    client_entries = read_client_file(spark, args.clients)
    date_range = _build_date_range(args)
    _run_load_job(
        Load.on_demand(
            _open_warehouse(spark, args),
            client_entries,
            date_range,
            _build_run_stamp(args),
            _build_load_options(args),
        ),
        args,
    )


@_register_command(
    "backfill", "--sources --extract --runs", f"--time-of-day {_LOAD_OPTIONS}"
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Run the weekly loads that have not finished yet, oldest first."""
    run_stamps = [
        RunStamp.at(sequence, date.fromisoformat(run_date), args.time_of_day)
        for sequence, run_date in args.runs
    ]
    load.backfill_weekly_loads(
        _open_warehouse(spark, args),
        _open_extract_table(spark, args),
        run_stamps,
        _build_load_options(args),
    )


@_register_command(
    "unload", "--extract --outbox", "--sequence --quarantine --enclose-text"
)
def _unload(spark: SparkSession, args: Namespace) -> None:
    """Deliver a load, by default the newest; with --quarantine, hold back unusable rows."""
    load_df = _open_extract_table(spark, args).read_load(args.sequence)
    outbox = Folder(spark, args.outbox)
    if args.quarantine:
        quarantine = unload.rejected_rows_table(Folder(spark, args.quarantine))
        print(
            unload.unload_validated(
                load_df, outbox, quarantine, enclose_text=args.enclose_text
            )
        )
    else:
        print(unload.unload(load_df, outbox, enclose_text=args.enclose_text))


@_register_command("redeliver", "--extract --outbox --sequence")
def _redeliver(spark: SparkSession, args: Namespace) -> None:
    """Deliver a load again, split by product and viewing day, with a manifest."""
    load_df = _open_extract_table(spark, args).read_load(args.sequence)
    print(unload.redeliver_by_day(load_df, args.sequence, Folder(spark, args.outbox)))


@_register_command("reconcile", "--extract --deliveries --quarantine")
def _reconcile(spark: SparkSession, args: Namespace) -> int:
    """Compare delivered files with the extract table; exit with 1 if they differ."""
    deliveries = {sequence: Folder(spark, path) for sequence, path in args.deliveries}
    quarantine = reconcile.bad_records_table(Folder(spark, args.quarantine))
    load_counts = reconcile.reconcile(
        _open_extract_table(spark, args).read(), deliveries, quarantine
    ).collect()
    for counts in sorted(load_counts):
        print(" ".join(f"{name}={value}" for name, value in counts.asDict().items()))
    return int(
        any(
            row.bad_records or row.missing_rows or row.extra_rows for row in load_counts
        )
    )


@_register_command("expire", "--extract", "--history-limit")
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Delete the process dates beyond the history limit."""
    for process_date in extract_table.expire_history(
        _open_extract_table(spark, args), args.history_limit
    ):
        print(process_date)


@_register_command("rollback", "--extract --sequence")
def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Withdraw one load."""
    extract_table.roll_back(_open_extract_table(spark, args), args.sequence)


@_register_command("purge", "--sources --extract")
def _purge(spark: SparkSession, args: Namespace) -> int:
    """Delete retired households; list the other folders that still hold them, and exit with 1 if any."""
    unpurged = extract_table.purge_retired_households(
        _open_extract_table(spark, args), _open_warehouse(spark, args).xref
    )
    for path in unpurged.superseded:
        print(path)
    for path in unpurged.unpublished:
        logging.getLogger(__name__).warning(
            "remove %s too, unless its load is still running", path
        )
    return int(any(unpurged))


@_register_command("status", "--extract")
def _status(spark: SparkSession, args: Namespace) -> None:
    """List the finished loads, and the folders that the table no longer or not yet uses."""
    table = _open_extract_table(spark, args)
    for name, record in table.snapshot().progress.items():
        print(name, record)
    for part in table.superseded_parts():
        print("superseded", table.path_of(part))
    for part in table.uncommitted_parts():
        print("uncommitted", table.path_of(part))


@_register_command("land-tuning", "--sources --output")
def _land_tuning(spark: SparkSession, args: Namespace) -> None:
    """Add tuning events, late ones too, to their dates; quarantine the unusable ones."""
    TuningLanding(Folder(spark, args.output)).land(
        _open_warehouse(spark, args).tuning_events
    )


@_register_command("merge-beacons", "--sources --output")
def _merge_beacons(spark: SparkSession, args: Namespace) -> None:
    """Merge streaming-TV beacons into a table with one current row per key."""
    BeaconStore(Folder(spark, args.output)).merge(_open_warehouse(spark, args).beacons)


@_register_command("merge-addresses", "--sources --output")
def _merge_addresses(spark: SparkSession, args: Namespace) -> None:
    """Merge address changes into the versioned subscriber dimension."""
    AddressHistory(Folder(spark, args.output)).merge(
        _open_warehouse(spark, args).addresses
    )


@_register_command("merge-ledger", "--extract --output")
def _merge_ledger(spark: SparkSession, args: Namespace) -> None:
    """Merge the loads that are new to the exposure ledger."""
    ExposureLedger(Folder(spark, args.output)).merge_loads(
        _open_extract_table(spark, args).read()
    )


@_register_command("attribute", "--sources --extract --output")
def _attribute(spark: SparkSession, args: Namespace) -> None:
    """Credit the conversions to earlier exposures; the stored credits of their weeks are replaced."""
    credits_df = compute_conversion_credits(
        _open_warehouse(spark, args).conversions,
        _open_extract_table(spark, args).read(),
    )
    CreditTable(Folder(spark, args.output)).replace_weeks(credits_df)


@_register_command("lookalikes", "--extract --output", "--sources --top --own-markets")
def _lookalikes(spark: SparkSession, args: Namespace) -> None:
    """Score unreached households: all for the audience requests in --sources, or the --top of every client."""
    extract_df = _open_extract_table(spark, args).read()
    all_markets = not args.own_markets
    if args.top:
        scores_df = lookalikes.find_lookalike_households(
            extract_df, args.top, all_markets
        )
    else:
        scores_df = lookalikes.score_unreached(
            extract_df, _open_warehouse(spark, args).audience_requests, all_markets
        )
    scores_df.write.parquet(args.output)


@_register_command(
    "stream", "job --feeds --output", "--sources --every --max-batch-bytes"
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job; those that look up clients or households need --sources."""
    output_folder = Folder(spark, args.output)
    if args.job in _WAREHOUSE_JOBS:
        job = _WAREHOUSE_JOBS[args.job](output_folder, _open_warehouse(spark, args))
    else:
        job = _FEED_ONLY_JOBS[args.job](output_folder)
    feeds = [Feed(Folder(spark, args.feeds) / table, table) for table in job.feeds]
    streams = [feed.stream(args.max_batch_bytes) for feed in feeds]
    if args.every:
        job.writer(*streams).trigger(
            processingTime=args.every
        ).start().awaitTermination()
    else:
        job.catch_up(*streams)


@_register_command("query", "name --sources", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of source tables; show it, or write it to a new folder."""
    result_df = discover_queries()[args.name](spark, args.sources)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.sources is None:
        raise SystemExit("this job needs --sources")
    if args.sources.startswith("catalog:"):
        return Warehouse.from_catalog(spark, args.sources.removeprefix("catalog:"))
    return Warehouse.from_folder(spark, args.sources)


def _open_extract_table(spark: SparkSession, args: Namespace) -> ExtractTable:
    """Open the extract table; exit if missing, so a mistyped path cannot create a table or deliver an empty load."""
    table = ExtractTable(Folder(spark, args.extract))
    if not table.snapshot().version:
        raise SystemExit(
            f"there is no extract table in {args.extract}; start one with init"
        )
    return table


def _print_items(report_df: DataFrame) -> None:
    for item, value in report_df.orderBy("item", "value").collect():
        print(item, value)


def _build_date_range(args: Namespace) -> DateRange:
    if args.end < args.start:
        raise SystemExit("--end is before --start")
    return DateRange(args.start, args.end)


def _build_run_stamp(args: Namespace) -> RunStamp:
    load_time = args.load_time or datetime.now(timezone.utc)
    return RunStamp(args.sequence, args.run_date or load_time.date(), load_time)


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(
        history_limit=args.history_limit,
        match_rule=REPAIRED_MATCH if args.repaired_match else STANDARD_MATCH,
        fail_on_zero_length=args.strict,
        fail_on_long_text=args.strict,
    )


def _run_load_job(job: Load, args: Namespace) -> None:
    spark = job.warehouse.spark
    if args.outbox:
        print(
            unload.load_and_deliver(
                job,
                _open_extract_table(spark, args),
                Folder(spark, args.outbox),
                args.enclose_text,
            )
        )
    else:
        load.run_load(job, _open_extract_table(spark, args))


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        prog="airtally", description="TV advertising exposures on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*required, *optional):
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = (
                argument in required
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with own_workspaces():
            return args.run(spark, args) or 0
    except (UnknownLoadError, DeliveryConflictError) as exc:
        raise SystemExit(str(exc)) from exc
